"""Idempotent imports of JSON and CSV files into typed tables.

A ledger tracks the imported files and is written last. An import that fails before that point is
rerun with the same batch ID, which overwrites any partial output.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapehouse.functions.money import exact_value
from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import parse_time
from tapehouse.operators.unions import union_by_name
from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sinks.tables import AppendTable
from tapehouse.sources.market_csv import (
    DATASET_FIELDS,
    RECORD_FIELDS,
    split_csv_lines,
    parse_lines,
)
from tapehouse.sources.order_json import parse_order_array
from tapehouse.sources.tables import read_table
from tapehouse.workspace import (
    materialize_as_parquet,
    resolve_output_dir,
    run_concurrently,
)

_ORDER_LEDGER_SCHEMA = (
    "file_id bigint, accepted boolean, order_count bigint, timed_orders bigint, "
    "line_count bigint, volume bigint, turnover double"
)
_VALUE_COLUMNS = {"market_index": "delivered_value", "stock_prices": "price"}
_IMPORTED_INDEX = "imported_market_index"
_REJECTED_LINES = "rejected_market_lines"


def _filter_new_files(
    files: DataFrame, ledger: AppendTable, batch_id: int
) -> DataFrame:
    """Return files not yet imported, repartitioned since parsing costs far more than a shuffle."""
    return files.join(ledger.read(before=batch_id), "file_id", "left_anti").repartition(
        "file_id"
    )


def _commit(
    ledger: AppendTable,
    batch_id: int,
    entries: DataFrame,
    outputs: Mapping[str, DataFrame],
) -> dict[str, AppendTable]:
    """Append the named ``outputs`` to their tables, then append ``entries`` to the ledger."""
    spark = ledger.spark
    tables = {
        n: AppendTable(spark, ledger.folder, n, df.schema) for n, df in outputs.items()
    }
    run_concurrently(
        spark, (partial(tables[n].append, batch_id, df) for n, df in outputs.items())
    )
    ledger.append(batch_id, entries)
    return tables


def import_order_files(files: DataFrame, base_dir: str) -> DataFrame:
    """Import ``(file_id, file_name, content)`` JSON files and return the ledger of all imports.

    Files containing one well-formed array of objects go to ``imported_orders`` as nested, typed
    rows. All other files are quarantined in ``rejected_order_files`` with their raw content.
    """
    schema = StructType.fromDDL(_ORDER_LEDGER_SCHEMA)
    ledger = AppendTable(files.sparkSession, base_dir, "order_file_ledger", schema)
    batch_id = ledger.next_batch()
    accepted = F.col("accepted")
    parsed = materialize_as_parquet(
        _filter_new_files(files, ledger, batch_id)
        .withColumn("orders", parse_order_array(files.sparkSession, "content"))
        .withColumn("accepted", F.col("orders").isNotNull())
        .withColumn("orders", F.coalesce("orders", F.array()))
        .withColumn("content", F.when(~accepted, F.col("content")))
    )
    outputs = {
        "imported_orders": parsed.select("file_id", F.inline("orders")),
        "rejected_order_files": parsed.filter(~accepted).select(
            "file_id", "file_name", "content"
        ),
    }
    _commit(ledger, batch_id, _order_file_totals(parsed).to(schema), outputs)
    return ledger.read()


def _order_file_totals(parsed: DataFrame) -> DataFrame:
    lines = F.flatten(F.array_compact("orders.transactions"))
    valid_timestamps = F.filter(
        "orders.timestamp", lambda text: parse_time(text).isNotNull()
    )
    counts = {
        "order_count": F.size("orders"),
        "timed_orders": F.size(valid_timestamps),
        "line_count": F.size(lines),
    }
    return (
        parsed.withColumns(counts)
        .select("file_id", "accepted", *counts, F.inline_outer(lines))
        .groupBy("file_id", "accepted", *counts)
        .agg(
            sum_or_zero("shares").alias("volume"),
            sum_or_zero(exact_value()).alias("turnover"),
        )
    )


def order_files_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import JSON array files of orders, quarantine malformed files, and compute per-file totals.

    Returns one row per file. Previously imported files are skipped, so the job can safely be
    rerun against the entire landing directory.
    """
    files = read_table(spark, data_dir, "order_files")
    return import_order_files(files, resolve_output_dir(spark, out_dir))


def import_market_files(files: DataFrame, base_dir: str) -> DataFrame:
    """Import ``(file_id, dataset, content)`` CSV files and return every line imported so far.

    Valid lines go to ``imported_<dataset>``; invalid lines go to ``rejected_market_lines`` with
    their raw text. Index values are stored in their declared decimal type, alongside the unrounded
    ``delivered_value``.
    """
    schema = StructType.fromDDL("file_id bigint")
    ledger = AppendTable(files.sparkSession, base_dir, "market_file_ledger", schema)
    batch_id = ledger.next_batch()
    lines = materialize_as_parquet(
        parse_lines(split_csv_lines(_filter_new_files(files, ledger, batch_id)))
    )
    accepted = F.col("accepted")
    outputs = {
        f"imported_{dataset}": lines.filter(accepted & (F.col("dataset") == dataset))
        .select("file_id", *fields)
        .withColumnRenamed("value", _VALUE_COLUMNS.get(dataset, "value"))
        for dataset, fields in DATASET_FIELDS.items()
    }
    index_value = F.col("delivered_value").try_cast(
        TABLE_SCHEMAS["market_index"]["index_value"].dataType
    )
    outputs[_IMPORTED_INDEX] = outputs[_IMPORTED_INDEX].withColumn(
        "index_value", index_value
    )
    outputs[_REJECTED_LINES] = lines.filter(~accepted).drop("accepted", *RECORD_FIELDS)
    return _read_imported_lines(
        _commit(ledger, batch_id, lines.select("file_id").distinct(), outputs)
    )


def _read_imported_lines(tables: Mapping[str, AppendTable]) -> DataFrame:
    dfs = [
        tables[f"imported_{dataset}"]
        .read()
        .withColumnsRenamed(dict.fromkeys(_VALUE_COLUMNS.values(), "value"))
        .withColumns({"dataset": F.lit(dataset), "accepted": F.lit(True)})
        for dataset in DATASET_FIELDS
    ]
    dfs.append(tables[_REJECTED_LINES].read().withColumn("accepted", F.lit(False)))
    return union_by_name(dfs).select("file_id", "dataset", "accepted", *RECORD_FIELDS)


def market_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import CSV files of companies, index values and prices, quarantining invalid lines.

    Returns one row per line. An invalid line does not reject the rest of its file, and no file is
    imported twice.
    """
    files = read_table(spark, data_dir, "market_files")
    return import_market_files(files, resolve_output_dir(spark, out_dir))
