"""Compact the small files of a month-partitioned table into fewer, sorted files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions import integer_divide
from tapehouse.functions.times import month_label, parse_time
from tapehouse.operators.series import SlicedSeries
from tapehouse.sinks.tables import MergeTable, write_table
from tapehouse.sources.arrivals import BatchPlanner
from tapehouse.sources.tables import read_table
from tapehouse.workspace import (
    checkpoint_dataframe,
    materialize_as_parquet,
    resolve_output_dir,
    scratch_space,
)

ROWS_PER_FILE = 1_000_000
DELIVERIES = 10
DOCUMENT_SORT_KEYS = ("timestamp", "doc_id")


class CompactionError(RuntimeError):
    """The compacted rows do not match the originals, so the original files are kept."""


def _read_with_file_metadata(table: MergeTable) -> DataFrame:
    metadata = F.col("_metadata")
    return table.read().withColumns(
        {"file": metadata["file_name"], "bytes": metadata["file_size"]}
    )


def get_file_stats(table: MergeTable, order: Sequence[str]) -> DataFrame:
    """Return each file's size, min/max sort key, and 1-based ``file_no`` within its month."""
    key = F.struct(*order)
    window = Window.partitionBy("month").orderBy("first", "last", "file")
    return (
        _read_with_file_metadata(table)
        .groupBy("month", "file", "bytes")
        .agg(
            F.count("*").alias("rows"),
            F.min(key).alias("first"),
            F.max(key).alias("last"),
        )
        .withColumn("file_no", F.row_number().over(window))
        .withColumn("overlaps", F.lag("last").over(window) > F.col("first"))
    )


def _summarise_layout(
    table: MergeTable, order: Sequence[str], rows_per_file: int
) -> DataFrame:
    is_compact = (
        (F.count("*") <= F.ceil(F.sum("rows") / rows_per_file))
        & (F.max("rows") <= 2 * rows_per_file)
        & (F.count_if("overlaps") == 0)
    )
    return checkpoint_dataframe(
        get_file_stats(table, order)
        .groupBy("month")
        .agg(
            F.count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.sum("rows").alias("rows"),
            is_compact.alias("is_compact"),
        )
    )


def _assign_files_by_row_number(
    df: DataFrame, order: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Add the 0-based row index ``_row`` and target file index ``_file`` within each month."""
    numbered = SlicedSeries(df, ["month"], order).running_sums(_row=F.lit(1))
    row_idx = F.col("_row") - 1
    return numbered.withColumns(
        {"_row": row_idx, "_file": integer_divide(row_idx, rows_per_file)}
    )


def _assign_files_by_boundaries(
    df: DataFrame, order: Sequence[str], rows_per_file: int, file_counts: dict[str, int]
) -> DataFrame:
    """Add ``_file``, numbering only the sort keys to find each month's file boundaries."""
    multi_file_months = [
        month for month, num_files in file_counts.items() if num_files > 1
    ]
    if not multi_file_months:
        return df.withColumn("_file", F.lit(0))
    key = F.struct(*order)
    keys_df = df.select("month", *order)
    boundaries = materialize_as_parquet(
        _assign_files_by_row_number(
            keys_df.filter(F.col("month").isin(multi_file_months)), order, rows_per_file
        )
        .filter((F.col("_file") > 0) & (F.col("_row") % rows_per_file == 0))
        .groupBy("month")
        .agg(F.sort_array(F.collect_list(key)).alias("_borders"))
    )
    if not boundaries.filter(
        F.array_distinct("_borders") != F.col("_borders")
    ).isEmpty():
        # More rows share a sort key than fit in one file, so range boundaries cannot split them.
        return _assign_files_by_row_number(df, order, rows_per_file)
    result = df.join(F.broadcast(boundaries), "month", "left").withColumn(
        "_file", F.lit(0)
    )
    # Binary search for the last boundary at or below the row's sort key.
    for bit in reversed(range((max(file_counts.values()) - 1).bit_length())):
        candidate = F.col("_file") + (1 << bit)
        can_advance = F.try_element_at("_borders", candidate) <= key
        result = result.withColumn(
            "_file", F.when(can_advance, candidate).otherwise(F.col("_file"))
        )
    return result


def _in_files(
    df: DataFrame, order: Sequence[str], rows_per_file: int, row_counts: dict[str, int]
) -> DataFrame:
    """Repartition ``df`` into one sorted partition per output file."""
    file_counts = {
        month: -(-count // rows_per_file) for month, count in row_counts.items()
    }
    month_offsets, total_files = [], 0
    for month, num_files in file_counts.items():
        month_offsets += [F.lit(month), F.lit(total_files)]
        total_files += num_files
    assigned = _assign_files_by_boundaries(df, order, rows_per_file, file_counts)
    partition_id = F.create_map(*month_offsets)[F.col("month")] + F.col("_file")
    repartitioned = assigned.repartitionById(total_files, partition_id.cast("int"))
    return repartitioned.sortWithinPartitions("month", *order).select(*df.columns)


def _verify_checksums(old: DataFrame, new: DataFrame) -> None:
    def compute_checksums(df: DataFrame) -> set:
        json_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
        xor_hash = F.bit_xor(F.xxhash64(*df.columns))
        return set(
            df.groupBy("month").agg(F.count("*"), F.sum(json_hash), xor_hash).collect()
        )

    if compute_checksums(old) != compute_checksums(new):
        raise CompactionError("The compacted files differ from the stored ones")


def compact(
    table: MergeTable, order: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite month partitions with too many files, oversized files or overlapping key ranges.

    Returns each month's file count and size in bytes before and after. Compactions use negative
    batch IDs so that they never collide with ingestion batches.
    """
    before = _summarise_layout(table, order, rows_per_file)
    row_counts = dict(
        before.filter(~F.col("is_compact")).select("month", "rows").collect()
    )
    with scratch_space(table.spark):
        table.rewrite(
            min([0, *table.done_batches()]) - 1,
            list(row_counts),
            lambda stored: _in_files(stored, order, rows_per_file, row_counts),
            _verify_checksums,
        )
    after = _summarise_layout(table, order, rows_per_file)
    old, new = (
        layout.select("month", "files", "bytes").toDF(
            "month", f"files_{suffix}", f"bytes_{suffix}"
        )
        for layout, suffix in ((before, "before"), (after, "after"))
    )
    return old.join(new, "month")


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Ingest orders into bronze in batches, then compact each month, sorted by order time.

    Returns the stored rows with their file number. Before and after statistics are written to
    ``bronze/compaction_report``.
    """

    def with_month(orders: DataFrame) -> DataFrame:
        return orders.withColumn("month", month_label(parse_time("timestamp")))

    bronze_dir = f"{resolve_output_dir(spark, out_dir)}/bronze"
    orders = read_table(spark, data_dir, "order_docs")
    table = MergeTable(spark, bronze_dir, "order_docs", with_month(orders).schema)
    planner = BatchPlanner(
        table, data_dir, "order_docs", in_time_order=True, least_batches=DELIVERIES
    )
    for batch_id, batch_df in planner.pending():
        table.add(batch_id, with_month(batch_df))
    write_table(
        compact(table, DOCUMENT_SORT_KEYS, rows_per_file),
        bronze_dir,
        "compaction_report",
    )
    files = get_file_stats(table, DOCUMENT_SORT_KEYS).select("month", "file", "file_no")
    stored = _read_with_file_metadata(table).join(F.broadcast(files), ["month", "file"])
    return stored.select("doc_id", "month", "file_no", *orders.drop("doc_id").columns)
