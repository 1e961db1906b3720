"""Helpers for building small raw tables in tests. All data is synthetic."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tapehouse.schemas import TABLE_SCHEMAS

_doc_ids = count(1)

at = datetime.fromisoformat


def buy(ticker: str | None, shares: int | None, price: float | None) -> tuple:
    return ticker, "buy", shares, price


def sell(ticker: str | None, shares: int | None, price: float | None) -> tuple:
    return ticker, "sell", shares, price


def order(
    timestamp: str | None,
    *lines: tuple | None,
    user: str | None = "ann",
    received: str | None = None,
    order_id: str | None = "",
) -> tuple:
    """Build an order document with a new ``doc_id``; defaults to no delay and a unique order ID."""
    doc_id = next(_doc_ids)
    transaction_id = f"order-{doc_id}" if order_id == "" else order_id
    return (
        doc_id,
        at(received or timestamp),
        timestamp,
        transaction_id,
        user,
        list(lines),
    )


def tick(timestamp: str, value: str | None = "100.00") -> tuple:
    return at(timestamp), value and Decimal(value)


def _build_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.Table.from_arrays(columns, schema=schema)


def create_table_df(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_build_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every raw table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            _build_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def append_data_file(data_dir: str | Path, table: str, rows: list[tuple]) -> Path:
    """Append a Parquet part file to a raw table stored as a directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_build_arrow_table(table, rows), file_path)
    return file_path


def list_data_files(directory: str | Path) -> set[tuple[str, int]]:
    """Return the path and modification time of each Parquet part file under ``directory``."""
    return {
        (str(path), path.stat().st_mtime_ns)
        for path in Path(directory).rglob("part-*.parquet")
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
