"""Read the raw tables, each stored as a ``<name>.parquet`` file or directory in a data directory.

A directory named ``<name>`` is also accepted, so the bronze layer can serve as a data directory.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tapehouse import filesystem
from tapehouse.schemas import TABLE_SCHEMAS


class SchemaError(ValueError):
    """A source is missing a column required by its table schema."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def locate_table(spark: SparkSession, data_dir: str, table: str) -> str:
    path = table_path(data_dir, table)
    fallback = f"{data_dir}/{table}"
    return (
        fallback
        if not filesystem.exists(spark, path) and filesystem.exists(spark, fallback)
        else path
    )


def _column_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _column_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name.lower()
            yield from _column_paths(field.dataType, f"{prefix}{field.name.lower()}.")


def _check_columns(actual_columns: Collection[str], table: str) -> None:
    """Raise ``SchemaError`` for missing columns, which would otherwise be read as all nulls."""
    missing = [
        name
        for name in _column_paths(TABLE_SCHEMAS[table])
        if name not in actual_columns
    ]
    outermost = [name for name in missing if name.rpartition(".")[0] not in missing]
    if outermost:
        raise SchemaError(f"{table} lacks the column(s) {', '.join(outermost)}")


def read_files(spark: SparkSession, table: str, *paths: str) -> DataFrame:
    """Read Parquet files with the declared schema, checking that the first has every column."""
    schema = TABLE_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(*paths)
    if leaf_paths := filesystem.read_first_parquet_columns(df):
        # Parquet writers use different intermediate groups between a list and its element fields.
        names = (
            name for leaf in leaf_paths for name in (leaf[0], f"{leaf[0]}.{leaf[-1]}")
        )
        _check_columns({name.lower() for name in names}, table)
    return df.select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_files(spark, table, locate_table(spark, data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **rate_limit: int
) -> DataFrame:
    """Stream a raw table's existing and newly arriving files, oldest first.

    ``rate_limit`` is Spark's ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` option.
    """
    path = locate_table(spark, data_dir, table)
    if filesystem.is_file(spark, path):
        # The file stream source rejects a single file path but accepts a glob that matches it.
        path = f"{filesystem.escape_glob(path[:-1])}[{path[-1]}]"
    # By default Spark would silently skip a file that was written over a week before it landed.
    reader = spark.readStream.options(
        maxFileAge="36500d", recursiveFileLookup=True, **rate_limit
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(path)


def _cast_line(line: Column) -> Column:
    shares = line["shares"].try_cast("double").try_cast("int")
    return line.withField("shares", shares).withField(
        "price", line["price"].try_cast("double")
    )


def conform_to_schema(
    df: DataFrame, table: str, *extra_fields: StructField
) -> DataFrame:
    """Project and cast ``df`` to the schema of ``table``, plus any ``extra_fields``.

    A missing table column raises ``SchemaError``. Strings that cannot be cast to the target type
    become null, and fractional shares are truncated.
    """
    _check_columns(set(_column_paths(df.schema)), table)
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    schema = TABLE_SCHEMAS[table]
    cast_exprs = {}
    for field in schema:
        if actual_types[field.name] == field.dataType.simpleString():
            continue
        if field.name == "transactions":
            cast_exprs[field.name] = F.transform(field.name, _cast_line)
        elif actual_types[field.name] == "string":
            cast_exprs[field.name] = F.col(field.name).try_cast(field.dataType)
    return df.withColumns(cast_exprs).to(StructType([*schema, *extra_fields]))
