"""CSV writers that use standard quoting and preserve string values exactly."""

import uuid
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapehouse import filesystem
from tapehouse.workspace import new_scratch_path, scratch_space

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_folder(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite ``folder/name`` with CSV part files, each with a header, and return the path.

    The part files are written in parallel and numbered in row order.
    """
    path = f"{folder}/{name}"
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path, header=True, lineSep="\n"
    )
    return path


def write_csv_file(
    df: DataFrame, folder: str, name: str, spans_lines: bool = True
) -> DataFrame:
    """Write ``df`` in row order to a single CSV file with a header, and read the result back.

    Executors sort and write their partitions in parallel, then the part files are concatenated.
    A final rename replaces any existing file, so readers never see a partial write.

    A file with multiline fields is not splittable. Unless ``spans_lines`` is false, the part
    files are kept in scratch space so they can be read back in parallel.
    """
    spark, path = df.sparkSession, f"{folder}/{name}"
    with nullcontext() if spans_lines else scratch_space(spark):
        staging_dir = new_scratch_path(spark, "csv")
        df.write.options(**_CSV_OPTIONS).csv(staging_dir, lineSep="\n")
        parts = _sort_part_files(filesystem.list_folder(spark, staging_dir))
        filesystem.write_text(
            spark, f"{staging_dir}/_header", ",".join(df.columns) + "\n"
        )
        filesystem.concat_files(
            spark, staging_dir, ["_header", *parts], path, keep_parts=spans_lines
        )
    if spans_lines:
        return read_written_csv(spark, staging_dir, df.schema, header=False)
    return read_written_csv(spark, path, df.schema, spans_lines=False)


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    spans_lines: bool = True,
    header: bool = True,
) -> DataFrame:
    """Read back the CSV output at ``path``, preserving the written values exactly."""
    # Nulls are written as empty fields and empty strings as "". Spark's reader only distinguishes
    # them if nullValue is set to something else, so use a random sentinel.
    reader = spark.read.schema(schema).options(
        nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    return reader.csv(path, header=header, multiLine=spans_lines, lineSep="\n")


def _sort_part_files(file_sizes: dict[str, int]) -> list[str]:
    parts = [
        name
        for name, size in file_sizes.items()
        if name.startswith("part-") and size > 0
    ]
    return sorted(parts, key=lambda name: (int(name.split("-")[1]), len(name), name))
