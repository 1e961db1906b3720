"""Plain Parquet tables that support overwrite, append and merge.

Each table is a ``<folder>/<name>`` directory that any Parquet reader can open. A table has one
writer at a time, and only that writer should open it through these classes.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import dirname
from statistics import mean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapehouse import filesystem
from tapehouse.functions import ColumnOrName
from tapehouse.functions.times import UNKNOWN_MONTH, day_label
from tapehouse.workspace import cached, estimate_num_partitions

Transformation = Callable[[DataFrame], DataFrame]

# Part of the storage layout of bucketed tables; changing it requires rebuilding them.
BUCKETS = 8
# Compact a partition once it reaches this file count with an average file size below this limit.
CROWDED_FILES, SMALL_FILE_BYTES = 32, 8 << 20

_READY = "_READY"


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the table with ``rows`` and read the result back."""
    path = f"{folder}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def with_bucket(rows: DataFrame, key: str) -> DataFrame:
    """Add a hash ``bucket`` partition column, for tables whose key has no time component."""
    return rows.withColumn("bucket", F.pmod(F.hash(key), F.lit(BUCKETS)))


def with_day(rows: DataFrame, time: ColumnOrName) -> DataFrame:
    """Add a ``day`` partition column, for tables that are frequently updated by small batches."""
    return rows.withColumn("day", F.coalesce(day_label(time), F.lit(UNKNOWN_MONTH)))


def get_partition_values(rows: DataFrame, column: ColumnOrName = "month") -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a bucket or month."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


@dataclass(frozen=True)
class BatchedTable:
    """A table written in batches, with a commit marker in ``_done`` for each completed batch."""

    spark: SparkSession
    folder: str
    name: str
    schema: StructType

    def __post_init__(self) -> None:
        self._recover()

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def done_batches(self) -> list[int]:
        self._recover()
        return sorted(
            map(int, filesystem.list_folder(self.spark, f"{self.path}/_done"))
        )

    def next_batch(self) -> int:
        return max(self.done_batches(), default=-1) + 1

    def is_done(self, batch_id: int) -> bool:
        self._recover()
        return filesystem.exists(self.spark, self._marker(batch_id))

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_done/{batch_id}"

    def _recover(self) -> None:
        """Complete any commit left unfinished by an interrupted run."""

    def _load(self, schema: StructType) -> DataFrame:
        filesystem.make_folder(self.spark, self.path)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)


@dataclass(frozen=True)
class AppendTable(BatchedTable):
    """A table with one ``batch=<n>`` partition per batch. Replaying a batch overwrites it."""

    partition_by: Sequence[str] = ()

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Project ``rows`` to the table's columns, write the batch and read it back."""
        output_df = rows.select(*self.schema.names)
        if self.partition_by:
            output_df = output_df.hint("rebalance", *self.partition_by)
        written_df = write_table(
            output_df, self.path, f"batch={batch_id}", *self.partition_by
        )
        filesystem.write_text(self.spark, self._marker(batch_id))
        return written_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        df = self._load(StructType([*self.schema, StructField("batch", LongType())]))
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )

    def read_stream(self, **options: int | str) -> DataFrame:
        """Read an unpartitioned table as a stream of appended rows."""
        filesystem.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class MergeTable(BatchedTable):
    """A partitioned table where each batch rewrites only the affected partitions, exactly once.

    Partition overwrites are not atomic, and merges such as incrementing totals are not idempotent.
    New files are therefore written to ``_staged`` with a manifest of the files they replace, then
    renamed into place. If the run is interrupted, the next writer completes the remaining renames.
    """

    partition_by: str = "month"

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read all rows, or only those in the given partitions."""
        if partitions is None:
            return self._load(self.schema)
        return self._read_files(self.path, self._files(self.path, partitions))

    def merge(
        self,
        batch_id: int,
        changes: DataFrame,
        combine_fn: Transformation,
        keys: Sequence[str] = (),
    ) -> list:
        """Write ``combine_fn(existing rows + changes)`` and return the affected partitions.

        Columns present only in ``changes`` are null for existing rows. If ``combine_fn`` groups by
        the partition column and additional columns, pass those as ``keys`` so that one shuffle
        serves both the aggregation and the output file layout.
        """

        def merge_changes(existing: DataFrame) -> DataFrame:
            df = existing.unionByName(changes, allowMissingColumns=True).select(
                *changes.columns
            )
            if not keys:
                return self.filed(combine_fn(df))
            num_tasks = estimate_num_partitions(
                self.spark, existing.count() + sum(row_counts.values())
            )
            return combine_fn(
                df.repartitionByRange(num_tasks, self.partition_by, *keys)
            )

        with cached(changes):
            row_counts = dict(changes.groupBy(self.partition_by).count().collect())
            self.rewrite(batch_id, sorted(row_counts), merge_changes)
        return sorted(row_counts)

    def filed(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` so each partition is written as a few evenly sized files."""
        return rows.hint("rebalance", self.partition_by)

    def replace_where(
        self, batch_id: int, partitions: Sequence, condition: Column, rows: DataFrame
    ) -> None:
        """Replace rows matching ``condition`` with ``rows``, which must belong to ``partitions``."""
        self.rewrite(
            batch_id, partitions, lambda df: df.filter(~condition).unionByName(rows)
        )

    def upsert(
        self, batch_id: int, partitions: Sequence, rows: DataFrame, keys: list[str]
    ) -> None:
        """Upsert ``rows`` by ``keys``. All rows must belong to ``partitions``."""
        self.rewrite(
            batch_id,
            partitions,
            lambda df: df.join(rows, keys, "left_anti").unionByName(rows),
        )

    def rewrite(
        self,
        batch_id: int,
        partitions: Sequence,
        transform_fn: Transformation,
        validate_fn: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform_fn``, unless the batch is committed.

        All output rows must belong to these partitions. ``validate_fn`` receives the existing rows
        and the staged rows, and may raise to abort the commit and keep the existing data.
        """
        if self.is_done(batch_id):
            return
        if not partitions:
            filesystem.write_text(self.spark, self._marker(batch_id))
            return
        old_files = self._files(self.path, partitions)
        old_df = self._read_files(self.path, old_files)
        self._store(
            batch_id,
            transform_fn(old_df),
            old_files,
            validate_fn and partial(validate_fn, old_df),
        )

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Append ``rows`` as new files, unless the batch is already committed."""
        if not self.is_done(batch_id):
            self._store(batch_id, rows, [], None)

    def amend(
        self,
        batch_id: int,
        partitions: Sequence,
        rows: DataFrame,
        partitions_to_filter: Sequence,
        filter_fn: Transformation,
    ) -> None:
        """Append ``rows`` and apply ``filter_fn`` to the existing rows of ``partitions_to_filter``.

        The new rows must belong to ``partitions``. Existing rows are already laid out by partition,
        so only those in partitions that need compaction are shuffled.
        """
        if self.is_done(batch_id):
            return
        to_compact = self._crowded_files(partitions)
        to_filter = sorted(
            self._files(self.path, partitions_to_filter).keys() - to_compact
        )
        compact_df, filtered_df = (
            filter_fn(self._read_files(self.path, files))
            for files in (to_compact, to_filter)
        )
        output_df = self.filed(rows.unionByName(compact_df)).unionByName(filtered_df)
        self._store(batch_id, output_df, to_compact + to_filter, None)

    def _crowded_files(self, partitions: Sequence) -> list[str]:
        sizes_by_partition = defaultdict(dict)
        for file, size in self._files(self.path, partitions).items():
            sizes_by_partition[dirname(file)][file] = size
        return [
            file
            for file_sizes in sizes_by_partition.values()
            if len(file_sizes) >= CROWDED_FILES
            and mean(file_sizes.values()) < SMALL_FILE_BYTES
            for file in file_sizes
        ]

    def _store(
        self,
        batch_id: int,
        rows: DataFrame,
        old_files: Collection[str],
        validate_fn: Callable | None,
    ) -> None:
        staging_root = f"{self.path}/_staged"
        with filesystem.staging_folder(
            self.spark, staging_root, str(batch_id), keep_if=_READY
        ) as staging_dir:
            writer = rows.to(self.schema.toNullable()).write.mode("append")
            writer.partitionBy(self.partition_by).parquet(staging_dir)
            new_files = self._files(staging_dir, ["*"])
            if validate_fn:
                validate_fn(self._read_files(staging_dir, new_files))
            manifest = defaultdict(lambda: {"old": [], "new": []})
            for version, files in (("old", old_files), ("new", new_files)):
                for file in files:
                    manifest[dirname(file)][version].append(file)
            filesystem.write_text_atomic(
                self.spark, f"{staging_dir}/{_READY}", json.dumps(manifest)
            )
            self._publish(batch_id, staging_dir, manifest, set(new_files))

    def _files(self, folder: str, partitions: Sequence) -> dict[str, int]:
        partition_dirs = [f"{self.partition_by}={value}" for value in partitions]
        return filesystem.list_data_files(self.spark, folder, partition_dirs)

    def _read_files(self, folder: str, files: Collection[str]) -> DataFrame:
        if not files:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        paths = (filesystem.escape_glob(f"{folder}/{file}") for file in files)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", folder)
            .parquet(*paths)
        )
        return df.select(*self.schema.names)

    def _publish(
        self, batch_id: int, staging_dir: str, manifest: Mapping, pending: set[str]
    ) -> None:
        """Rename the ``pending`` staged files over each partition's old files, then commit."""
        moves = {}
        for partition, files in manifest.items():
            targets, new_files = files["old"], files["new"]
            if len(targets) > len(new_files):
                targets = (
                    self._emptied(partition) if pending.issuperset(new_files) else []
                )
            moves.update(zip(new_files, targets + new_files[len(targets) :]))
        pending_moves = {
            file: target for file, target in moves.items() if file in pending
        }
        filesystem.move_files(self.spark, staging_dir, self.path, pending_moves)
        filesystem.write_text(self.spark, self._marker(batch_id))

    def _emptied(self, partition: str) -> list[str]:
        """Truncate a partition whose file count is shrinking, and return its single empty file."""
        write_table(
            self._read_files(self.path, []).drop(self.partition_by),
            self.path,
            partition,
        )
        return list(filesystem.list_data_files(self.spark, self.path, [partition]))

    def _recover(self) -> None:
        for entry in filesystem.list_folder(self.spark, f"{self.path}/_staged"):
            batch_id = int(entry.split(".")[0])
            staging_dir = f"{self.path}/_staged/{entry}"
            is_ready = filesystem.exists(self.spark, f"{staging_dir}/{_READY}")
            if is_ready and not filesystem.exists(self.spark, self._marker(batch_id)):
                manifest = json.loads(
                    filesystem.read_text(self.spark, f"{staging_dir}/{_READY}")
                )
                self._publish(
                    batch_id,
                    staging_dir,
                    manifest,
                    set(self._files(staging_dir, ["*"])),
                )


class DailyLog(MergeTable):
    """An append-only log partitioned by ``day``, with each row tagged with its ``batch`` ID.

    Lookups list and read only the requested day partitions, regardless of the size of the log.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: StructType):
        schema_with_batch = StructType([*schema, StructField("batch", LongType())])
        super().__init__(spark, folder, name, schema_with_batch, "day")

    def history(self, days: Sequence[str], before: int) -> DataFrame:
        return self.read(days).filter(F.col("batch") < before).drop("batch")

    def append(self, batch_id: int, days: Sequence[str], rows: DataFrame) -> DataFrame:
        """Idempotently append ``rows``, compact small files as needed and read the batch back.

        All rows must belong to the ``days`` partitions.
        """
        if not self.is_done(batch_id):
            to_compact = self._crowded_files(days)
            new_df = rows.withColumn("batch", F.lit(batch_id)).select(
                *self.schema.names
            )
            combined_df = new_df.unionByName(self._read_files(self.path, to_compact))
            self._store(batch_id, self.filed(combined_df), to_compact, None)
        return self.read(days).filter(F.col("batch") == batch_id).drop("batch")
