"""Base class for streaming jobs: starting queries, tailing raw tables and replaying history."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapehouse.sources.tables import read_tables, stream_table
from tapehouse.streaming.replay import CHECKPOINTS, Replay
from tapehouse.workspace import resolve_output_dir, scratch_space

# A backlog is processed in micro-batches of at most this many files per table.
FILES_PER_BATCH = 1000


class LiveJob(ABC):
    """Incrementally updates the tables in ``folder`` from any streaming source.

    A subclass constructor takes one stream for each of its `sources`, then the folder, then its
    `fixed_tables`. On restart, Spark retries the unfinished batch with the same batch ID, and the
    tables apply it only once.
    """

    name: str
    # Raw tables to stream, mapped to the columns that the job reads.
    sources: Mapping[str, Sequence[str]]
    # Static raw tables, read once as a snapshot when the job starts.
    fixed_tables: Sequence[str] = ()

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering a batch every ``interval``, such as ``"1 minute"``.

        Without an interval, process all available data and stop.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                self.take_batch(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(
            checkpointLocation=f"{self.folder}/{CHECKPOINTS}/{self.name}"
        )

    @classmethod
    def following(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> "LiveJob":
        """Create a job that reads files as they land in the raw tables. Call `start` to run it."""
        # Fail fast if the existing files are missing a column.
        read_tables(spark, data_dir, *cls.sources)
        streams = (
            stream_table(
                spark, data_dir, table, maxFilesPerTrigger=files_per_batch
            ).select(*columns)
            for table, columns in cls.sources.items()
        )
        return cls(*streams, folder, *read_tables(spark, data_dir, *cls.fixed_tables))

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> DataFrame:
        """Stream all data in the raw tables through the job and return its final result."""
        folder = resolve_output_dir(spark, out_dir)
        streams = (
            Replay(spark, data_dir, folder, table, columns).in_any_order()
            for table, columns in cls.sources.items()
        )
        with scratch_space(spark):
            job = cls(
                *streams, folder, *read_tables(spark, data_dir, *cls.fixed_tables)
            )
            job.start().awaitTermination()
        return job.result()
