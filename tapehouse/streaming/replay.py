"""Replay stored tables as streams to backfill a streaming job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapehouse import filesystem
from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sinks.tables import AppendTable
from tapehouse.sources.arrivals import BatchPlanner
from tapehouse.sources.tables import stream_table

CHECKPOINTS = "checkpoints"

_INBOX_FILE_BYTES = 128 << 20
_MIN_FILES_PER_SPAN = 4


class Replay:
    """Streams the given ``columns`` of a raw table in bounded batches, exactly once across runs.

    A file stream cannot read part of a file, so data that must be split into spans is first
    staged in an inbox table under ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        table: str,
        columns: Sequence[str],
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.table = table
        self.columns = columns
        schema = StructType([TABLE_SCHEMAS[table][name] for name in columns])
        self.inbox = AppendTable(spark, f"{folder}/inbox", table, schema)
        self.checkpoints = f"{folder}/{CHECKPOINTS}"

    def in_any_order(self) -> DataFrame:
        """Return the whole table as a stream. Files that fit in a batch are read in place."""
        # A previous run's stream may have read a file that landed just after that run was planned.
        has_run = filesystem.exists(self.spark, self.checkpoints)
        planner = BatchPlanner(
            self.inbox, self.data_dir, self.table, keep_whole=has_run
        )
        # A fixed file count per span aligns batches with spans, so each batch touches few days.
        files_per_span = max(
            planner.batch_bytes // _INBOX_FILE_BYTES, _MIN_FILES_PER_SPAN
        )
        for batch_id, span_df in planner.pending_spans():
            self.inbox.append(batch_id, span_df.repartition(files_per_span))
        inbox_stream = self.inbox.read_stream(maxFilesPerTrigger=files_per_span)
        raw_stream = stream_table(
            self.spark,
            self.data_dir,
            self.table,
            maxBytesPerTrigger=planner.batch_bytes,
        )
        unsplit_stream = raw_stream.filter(
            ~F.col("_metadata.file_path").isin(planner.cut_files())
        )
        return unsplit_stream.select(*self.columns).unionByName(inbox_stream)

    def in_arrival_order(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Stage one span at a time in the inbox, running the query to completion after each."""
        spans = BatchPlanner(
            self.inbox, self.data_dir, self.table, in_time_order=True
        ).pending()
        for span in spans:
            self.inbox.append(*span)
            start_query().awaitTermination()
        if not spans:
            start_query().awaitTermination()
