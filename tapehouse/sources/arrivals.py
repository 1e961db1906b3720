"""Split a raw table's incoming files into size-bounded batches that cover each row exactly once.

Progress is tracked per file, so rows are ingested regardless of their timestamp. Timestamps are
only used to split files that are too large for one batch into time ranges (spans).
"""

import json
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tapehouse import filesystem
from tapehouse.sinks.tables import BatchedTable
from tapehouse.sources.tables import locate_table, read_files

BATCH_BYTES = 16 << 30
MIN_BATCHES = 3

# The timestamp column used to split each table into time ranges.
ARRIVAL_TIME_COLUMNS = {
    "order_docs": "received_at",
    "order_feed": "received_at",
    "market_index": "timestamp",
    "stock_prices": "timestamp",
}

# Split a file once it reaches this multiple of the target batch size.
_OVERSIZE_FACTOR = 1.5


class ChangedFileError(RuntimeError):
    """A file was modified after ingestion, so its rows cannot be processed exactly once."""


class Batch(NamedTuple):
    """A set of ``files``, optionally restricted to the ``(start, end]`` time range in ``span``."""

    files: list[str]
    span: tuple[str | None, str | None] | None = None


class BatchPlanner:
    """Plan the batches of a raw table for a single ``consumer``.

    New files are planned up front, and the plan is persisted to the consumer's ``_planned``
    directory before processing starts, so batch IDs map to the same rows after a restart.
    ``in_time_order`` splits all new files together by time, for consumers that need older rows
    first. ``keep_whole`` disables splitting of oversized files.
    """

    def __init__(
        self,
        consumer: BatchedTable,
        data_dir: str,
        table: str,
        in_time_order: bool = False,
        keep_whole: bool = False,
        least_batches: int = MIN_BATCHES,
    ):
        self.spark = consumer.spark
        self.consumer = consumer
        self.table = table
        self._root = filesystem.qualify_path(
            self.spark, locate_table(self.spark, data_dir, table)
        )
        self._files = self._list_files()
        total_bytes = sum(file.length for file in self._files.values())
        self.batch_bytes = max(min(total_bytes // least_batches, BATCH_BYTES), 1)
        self._cut_from_bytes = (
            math.inf if keep_whole else _OVERSIZE_FACTOR * self.batch_bytes
        )
        self.batches = self._extended_plan(in_time_order)

    def pending(self) -> list[tuple[int, DataFrame]]:
        """Return the ID and DataFrame of each batch that the consumer has not yet committed."""
        committed = set(self.consumer.done_batches())
        return [
            (i, self._rows(batch))
            for i, batch in enumerate(self.batches)
            if i not in committed
        ]

    def pending_spans(self) -> list[tuple[int, DataFrame]]:
        """Return only pending time-range batches, for consumers that read unsplit files separately."""
        committed = set(self.consumer.done_batches())
        span_batches = (
            (i, batch) for i, batch in enumerate(self.batches) if batch.span
        )
        return [
            (i, self._rows(batch)) for i, batch in span_batches if i not in committed
        ]

    def cut_files(self) -> list[str]:
        """Return the ``_metadata.file_path`` of each file that is split into time ranges."""
        split_files = {
            name for batch in self.batches if batch.span for name in batch.files
        }
        return [
            file.file_path for name, file in self._files.items() if name in split_files
        ]

    def _list_files(self) -> dict[str, Row]:
        """List the table's files, oldest first, keyed by path relative to the table root."""
        listing = self.spark.read.load(
            self._root, "binaryFile", recursiveFileLookup=True
        )
        files = listing.select(
            "modificationTime", "path", "length", "_metadata.file_path"
        )
        return {
            file.path.removeprefix(self._root): file for file in sorted(files.collect())
        }

    def _extended_plan(self, in_time_order: bool) -> list[Batch]:
        plan_dir, batches, planned_sizes = f"{self.consumer.path}/_planned", [], {}
        for entry in sorted(
            filter(str.isdigit, filesystem.list_folder(self.spark, plan_dir)), key=int
        ):
            plan = json.loads(filesystem.read_text(self.spark, f"{plan_dir}/{entry}"))
            batches += [Batch(*batch) for batch in plan["batches"]]
            planned_sizes |= plan["sizes"]
        for name, file in self._files.items():
            if planned_sizes.get(name, file.length) != file.length:
                raise ChangedFileError(
                    f"{file.path} has changed; deliver new rows in a new file"
                )
        new_sizes = {
            name: file.length
            for name, file in self._files.items()
            if name not in planned_sizes
        }
        if new_sizes:
            # Fail before persisting the plan if the first new file is missing a column.
            self._rows(Batch(list(new_sizes)[:1]))
            new_batches = list(
                self._spans(new_sizes) if in_time_order else self._by_size(new_sizes)
            )
            plan = json.dumps({"sizes": new_sizes, "batches": new_batches})
            filesystem.write_text_atomic(self.spark, f"{plan_dir}/{len(batches)}", plan)
            batches += new_batches
        return batches

    def _by_size(self, sizes: dict[str, int]) -> Iterator[Batch]:
        batch_files, total_bytes = [], 0
        for name, size in sizes.items():
            if batch_files and total_bytes + size > self.batch_bytes:
                yield Batch(batch_files)
                batch_files, total_bytes = [], 0
            if size >= self._cut_from_bytes:
                yield from self._spans({name: size})
            else:
                batch_files.append(name)
                total_bytes += size
        if batch_files:
            yield Batch(batch_files)

    def _spans(self, sizes: dict[str, int]) -> Iterator[Batch]:
        """Split files into time ranges of similar row count; null timestamps go in the first."""
        num_spans = math.floor(sum(sizes.values()) / self.batch_bytes + 0.5)
        bounds = []
        if num_spans > 1:
            fractions = [i / num_spans for i in range(1, num_spans)]
            quantiles = F.percentile_approx(
                ARRIVAL_TIME_COLUMNS[self.table], fractions, 100 * num_spans
            )
            bounds = (
                self._rows(Batch(list(sizes)))
                .agg(quantiles.cast("array<string>"))
                .first()[0]
            )
        return (
            Batch(list(sizes), span) for span in pairwise([None, *(bounds or []), None])
        )

    def _rows(self, batch: Batch) -> DataFrame:
        paths = (filesystem.escape_glob(self._root + name) for name in batch.files)
        df = read_files(self.spark, self.table, *paths)
        time_col, (start, end) = F.col(
            ARRIVAL_TIME_COLUMNS[self.table]
        ), batch.span or (None, None)
        if start:
            df = df.filter(time_col > F.lit(start).cast("timestamp_ntz"))
        if end:
            df = df.filter(
                (time_col <= F.lit(end).cast("timestamp_ntz")) | time_col.isNull()
            )
        return df
