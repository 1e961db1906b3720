"""Running aggregates and window functions over series that are too long for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. These operators instead
range-partition and sort by key and order, splitting a long series into *slices* of bounded length.
Windows run within each slice, and a small summary table carries state across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions import array_literal, integer_divide
from tapehouse.operators.blocks import apply_blocked_window
from tapehouse.workspace import materialize_as_parquet, estimate_num_partitions

ROWS_PER_SLICE = 1 << 16
SLICE = "_slice"
_POSITION = "_place"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _build_sorted_slices(
    df: DataFrame,
    order: Sequence[str],
    drop: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Sort into slices and materialize them, as sampled range boundaries can vary between runs."""
    partition_args = (
        []
        if row_count is None
        else [estimate_num_partitions(df.sparkSession, row_count)]
    )
    sorted_df = df.repartitionByRange(*partition_args, *order).sortWithinPartitions(
        *order
    )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sliced_df = sorted_df.withColumns(
        {SLICE: F.spark_partition_id(), _POSITION: position}
    )
    return materialize_as_parquet(sliced_df.drop(*drop))


def _split_oversized_slices(sliced_df: DataFrame) -> DataFrame:
    """Split slices to at most `ROWS_PER_SLICE` rows. Slice IDs stay ordered but have gaps."""
    base_id = F.col(SLICE).cast("bigint") * (_POSITION_MASK + 1)
    position = F.col(_POSITION)
    return sliced_df.withColumns(
        {
            SLICE: base_id + integer_divide(position, ROWS_PER_SLICE),
            _POSITION: position % ROWS_PER_SLICE,
        }
    )


class SlicedSeries:
    """One sliced series per key; ``keys`` must be non-null and ``order`` unique within a key.

    ``within`` is the window over the rows of one key and slice. ``across`` is the window over
    a key's summary rows, one per slice. Both have descending variants. List columns needed
    only for sorting in ``drop`` to exclude them from later stages.

    ``tasks``, the number of partitions for the windows, is estimated from the row count. The
    initial sort is sized the same way if the caller provides ``row_count``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        drop: Sequence[str] = (),
        row_count: int | None = None,
    ):
        self.keys = list(keys)
        self.slice_keys = [SLICE, *keys]
        self.rows = _split_oversized_slices(
            _build_sorted_slices(df, [*keys, *order], drop, row_count)
        )
        self.tasks = estimate_num_partitions(
            df.sparkSession, row_count or self.rows.count()
        )
        self.within = Window.partitionBy(*self.slice_keys).orderBy(_POSITION)
        self.across = Window.partitionBy(*keys).orderBy(SLICE)
        self.within_backwards = self.within.orderBy(F.desc(_POSITION))
        self.across_backwards = self.across.orderBy(F.desc(SLICE))

    def border_rows(self) -> DataFrame:
        """Return the rows of keys that start a non-initial slice; only those can span slices."""
        first_rows = self.rows.filter((F.col(_POSITION) == 0) & (F.col(SLICE) > 0))
        return self.rows.join(
            F.broadcast(first_rows.select(*self.keys)), self.keys, "left_semi"
        )

    def with_carry(self, carry: DataFrame) -> DataFrame:
        """Left-join all rows to broadcast summaries of `border_rows` (at most two per slice)."""
        partitioned_df = self.rows.repartition(self.tasks, *self.slice_keys)
        return partitioned_df.join(F.broadcast(carry), self.slice_keys, "left")

    def running_sums(self, **values: Column) -> DataFrame:
        """Add each value's cumulative sum, including the current row."""
        return self._scan(
            values,
            F.sum,
            lambda carry, local: F.coalesce(carry + local, local, carry),
            last_row=0,
        )

    def earlier_maxima(self, **values: Column) -> DataFrame:
        """Add each value's maximum over all preceding rows; null for the first row of a series."""
        return self._scan(values, F.max, F.greatest, last_row=-1)

    def _scan(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        last_row: int,
    ) -> DataFrame:
        prior_slices_window = self.across.rowsBetween(Window.unboundedPreceding, -1)
        carry = (
            self.border_rows()
            .groupBy(*self.slice_keys)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .withColumns(
                {
                    name: aggregate(F.col(name)).over(prior_slices_window)
                    for name in values
                }
            )
        )
        running_window = self.within.rowsBetween(Window.unboundedPreceding, last_row)
        running_aggregates = {
            name: combine(F.col(name), aggregate(value).over(running_window))
            for name, value in values.items()
        }
        return (
            self.with_carry(carry)
            .withColumns(running_aggregates)
            .drop(SLICE, _POSITION)
        )


def with_row_index(
    df: DataFrame, order: Sequence[str], index_col: str = "row_index"
) -> DataFrame:
    """Add a global 0-based row index in the given order, without a single-partition shuffle."""
    sliced_df = _build_sorted_slices(df, order)
    slice_sizes = dict(sliced_df.groupBy(SLICE).count().collect())
    preceding_sizes = (
        slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))
    )
    slice_offset = array_literal(accumulate(preceding_sizes, initial=0), "bigint")[
        F.col(SLICE)
    ]
    return sliced_df.withColumn(index_col, slice_offset + F.col(_POSITION)).drop(
        SLICE, _POSITION
    )


def apply_row_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``row_index`` and window columns spanning ``before`` rows back and ``after`` ahead."""
    indexed_df = with_row_index(df, [*keys, *order])
    return apply_blocked_window(
        indexed_df, keys, "row_index", build_columns, before, after
    )
