"""Window functions over blocks of bounded size.

Rows are bucketed into equal-length blocks by an integer position, such as a time in seconds or a
row index. As long as the number of rows per key and position is bounded, the block length limits
the size of each window partition, regardless of the length of a key's series.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions import integer_divide

BLOCK = "_block"
IS_CORE_ROW = "_is_own"

# Weights within a block stay below e^230 (about 1e100); doubles below e^-745 underflow to 0.
_LOG_WEIGHT_RANGE = 230
_LOG_UNDERFLOW = 745


def assign_overlapping_blocks(
    df: DataFrame, position_col: str, block_length: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to blocks, replicating them into other blocks whose window frames need them.

    A frame spans ``before`` positions back and ``after`` ahead. `IS_CORE_ROW` is false for copies.
    """
    position = F.col(position_col)
    block_ids = F.sequence(
        integer_divide(position - after, block_length),
        integer_divide(position + before, block_length),
    )
    blocked_df = df.withColumn(BLOCK, F.explode(block_ids))
    return blocked_df.withColumn(
        IS_CORE_ROW, F.col(BLOCK) == integer_divide(position, block_length)
    )


def apply_blocked_window(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
    block_length: int = 4096,
) -> DataFrame:
    """Add window columns whose frames span at most ``before`` positions back and ``after`` ahead.

    Equivalent to a window partitioned by ``keys`` alone and ordered by ``position_col``.
    """
    window = Window.partitionBy(*keys, BLOCK).orderBy(position_col)
    return (
        assign_overlapping_blocks(df, position_col, block_length, before, after)
        .withColumns(dict(build_columns(window)))
        .filter(F.col(IS_CORE_ROW))
        .drop(BLOCK, IS_CORE_ROW)
    )


def with_decayed_changes(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    value_col: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """For each named decay ``d``, add ``y[i] = d * y[i-1] + value[i] - value[i-1]``, starting at 0.

    ``index_col`` must number each key's rows consecutively. Within a block the recurrence is a
    weighted running sum. Each block's final value is propagated to later blocks until its weight
    underflows to 0, so the result reflects the full history.
    """
    block_length = min(4096, int(_LOG_WEIGHT_RANGE / -math.log(min(decays.values()))))
    num_carry_blocks = math.ceil(
        _LOG_UNDERFLOW / (block_length * -math.log(max(decays.values())))
    )
    block_keys = [*keys, BLOCK]
    window = Window.partitionBy(*block_keys).orderBy(index_col)
    change = F.col("_change")
    offset = F.col(index_col) % block_length
    changes = (
        assign_overlapping_blocks(df, index_col, block_length, before=1)
        .withColumn(
            "_change",
            F.coalesce(F.col(value_col) - F.lag(value_col).over(window), F.lit(0.0)),
        )
        .filter(F.col(IS_CORE_ROW))
    )
    carry_out = changes.groupBy(*block_keys).agg(
        *(
            F.sum(change * F.pow(d, block_length - 1 - offset)).alias(name)
            for name, d in decays.items()
        )
    )
    skipped_blocks = F.col("_skipped")
    carry_in = (
        carry_out.withColumn(
            "_skipped", F.explode(F.sequence(F.lit(0), F.lit(num_carry_blocks - 1)))
        )
        .groupBy(*keys, (F.col(BLOCK) + skipped_blocks + 1).alias(BLOCK))
        .agg(
            *(
                F.sum(F.col(name) * F.pow(d, skipped_blocks * block_length)).alias(name)
                for name, d in decays.items()
            )
        )
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    decayed_sums = {
        name: F.pow(d, offset)
        * (
            F.coalesce(name, F.lit(0.0)) * d
            + F.sum(change * F.pow(d, -offset)).over(running_window)
        )
        for name, d in decays.items()
    }
    joined_df = changes.join(carry_in, block_keys, "left")
    return joined_df.withColumns(decayed_sums).drop(BLOCK, IS_CORE_ROW, "_change")
