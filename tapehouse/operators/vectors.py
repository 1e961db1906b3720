"""Vector operations over a low-cardinality dimension, such as calendar days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import array_literal
from tapehouse.workspace import checkpoint_dataframe

# Number of elements summed as separate columns; small enough to stay within codegen limits.
_STRIPE_WIDTH = 32


def daily_vectors(df: DataFrame, key_col: str, value_col: str) -> tuple[DataFrame, int]:
    """Return one ``vector`` per key over all distinct days in ``df``, and the number of days.

    ``df`` must have at most one row per key and ``day``. Days missing for a key are null.
    """
    by_day = F.map_from_entries(F.collect_list(F.struct(F.unix_date("day"), value_col)))
    series = checkpoint_dataframe(df.groupBy(key_col).agg(by_day.alias("by_day")))
    distinct_days = series.select(F.explode(F.map_keys("by_day"))).distinct()
    days = sorted(day for (day,) in distinct_days.collect())
    vector = F.transform(
        array_literal(days, "int"), lambda day: F.try_element_at("by_day", day)
    )
    return series.select(key_col, vector.alias("vector")), len(days)


def weighted_vector_sums(
    df: DataFrame, keys: Sequence[str], vector_col: str, weight: Column, length: int
) -> DataFrame:
    """Compute the element-wise weighted sum of ``vector_col`` per group, treating nulls as 0.

    Elements are summed in fixed-width stripes of scalar columns. This preserves map-side
    aggregation and needs one hash lookup per stripe; exploding would need one per element.
    """
    start = F.col("_stripe") * _STRIPE_WIDTH
    sums = [
        F.sum(weight * F.coalesce(F.get(vector_col, start + offset), F.lit(0.0)))
        for offset in range(_STRIPE_WIDTH)
    ]
    stripes = (
        df.withColumn(
            "_stripe", F.explode(F.sequence(F.lit(0), F.lit(length // _STRIPE_WIDTH)))
        )
        .groupBy(*keys, "_stripe")
        .agg(F.array(*sums).alias("sums"))
    )
    flattened = F.flatten(
        F.sort_array(F.collect_list(F.struct("_stripe", "sums")))["sums"]
    )
    return stripes.groupBy(*keys).agg(F.slice(flattened, 1, length).alias(vector_col))
