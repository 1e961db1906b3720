"""Aggregates that return null when undefined, instead of failing under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.functions import ColumnOrName, as_column


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate function: check whether values differ, without the rounding error of variance."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs.

    Returns null if either column is constant.
    """
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_variation(x) & has_variation(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum the values in rows matching ``where``, defaulting to 0."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def clamp(value: ColumnOrName, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    value = as_column(value)
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
