"""Column expressions for time, money, parsing and statistics, using only Spark built-ins."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream operators do not re-evaluate it.

    Spark inlines a regular expression into every explicit or inferred filter on it. For parsing
    expressions this multiplies the cost, and such filters cannot be pushed down to the scan anyway.
    """
    return F.explode(F.array(value))


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant array in one call; ``F.lit`` needs a call and a plan node per element."""
    return F.from_json(F.lit(json.dumps(list(numbers))), f"array<{element_type}>")
