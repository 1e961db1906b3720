"""Exact money arithmetic.

Input prices are doubles, so their sums depend on row order and ties can round in either
direction. Published metrics are therefore summed as decimals, which makes them deterministic
regardless of partitioning or micro-batch boundaries.

Prices are interpreted by their decimal representation, with up to 20 integer and 15 fractional
digits; totals may have 23 integer digits. Only floating-point error beyond a double's 15
significant digits, as in 0.30000000000000004, is rounded away. Any other value that does not fit
raises an error instead of silently overflowing or being dropped.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tapehouse.functions import ColumnOrName, as_column, integer_divide

# Reserve three digits of precision so multiplying a price by a factor below 100 stays exact.
PRICE_TYPE = "decimal(35,15)"
AMOUNT_TYPE = "decimal(38,15)"
CENTS_TYPE = "decimal(25,2)"

_INFINITY = float("inf")
_MILLIONTH = Decimal("0.000001")
# Fast-path limits: in millionths, smaller prices are exact doubles and smaller values fit 64 bits.
_ORDINARY_PRICE, _ORDINARY_VALUE = 1e9, 1e12
_BILLION = 10**9
_FLOAT_TOLERANCE = 5e-15


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is finite. NaN also fails because Spark orders it above infinity."""
    return F.abs(as_column(number)) < _INFINITY


def is_valid_price(price: ColumnOrName) -> Column:
    """Check that a price is finite and positive."""
    price = as_column(price)
    return (price > 0) & (price < _INFINITY)


def _to_millionths(price: Column) -> Column:
    return F.rint(price * 1e6).cast("bigint")


def _is_whole_millionths(price: Column) -> Column:
    return (F.abs(price) < _ORDINARY_PRICE) & (F.rint(price * 1e6) / 1e6 == price)


def _checked_decimal_cast(price: Column, decimal_type: str) -> Column:
    decimal_price = price.try_cast(decimal_type)
    error_message = F.concat(
        F.lit("No decimal holds exactly the price "), price.cast("string")
    )
    within_tolerance = (
        F.abs(decimal_price.cast("double") - price) <= F.abs(price) * _FLOAT_TOLERANCE
    )
    return F.when(within_tolerance, decimal_price).when(
        is_finite(price), F.raise_error(error_message)
    )


def exact_price(price: ColumnOrName) -> Column:
    """Convert a price to an exact decimal, or null if it is not finite.

    Spark casts doubles to decimals via strings. Prices in whole millionths skip that conversion.
    """
    price = as_column(price)
    fast_path = (_to_millionths(price) * F.lit(_MILLIONTH)).cast(PRICE_TYPE)
    return F.when(_is_whole_millionths(price), fast_path).otherwise(
        _checked_decimal_cast(price, PRICE_TYPE)
    )


def exact_value(
    shares: ColumnOrName = "shares", price: ColumnOrName = "price"
) -> Column:
    """Multiply a share count of up to ten digits by `exact_price`.

    Uses integer arithmetic where it is lossless. The decimal product leaves 27 digits of precision
    for the price, which is enough because large doubles have few fractional digits.
    """
    shares = as_column(shares)
    price = as_column(price)
    fits_bigint = _is_whole_millionths(price) & (
        F.abs(shares * price) < _ORDINARY_VALUE
    )
    quantity = shares.cast("decimal(10,0)")
    return (
        F.when(
            fits_bigint,
            (shares * _to_millionths(price) * F.lit(_MILLIONTH)).cast(AMOUNT_TYPE),
        )
        .when(
            F.abs(price) < _ORDINARY_PRICE,
            quantity * _checked_decimal_cast(price, "decimal(27,15)"),
        )
        .otherwise(
            (quantity * _checked_decimal_cast(price, "decimal(27,7)")).cast(AMOUNT_TYPE)
        )
    )


def holding_value(
    shares: ColumnOrName = "shares", price: ColumnOrName = "price"
) -> Column:
    """Compute `exact_value` for a 64-bit share count."""
    shares = as_column(shares)
    billions_value = exact_value(integer_divide(shares, _BILLION), price) * _BILLION
    return billions_value.cast(AMOUNT_TYPE) + exact_value(shares % _BILLION, price)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(amount: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Divide a decimal amount by a count, rounding half away from zero; null if the count is 0.

    Decimal division rounds to its own scale first, so double rounding would turn 0.0049999 into
    0.01. Truncating the quotient to ``scale + 1`` places avoids this. The division uses 64-bit
    integers whenever the amount fits.
    """
    amount = as_column(amount)
    divisor = F.nullif(as_column(count), F.lit(0))
    truncated = F.when(amount < 0, F.ceil(amount, scale + 1)).otherwise(
        F.floor(amount, scale + 1)
    )
    integral_type = f"decimal({24 + scale},0)"
    dividend = (truncated * 10 ** (scale + 1)).cast(integral_type)
    quotient = F.coalesce(
        integer_divide(dividend.try_cast("bigint"), divisor).cast(integral_type),
        ((dividend - dividend % divisor) / divisor).cast(integral_type),
    )
    return F.round(quotient * F.lit(Decimal(1).scaleb(-scale - 1)), scale)


def ratio_in_cents(amount: ColumnOrName, count: ColumnOrName) -> Column:
    return rounded_ratio(amount, count, 2).cast(CENTS_TYPE)


def mean_in_cents(amount: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null decimal amounts, rounded to cents."""
    return ratio_in_cents(F.sum(amount), F.count(amount))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the unrounded weighted mean."""
    return ratio(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def cast_decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
