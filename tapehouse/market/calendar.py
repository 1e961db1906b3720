"""The exchange's trading calendar. Table sizes depend on the date range, not on data volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.times import HOUR, add_seconds, day_of

# The market is open for hours 9 to 16 inclusive, that is from 09:00:00 through 16:59:59.
FIRST_HOUR, LAST_HOUR = 9, 16
HOURS_PER_DAY = LAST_HOUR - FIRST_HOUR + 1
# Default reporting range, inclusive at both ends.
REPORT_START = date(2024, 10, 1)
REPORT_END = date(2024, 12, 31)

_SATURDAY = 5


def in_market_hours(timestamp_col: str) -> Column:
    return F.hour(timestamp_col).between(FIRST_HOUR, LAST_HOUR)


def is_weekday(date_col: str) -> Column:
    return F.weekday(date_col) < _SATURDAY


def fixed_date_range(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build a single-row date range for `trading_days` from two dates."""
    return spark.range(0, 1, 1, 1).select(
        F.lit(first_day).alias("first_day"), F.lit(last_day).alias("last_day")
    )


def observed_date_range(df: DataFrame) -> DataFrame:
    """Build a date range for `trading_days` from the earliest and latest ``timestamp``."""
    return df.agg(
        day_of(F.min("timestamp")).alias("first_day"),
        day_of(F.max("timestamp")).alias("last_day"),
    )


def trading_days(date_range: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return ``(day, trading_day_no)`` for each non-holiday weekday in range, numbered from 1."""
    return (
        date_range.filter(F.col("first_day") <= F.col("last_day"))
        .select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
        .filter(is_weekday("day"))
        .join(holidays.select(F.col("holiday_date").alias("day")), "day", "left_anti")
        .withColumn("trading_day_no", F.row_number().over(Window.orderBy("day")))
    )


def trading_hours(date_range: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return ``(datetime, hour_no)`` for each trading hour's start in range, numbered from 0."""
    hours = F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))
    hour = F.col("hour")
    return (
        trading_days(date_range, holidays)
        .repartition("day")
        .withColumn("hour", F.explode(hours))
        .select(
            add_seconds(F.col("day").cast("timestamp_ntz"), hour * HOUR).alias(
                "datetime"
            ),
            ((F.col("trading_day_no") - 1) * HOURS_PER_DAY + hour - FIRST_HOUR).alias(
                "hour_no"
            ),
        )
    )
