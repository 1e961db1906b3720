"""Listing notices from the exchange's registration log, and the company register they update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import skew_aware_join

# Notice types that leave a ticker listed under a company name, and those that leave it unlisted.
NAMING_TYPES = ("list", "rename")
RETIRING_TYPES = ("delist", "move")


def is_valid_notice() -> Column:
    """Return whether a notice has a known type, a ticker and an effective time. Never null."""
    is_known_type = F.col("change_type").isin(*NAMING_TYPES, *RETIRING_TYPES)
    has_required_fields = (
        F.col("ticker").isNotNull() & F.col("effective_at").isNotNull()
    )
    return has_required_fields & F.coalesce(is_known_type, F.lit(False))


def listing_changes(notices: DataFrame) -> DataFrame:
    """Return ``(ticker, effective_at, change_id, listed, company_name)`` for each valid notice."""
    is_listed = F.col("change_type").isin(*NAMING_TYPES)
    return notices.filter(is_valid_notice()).select(
        "ticker",
        "effective_at",
        "change_id",
        is_listed.alias("listed"),
        F.when(is_listed, F.col("company_name")).alias("company_name"),
    )


def registered(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the rows whose ticker has an exact match in the company register."""
    return skew_aware_join(df, companies.select("ticker"), ["ticker"], "left_semi")
