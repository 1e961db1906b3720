"""Company register upserts, company name history and ticker change resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapehouse.functions.times import day_of
from tapehouse.market.listings import is_valid_notice, listing_changes
from tapehouse.market.orders import explode_lines
from tapehouse.operators.graph import resolve_chains
from tapehouse.operators.series import apply_row_window
from tapehouse.sinks.tables import BUCKETS, MergeTable, with_bucket, write_table
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import resolve_output_dir

# Snapshot date of the company_info table.
REGISTER_DATE = date(2024, 9, 1)

_CHANGE_SCHEMA = (
    "ticker string, effective_at timestamp_ntz, change_id bigint, listed boolean, "
    "company_name string, bucket int"
)


def _change_table(
    spark: SparkSession, folder: str, name: str, extra_column: str
) -> MergeTable:
    schema = StructType.fromDDL(f"{_CHANGE_SCHEMA}, {extra_column}")
    return MergeTable(spark, folder, name, schema, partition_by="bucket")


def _latest_changes(entries: DataFrame) -> DataFrame:
    # Initial snapshot rows have a null effective_at, so any notice takes precedence.
    latest_change = F.max(
        F.struct("effective_at", "change_id", "listed", "company_name")
    )
    return (
        entries.groupBy("bucket", "ticker")
        .agg(
            latest_change.alias("deciding"),
            F.bool_or("was_registered").alias("was_registered"),
        )
        .select("bucket", "ticker", "deciding.*", "was_registered")
    )


def merge_register(
    companies: DataFrame, notices: DataFrame, folder: str, as_of: date = REGISTER_DATE
) -> DataFrame:
    """Upsert notices effective on or after ``as_of`` into the stored register and return it.

    The first call stores ``companies`` as the initial snapshot. The latest notice per ticker takes
    precedence. Delisted tickers are kept as tombstones (``listed`` is false) so that an older,
    late-arriving notice cannot relist them.
    """
    spark = notices.sparkSession
    table = _change_table(spark, folder, "company_register", "was_registered boolean")
    initial_snapshot = with_bucket(companies, "ticker").withColumns(
        {"listed": F.lit(True), "was_registered": F.lit(True)}
    )
    table.rewrite(0, range(BUCKETS), lambda _: initial_snapshot)
    changes = listing_changes(notices).filter(day_of("effective_at") >= as_of)
    updates = with_bucket(changes, "ticker").withColumn("was_registered", F.lit(False))
    table.merge(table.next_batch(), updates, _latest_changes)
    status = (
        F.when(F.col("change_id").isNull(), "kept")
        .when(F.col("was_registered"), "updated")
        .otherwise("inserted")
    )
    listed_companies = table.read().filter(F.col("listed"))
    return listed_companies.select(
        "ticker", "company_name", "change_id", status.alias("status")
    )


def company_register_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REGISTER_DATE,
) -> DataFrame:
    """Update the company register from the exchange's listing notices.

    Notices without a ticker, a timestamp or a known type are written to ``unusable_notices``.
    """
    companies, notices = read_tables(spark, data_dir, "company_info", "listing_changes")
    folder = resolve_output_dir(spark, out_dir)
    write_table(notices.filter(~is_valid_notice()), folder, "unusable_notices")
    return merge_register(companies, notices, folder, as_of)


def _build_validity_periods(changes: DataFrame) -> DataFrame:
    deduplicated = (
        changes.groupBy("bucket", "ticker", "effective_at")
        .agg(F.max(F.struct("change_id", "listed", "company_name")).alias("change"))
        .select("bucket", "ticker", "effective_at", "change.*")
    )
    return apply_row_window(
        deduplicated,
        ["ticker"],
        ["effective_at"],
        lambda window: {"valid_to": F.lead("effective_at").over(window)},
        after=1,
    )


def merge_name_history(notices: DataFrame, folder: str) -> DataFrame:
    """Merge notices into the stored name history and return its listed periods.

    The table also stores the periods in which a ticker was not listed, so a late-arriving notice
    splits or closes the correct period regardless of arrival order.
    """
    table = _change_table(
        notices.sparkSession, folder, "name_history", "valid_to timestamp_ntz"
    )
    table.merge(
        table.next_batch(),
        with_bucket(listing_changes(notices), "ticker"),
        _build_validity_periods,
    )
    listed_periods = table.read().filter(F.col("listed"))
    return listed_periods.select(
        "ticker",
        F.col("effective_at").alias("valid_from"),
        "valid_to",
        "company_name",
        "change_id",
        F.col("valid_to").isNull().alias("is_current"),
    )


def company_name_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of company names per ticker.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current name. This
    allows historical trades to be reported under the name that was valid at trade time.
    """
    notices = read_table(spark, data_dir, "listing_changes")
    return merge_name_history(notices, resolve_output_dir(spark, out_dir))


def resolve_final_symbols(notices: DataFrame) -> DataFrame:
    """Return ``(ticker, final_ticker, hops)`` per retired symbol, with nulls for cyclic chains."""
    is_symbol_change = (F.col("change_type") == "move") & F.col(
        "new_ticker"
    ).isNotNull()
    edges = (
        notices.filter(is_valid_notice() & is_symbol_change)
        .groupBy(F.col("ticker").alias("node"))
        .agg(
            F.max_by("new_ticker", F.struct("effective_at", "change_id")).alias(
                "target"
            )
        )
    )
    return resolve_chains(edges).select(
        F.col("node").alias("ticker"),
        F.col("target").alias("final_ticker"),
        F.col("hops").cast("int").alias("hops"),
    )


def ticker_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired symbol to its current ticker and count the old symbol's order lines.

    ``line_count`` shows how many lines could be recovered by remapping them.
    """
    notices, orders = read_tables(spark, data_dir, "listing_changes", "order_docs")
    lines = explode_lines(orders, ["ticker"])
    line_counts = lines.groupBy("ticker").agg(F.count("*").alias("line_count"))
    return (
        resolve_final_symbols(notices)
        .join(line_counts, "ticker", "left")
        .fillna({"line_count": 0})
    )
