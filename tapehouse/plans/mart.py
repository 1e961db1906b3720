"""A star schema for business-intelligence tools: trade facts with date, ticker and account keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapehouse.functions.times import day_of, month_label
from tapehouse.market.calendar import is_weekday
from tapehouse.market.orders import LINE_FIELDS, explode_lines, with_order_time
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.series import with_row_index
from tapehouse.operators.unions import union_by_name
from tapehouse.sinks.tables import AppendTable, write_table
from tapehouse.sources.arrivals import BatchPlanner
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import resolve_output_dir, scratch_space

UNKNOWN_KEY = -1

_FACT_SCHEMA = """
    doc_id bigint, line_no int, date_key int, ticker_key bigint, account_key bigint, action string,
    shares int, price double, month string
"""


class ReferentialIntegrityError(RuntimeError):
    """A foreign key in the fact table does not match exactly one dimension row."""


class SurrogateKeys:
    """An append-only mapping from a column's values to stable, positive surrogate keys."""

    def __init__(self, spark: SparkSession, base_dir: str, column: str, key: str):
        self.column, self.key = column, key
        schema = StructType.fromDDL(f"{key} bigint, {column} string")
        self.table = AppendTable(spark, base_dir, f"{key}s", schema)

    def assign(self, batch_id: int, df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Generate keys for new values in ``df`` and ``extra_dfs``; return ``df`` with its keys."""
        existing = self.table.read(before=batch_id)
        values = (
            union_by_name(table.select(self.column) for table in (df, *extra_dfs))
            .dropna()
            .distinct()
        )
        new = with_row_index(
            values.join(existing, self.column, "left_anti"), [self.column], self.key
        )
        added = self.table.append(
            batch_id, new.withColumn(self.key, F.col(self.key) + existing.count() + 1)
        )
        keyed = skew_aware_join(df, existing.unionByName(added), [self.column], "left")
        return keyed.fillna({self.key: UNKNOWN_KEY})


def _date_key(day: Column) -> Column:
    return F.coalesce(
        F.year(day) * 10_000 + F.month(day) * 100 + F.day(day), F.lit(UNKNOWN_KEY)
    )


class TradeMart:
    """The ``fact_trades`` table, partitioned by batch and month, and its dimension tables."""

    def __init__(self, companies: DataFrame, holidays: DataFrame, base_dir: str):
        self.spark = companies.sparkSession
        self.folder = base_dir
        self.companies = companies
        self.holidays = holidays
        self.tickers = SurrogateKeys(self.spark, base_dir, "ticker", "ticker_key")
        self.accounts = SurrogateKeys(self.spark, base_dir, "user_id", "account_key")
        schema = StructType.fromDDL(_FACT_SCHEMA)
        self.facts = AppendTable(self.spark, base_dir, "fact_trades", schema, ["month"])

    def load(self, batch_id: int, orders: DataFrame) -> None:
        """Append one fact per order line. Batches must arrive in ID order; each is applied once."""
        if self.facts.is_done(batch_id):
            return
        date_cols = {
            "date_key": _date_key(day_of("timestamp")),
            "month": month_label("timestamp"),
        }
        lines = explode_lines(
            with_order_time(orders).withColumns(date_cols), LINE_FIELDS
        )
        with scratch_space(self.spark):
            keyed = self.accounts.assign(
                batch_id, self.tickers.assign(batch_id, lines, self.companies)
            )
            self.facts.append(batch_id, keyed)

    def publish_dimensions(self) -> dict[str, DataFrame]:
        """Rebuild dimensions from current company and holiday data; return them by key column."""
        dimensions = {
            "date": self._dates(),
            "ticker": self._tickers(),
            "account": self._accounts(),
        }
        stored = {
            f"{name}_key": write_table(dim_df, self.folder, f"dim_{name}")
            for name, dim_df in dimensions.items()
        }
        for key, dim_df in stored.items():
            unique_keys = dim_df.groupBy(key).count().filter(F.col("count") == 1)
            if (
                not self.facts.read()
                .select(key)
                .distinct()
                .join(unique_keys, key, "left_anti")
                .isEmpty()
            ):
                raise ReferentialIntegrityError(
                    f"A fact's {key} does not find exactly one member"
                )
        return stored

    def _with_unknown(self, dim_df: DataFrame, key: str) -> DataFrame:
        return union_by_name(
            [dim_df, self.spark.range(1).select(F.lit(UNKNOWN_KEY).alias(key))]
        )

    def _dates(self) -> DataFrame:
        key = F.col("date_key")
        date_parts = (F.floor(key / 10_000), F.floor(key / 100) % 100, key % 100)
        date_keys = self._with_unknown(
            self.facts.read().select(key), "date_key"
        ).distinct()
        holiday_dates = self.holidays.select(
            F.col("holiday_date").alias("day"), F.lit(True).alias("closed")
        )
        is_trading_day = F.coalesce(
            is_weekday("day") & F.col("closed").isNull(), F.lit(False)
        )
        return (
            date_keys.withColumn(
                "day", F.when(key != UNKNOWN_KEY, F.make_date(*date_parts))
            )
            .join(holiday_dates.distinct(), "day", "left")
            .select(key, "day", is_trading_day.alias("is_trading_day"))
        )

    def _tickers(self) -> DataFrame:
        companies = self.companies.select(
            "ticker", F.lit(True).alias("registered"), "company_name"
        )
        dim_df = self._with_unknown(self.tickers.table.read(), "ticker_key")
        return dim_df.join(companies, "ticker", "left").fillna({"registered": False})

    def _accounts(self) -> DataFrame:
        return self._with_unknown(self.accounts.table.read(), "account_key")


def trade_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new orders into a star schema, and return its facts joined to their dimensions.

    Keys are stable across loads. A missing date, ticker or account maps to the key -1.
    """
    reference_tables = read_tables(spark, data_dir, "company_info", "market_holidays")
    mart = TradeMart(*reference_tables, resolve_output_dir(spark, out_dir))
    for batch in BatchPlanner(mart.facts, data_dir, "order_docs").pending():
        mart.load(*batch)
    facts = mart.facts.read()
    dimensions = mart.publish_dimensions()
    for key, dim_df in dimensions.items():
        facts = skew_aware_join(facts, dim_df, [key])
    attributes = (
        name for key, df in dimensions.items() for name in df.columns if name != key
    )
    return facts.select(
        "doc_id", "line_no", *dimensions, *attributes, "action", "shares", "price"
    )
