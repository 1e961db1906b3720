"""Parse company, index and price records from incoming CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import with_value
from tapehouse.functions.parsing import parse_numeral
from tapehouse.functions.times import parse_time

# The fields of each dataset, in column order. ``value`` is the index level or the price.
DATASET_FIELDS = {
    "company_info": ("ticker", "company_name"),
    "market_index": ("timestamp", "value"),
    "stock_prices": ("timestamp", "ticker", "value"),
}
RECORD_FIELDS = ("timestamp", "ticker", "company_name", "value")

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}
# Spark's parser fails the whole job on a line with more fields than this.
_MAX_FIELDS = 20480
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'


def split_csv_lines(files: DataFrame) -> DataFrame:
    """Return ``(file_id, dataset, line_no, line)`` for each non-blank line after a file's header."""
    lines = F.split("content", r"\r?\n")
    return (
        files.filter(F.col("dataset").isin(*DATASET_FIELDS))
        .select("file_id", "dataset", F.posexplode(lines).alias("at", "line"))
        .filter((F.col("at") > 0) & (F.trim("line") != ""))
        .select("file_id", "dataset", (F.col("at") + 1).alias("line_no"), "line")
    )


def _parse_text_fields(fields: tuple[str, ...]) -> Column:
    """Parse the line into a struct of all record fields, with nulls for those its dataset lacks."""
    schema = ", ".join(f"{name} string" for name in (*fields, "misshapen"))

    def add_missing_fields(parsed: Column) -> Column:
        columns = {name: parsed[name] for name in (*fields, "misshapen")}
        null_col = F.lit(None).cast("string")
        return F.struct(
            *(columns.get(n, null_col).alias(n) for n in (*RECORD_FIELDS, "misshapen"))
        )

    return with_value(F.from_csv("line", schema, _CSV_OPTIONS), add_missing_fields)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and the typed record fields, which are null for rejected lines.

    A line is rejected if it has the wrong number of fields or an unparsable timestamp or number.
    Empty fields are valid and become null.
    """
    parse_exprs = [
        F.when(F.col("dataset") == dataset, _parse_text_fields(fields))
        for dataset, fields in DATASET_FIELDS.items()
    ]
    raw_record = F.col("text")
    delimiter_count = F.regexp_count(
        F.regexp_replace("line", _QUOTED_FIELD, ""), F.lit(",")
    )
    is_parsable = delimiter_count < _MAX_FIELDS
    parsed_df = lines.withColumn(
        "text", F.when(is_parsable, F.coalesce(*parse_exprs))
    ).withColumns(
        {
            "timestamp": parse_time(raw_record["timestamp"]),
            "ticker": raw_record["ticker"],
            "company_name": raw_record["company_name"],
            "value": parse_numeral(raw_record["value"]),
        }
    )
    is_accepted = (
        raw_record.isNotNull()
        & raw_record["misshapen"].isNull()
        & (raw_record["timestamp"].isNull() | F.col("timestamp").isNotNull())
        & (raw_record["value"].isNull() | F.col("value").isNotNull())
    )
    return parsed_df.select(
        *lines.columns,
        is_accepted.alias("accepted"),
        *(F.when(is_accepted, F.col(name)).alias(name) for name in RECORD_FIELDS),
    )
