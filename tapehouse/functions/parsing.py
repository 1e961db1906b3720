"""Strict parsers for external text. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import ColumnOrName, as_column, with_value

# A decimal numeral has digits with an optional sign and point: no exponent, unit or spaces.
_NUMERAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_JSON_NUMBER_OR_QUOTED_NUMERAL = rf'\A{_NUMERAL}(?:E-?\d+)?\z|(?<=\A"){_NUMERAL}(?="\z)'
# A parsed variant is limited to 128 MB and is at most five times the size of its source text.
_MAX_SAFE_PARSE_BYTES = 24 << 20


def parse_numeral(text: ColumnOrName) -> Column:
    """Parse a decimal numeral as a double."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_NUMERAL}\z"), text.try_cast("double"))


def parse_json_document(spark: SparkSession, text: ColumnOrName, schema: str) -> Column:
    """Parse exactly one JSON value using ``schema``; fields that do not match become null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel second element, which trailing content
    cannot forge.

    For duplicate keys, the last value is used. Spark only supports this through a session config,
    which this function sets. Valid JSON that exceeds the parser's size limit raises an error
    instead of being treated as malformed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))

    def extract_document(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "string") == sentinel
        is_oversized = parsed.isNull() & (F.octet_length(text) > _MAX_SAFE_PARSE_BYTES)
        size_error = F.raise_error(
            "A JSON text is too large for Spark to parse; split its file"
        )
        return F.when(sentinel_matches, F.try_variant_get(parsed, "$[0]", schema)).when(
            is_oversized & (F.json_array_length(wrapped_json) == 2), size_error
        )

    return with_value(F.try_parse_json(wrapped_json), extract_document)


def _extract_json_numeral(value: Column) -> Column:
    return F.regexp_extract(F.to_json(value), _JSON_NUMBER_OR_QUOTED_NUMERAL, 0)


def parse_json_double(value: Column) -> Column:
    """Parse a variant containing a JSON number or a quoted decimal numeral as a double."""
    return _extract_json_numeral(value).try_cast("double")


def parse_json_integer(value: Column) -> Column:
    """Parse like `parse_json_double`, but truncate toward zero; null on 32-bit overflow."""
    integer_part = F.regexp_replace(_extract_json_numeral(value), r"\.\d*\z", ".0")
    return integer_part.try_cast("double").try_cast("int")
