"""Explicit schemas for the raw tables. Sources are never read with schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct_type(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_LINE_SCHEMA = _struct_type(
    ticker=StringType(), action=StringType(), shares=IntegerType(), price=DoubleType()
)

TABLE_SCHEMAS = {
    "order_docs": _struct_type(
        doc_id=LongType(),
        received_at=TimestampNTZType(),
        timestamp=StringType(),
        transaction_id=StringType(),
        user_id=StringType(),
        transactions=ArrayType(ORDER_LINE_SCHEMA),
    ),
    "order_feed": _struct_type(
        message_id=LongType(), received_at=TimestampNTZType(), payload=StringType()
    ),
    "order_files": _struct_type(
        file_id=LongType(), file_name=StringType(), content=StringType()
    ),
    "broker_lines": _struct_type(
        transaction_id=StringType(),
        line_no=IntegerType(),
        timestamp=TimestampNTZType(),
        user_id=StringType(),
        ticker=StringType(),
        action=StringType(),
        shares=IntegerType(),
        price=DoubleType(),
    ),
    "stock_prices": _struct_type(
        timestamp=TimestampNTZType(), ticker=StringType(), price=DoubleType()
    ),
    "market_index": _struct_type(
        timestamp=TimestampNTZType(), index_value=DecimalType(10, 2)
    ),
    "company_info": _struct_type(ticker=StringType(), company_name=StringType()),
    "market_files": _struct_type(
        file_id=LongType(),
        file_name=StringType(),
        dataset=StringType(),
        content=StringType(),
    ),
    "listing_changes": _struct_type(
        change_id=LongType(),
        effective_at=TimestampNTZType(),
        ticker=StringType(),
        change_type=StringType(),
        company_name=StringType(),
        new_ticker=StringType(),
    ),
    "market_holidays": _struct_type(holiday_date=DateType(), holiday_name=StringType()),
}


def to_string_schema(data_type: DataType) -> DataType:
    """Convert every leaf type to string, so one malformed value cannot invalidate its record."""
    if isinstance(data_type, StructType):
        return _struct_type(
            **{field.name: to_string_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    return StringType()
