"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_EXPORT = _build_schema(
    user_id=_LONG,
    post_id=_LONG,
    action=_STRING,
    event_time=_TIMESTAMP,
    os=_STRING,
    source=_STRING,
)
FEED_ACTIONS = StructType([*FEED_EXPORT, StructField("received_at", _TIMESTAMP)])
MESSAGE_ACTIONS = _build_schema(
    user_id=_LONG,
    event_time=_TIMESTAMP,
    os=_STRING,
    source=_STRING,
    received_at=_TIMESTAMP,
)
USERS = _build_schema(
    uid=_LONG,
    country=_STRING,
    visit_days=_STRING,
    coins=_DOUBLE,
    was_premium=_INT,
    is_premium=_INT,
    total_revenue=_LONG,
)
TRANSACTIONS = _build_schema(
    uid=_LONG,
    country=_STRING,
    joined_at=_TIMESTAMP,
    paid_at=_TIMESTAMP,
    revenue=_LONG,
    payment_id=_LONG,
    from_page=_STRING,
    product_type=_STRING,
)
INVOICES = _build_schema(
    invoice_no=_STRING,
    customer_code=_STRING,
    invoice_date=_TIMESTAMP,
    amount=DecimalType(18, 2),
)
EXPORT_LINES = _build_schema(
    line_id=_LONG, dataset=_STRING, file_name=_STRING, line_no=_LONG, line_text=_STRING
)
COUNTRY_REGIONS = _build_schema(country=_STRING, region=_STRING)
ORDERS = _build_schema(
    o_orderkey=_LONG, o_custkey=_LONG, o_totalprice=_DOUBLE, o_orderdate=_TIMESTAMP
)
CUSTOMER = _build_schema(c_custkey=_LONG, c_mktsegment=_STRING)

TABLES = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "users_a1": USERS,
    "users_a2": USERS,
    "users_b": USERS,
    "transactions_a1": TRANSACTIONS,
    "transactions_a2": TRANSACTIONS,
    "transactions_b": TRANSACTIONS,
    "invoices": INVOICES,
    "export_lines": EXPORT_LINES,
    "country_regions": COUNTRY_REGIONS,
    "orders": ORDERS,
    "customer": CUSTOMER,
}
