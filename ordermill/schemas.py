"""Explicit schemas for all job inputs. Timestamps have no time zone."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ORDER_FIELDS = {
    "order_number": StringType(),
    "product_type": StringType(),
    "order_date": TimestampNTZType(),
    "customer_age": IntegerType(),
    "order_quantity": IntegerType(),
    "delivery_postcode": LongType(),
    "billing_postcode": LongType(),
    "dispatch_status": StringType(),
    "dispatch_date": TimestampNTZType(),
    "delivery_status": StringType(),
    "delivery_date": TimestampNTZType(),
}
ORDER_COLUMNS = tuple(_ORDER_FIELDS)

ORDER_SCHEMA = _struct(**_ORDER_FIELDS)

# An order maintained by a streaming job, with the id of the message that last updated it.
STREAMED_ORDER_SCHEMA = _struct(**_ORDER_FIELDS, feed_id=LongType())

# A feed message: the full state of one order. Rows that share a feed_id are replays.
MESSAGE_SCHEMA = _struct(
    feed_id=LongType(), arrived_at=TimestampNTZType(), **_ORDER_FIELDS
)

# An order's stage durations in hours, and the value ``u`` in [0, 1) that selects its outcome.
TIMINGS_SCHEMA = _struct(
    order_number=StringType(),
    received_h=DoubleType(),
    confirmed_h=DoubleType(),
    dispatched_h=DoubleType(),
    transit_h=DoubleType(),
    delivered_h=DoubleType(),
    failed_h=DoubleType(),
    u=DoubleType(),
)

POSTCODE_SCHEMA = _struct(id=LongType(), postcode=StringType())

POSTCODE_LINE_SCHEMA = _struct(line_no=LongType(), line=StringType())

REQUEST_SCHEMA = _struct(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    route=StringType(),
    type_arg=StringType(),
    group_arg=StringType(),
)

SNAPSHOT_SCHEMA = _struct(
    snapshot_id=LongType(),
    object_key=StringType(),
    saved_at=TimestampNTZType(),
    body=StringType(),
)

PLANNED_BATCH_SCHEMA = _struct(
    plan_id=LongType(), order_day=DateType(), order_count=IntegerType()
)

COUNT_MAP_TYPE = MapType(StringType(), LongType())

# The sales report, with its fields in serialization order.
REPORT_SCHEMA = _struct(
    full_total=LongType(),
    total_sold_units=LongType(),
    type_total=COUNT_MAP_TYPE,
    delivery_status=COUNT_MAP_TYPE,
    dispatch_status=COUNT_MAP_TYPE,
    orders_by_day=COUNT_MAP_TYPE,
    orders_by_month=COUNT_MAP_TYPE,
    orders_by_year=COUNT_MAP_TYPE,
    top_postcodes=COUNT_MAP_TYPE,
    bill_match_deliv=LongType(),
    ages=COUNT_MAP_TYPE,
)
REPORT_SCALAR_FIELDS = tuple(
    field.name for field in REPORT_SCHEMA if field.dataType != COUNT_MAP_TYPE
)
REPORT_MAP_FIELDS = tuple(
    field.name for field in REPORT_SCHEMA if field.dataType == COUNT_MAP_TYPE
)
