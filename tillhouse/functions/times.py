"""Calendar and delivery measures. All timestamps and calculations are time zone independent."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, make_dt_interval, month, year

from tillhouse.functions.columns import ColumnOrName, column

# Order lifecycle timestamp columns.
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"

PERIOD_COLUMNS = ("purchase_year", "purchase_month")


def timestamp_literal(text: str) -> Column:
    """Return a `timestamp_ntz` literal. A date-only string resolves to midnight."""
    return lit(text).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return make_dt_interval(lit(count))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (column(end) - column(start)).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return seconds_between(start, end) / (24 * 60 * 60)


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key that orders later timestamps first."""
    return timestamp_literal("1970-01-01") - column(timestamp)


def is_late(
    delivered: ColumnOrName = DELIVERED_AT, estimated: ColumnOrName = ESTIMATED_DELIVERY
) -> Column:
    """Check whether delivery was after the estimated time. Returns null if either is null."""
    return column(delivered) > column(estimated)


def delivery_measures() -> dict[str, Column]:
    """Return calendar days from purchase to actual and estimated delivery, and the late flag."""
    return {
        "delivery_days": datediff(DELIVERED_AT, PURCHASED_AT),
        "estimated_days": datediff(ESTIMATED_DELIVERY, PURCHASED_AT),
        "is_late_delivery": is_late(),
    }


def period_columns(timestamp: ColumnOrName = PURCHASED_AT) -> dict[str, Column]:
    """Return the purchase year and month (1-12) columns."""
    return dict(zip(PERIOD_COLUMNS, (year(timestamp), month(timestamp))))


def month_index(timestamp: ColumnOrName) -> Column:
    """Return months since January of year 0, so consecutive months differ by one."""
    return year(timestamp) * 12 + month(timestamp) - 1
