"""Schemas of the landed event logs.

Every log starts with two landing columns: ``seq`` (arrival number, unique,
ascending in arrival order) and ``arrived`` (arrival time, UTC). The remaining
columns are the record fields as sent.
"""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _log(*fields: StructField) -> StructType:
    return StructType([StructField("seq", LongType(), False),
                       StructField("arrived", TimestampType(), False), *fields])


BEHAVIOR_LOG = _log(
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", IntegerType()),
    StructField("behavior", StringType()),
    StructField("ts", LongType()),          # event time, epoch seconds
)

AD_CLICK_LOG = _log(
    StructField("user_id", LongType()),
    StructField("ad_id", LongType()),
    StructField("province", StringType()),
    StructField("city", StringType()),
    StructField("ts", LongType()),          # click time, epoch seconds
)

APP_ACTIONS = _log(
    StructField("user_id", LongType()),
    StructField("behavior", StringType()),
    StructField("channel", StringType()),
    StructField("ts", LongType()),          # event time, epoch milliseconds
)

ORDER_LOG = _log(
    StructField("order_id", LongType()),
    StructField("event_type", StringType()),
    StructField("tx_id", StringType()),
    StructField("event_time", LongType()),  # epoch seconds
)

RECEIPT_LOG = _log(
    StructField("tx_id", StringType()),
    StructField("pay_channel", StringType()),
    StructField("event_time", LongType()),  # epoch seconds
)

# Raw lines: one string column after the landing columns.
SENSOR_FEED = _log(StructField("line", StringType()))
TEXT_LINES = _log(StructField("line", StringType()))

# Typed water-level readings produced by parsing ``sensor_feed``.
SENSOR_READING = _log(
    StructField("id", StringType()),
    StructField("ts", LongType()),
    StructField("vc", IntegerType()),
)

LOG_SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG,
    "ad_click_log": AD_CLICK_LOG,
    "app_actions": APP_ACTIONS,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "sensor_feed": SENSOR_FEED,
    "text_lines": TEXT_LINES,
}
