"""Declared schemas of the tables the jobs read, so no scan needs an inference pass."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


# Order lines as exported from the shop system.
INVOICE_LINES = _fields(
    ("invoice_no", LongType()),
    ("stock_code", StringType()),
    ("description", StringType()),
    ("quantity", IntegerType()),
    ("invoice_date", StringType()),
    ("unit_price", DoubleType()),
    ("customer_id", LongType()),
    ("country", StringType()),
)

# Order lines per customer and country, the dashboard table.
CUSTOMER_COUNTS = _fields(("customer_id", LongType()), ("country", StringType()), ("total_orders", LongType()))

# Hourly page-view counts.
ARTICLE_HOURS = _fields(
    ("view_hour", StringType()),
    ("project", StringType()),
    ("article", StringType()),
    ("requests", IntegerType()),
    ("bytes_served", LongType()),
)

# Geolocation of an anonymous edit.
GEOCODING = _fields(
    ("city", StringType()),
    ("country", StringType()),
    ("countryCode2", StringType()),
    ("countryCode3", StringType()),
    ("stateProvince", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

# The fields of one wiki edit notification.
EDIT_BODY = _fields(
    ("channel", StringType()),
    ("comment", StringType()),
    ("delta", IntegerType()),
    ("flag", StringType()),
    ("geocoding", GEOCODING),
    ("isAnonymous", BooleanType()),
    ("isNewPage", BooleanType()),
    ("isRobot", BooleanType()),
    ("isUnpatrolled", BooleanType()),
    ("namespace", StringType()),
    ("page", StringType()),
    ("pageURL", StringType()),
    ("timestamp", StringType()),
    ("url", StringType()),
    ("user", StringType()),
    ("userURL", StringType()),
    ("wikipediaURL", StringType()),
    ("wikipedia", StringType()),
)

# Phone sensor readings as they arrive in JSON lines.
SENSOR_JSON = _fields(
    ("recorded_at", TimestampType()),
    ("device", StringType()),
    ("model", StringType()),
    ("user_code", StringType()),
    ("gt", StringType()),
    ("seq_index", LongType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("z", DoubleType()),
)
