"""Time conversions that do not depend on the session time zone.

Source tables store wall-clock times without a zone (``TIMESTAMP_NTZ``) that
are meant as UTC. These helpers turn them into epoch values, dates and
instants explicitly in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of the shop system's invoice dates, e.g. 12/1/2022 8:26.
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"

_EPOCH = _dt.datetime(1970, 1, 1)


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros_utc(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of a zone-less wall time."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _c(col))


def epoch_seconds_floor(col: Column | str) -> Column:
    """Whole epoch seconds, floored, of a zone-less UTC wall time."""
    micros = epoch_micros_utc(col)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def date_from_epoch_seconds(col: Column | str) -> Column:
    """Calendar date in UTC of epoch seconds."""
    days = F.floor(_c(col) / F.lit(86400)).cast("int")
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), days)


def wall_time_from_epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds as a zone-less UTC wall time."""
    return F.timestamp_add("SECOND", _c(col), _epoch_ntz())


def format_epoch_seconds(col: Column | str, fmt: str) -> Column:
    """Epoch seconds as text in a datetime pattern, rendered in UTC."""
    return F.date_format(wall_time_from_epoch_seconds(col), fmt)


def parse_invoice_date(col: Column | str) -> Column:
    """Invoice date text (``M/d/yyyy H:mm``) to a zone-less timestamp; bad text gives null."""
    return F.try_to_timestamp(_c(col), F.lit(INVOICE_DATE_FORMAT)).cast("timestamp_ntz")


def instant_from_iso(col: Column | str) -> Column:
    """ISO-8601 text such as ``2024-03-01T00:04:17.966Z`` to an instant; bad text gives null."""
    return F.try_to_timestamp(_c(col))
