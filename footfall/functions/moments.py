"""Arithmetic on event timestamps.

Event timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``unix_micros``
convert them through the session time zone, which shifts values in a daylight-saving gap. The
functions here avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schemas import TIMESTAMP_NTZ

# Accepted timestamp formats: zero-padded, zero-padded with optional fraction, and optionally padded.
WHOLE_SECONDS_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
FRACTIONAL_SECONDS_PATTERN = WHOLE_SECONDS_PATTERN + r"(\.[0-9]{1,6})?"
OPTIONAL_PADDING_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
)


def moment(value: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value and value.isoformat(" ")).cast(TIMESTAMP_NTZ)


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def microsecond() -> Column:
    """Return an interval of one microsecond, the resolution of a timestamp."""
    return F.expr("INTERVAL 1 MICROSECOND")


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a timestamp that fully matches ``pattern``. Other formats and invalid dates become null."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(TIMESTAMP_NTZ))


def floor_seconds(time: Column, bucket_seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``bucket_seconds``, which must evenly divide a day."""
    origin = moment(datetime.min)
    elapsed = (time - origin).cast("long")
    return origin + (elapsed - elapsed % bucket_seconds).cast("interval second")


def floor_minutes(time: Column, bucket_minutes: int) -> Column:
    """Round ``time`` down to a multiple of ``bucket_minutes``. See :func:`floor_seconds`."""
    return floor_seconds(time, 60 * bucket_minutes)


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the start of the hour."""
    return floor_minutes(time, 60)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")
