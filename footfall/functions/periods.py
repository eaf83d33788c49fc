"""Time ranges in the events API's ``start::end`` format, and the time slices used for polling."""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.moments import (
    OPTIONAL_PADDING_PATTERN,
    WHOLE_SECONDS_PATTERN,
    floor_minutes,
    minutes,
    moment,
    parse_timestamp,
)

SEPARATOR = "::"
SLICE_MINUTES = 5
SLICE = timedelta(minutes=SLICE_MINUTES)


def parse_bound(text: str) -> datetime:
    """Parse a range bound passed as an argument; raise ``ValueError`` if it is malformed."""
    if not re.fullmatch(OPTIONAL_PADDING_PATTERN, text):
        raise ValueError(f"expected a time as YYYY-MM-DD HH:MM:SS, got {text!r}")
    return datetime(*map(int, re.split("[- :]", text)))


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. Omitting a bound leaves that side unbounded."""

    start: datetime = datetime.min
    end: datetime = datetime.max

    @classmethod
    def parse(cls, timeperiod: str) -> "Period":
        """Parse a ``start::end`` filter. A reversed range is valid and matches nothing."""
        bounds = timeperiod.split(SEPARATOR)
        if len(bounds) != 2:
            raise ValueError(
                f"expected a range as start{SEPARATOR}end, got {timeperiod!r}"
            )
        return cls(*map(parse_bound, bounds))

    @classmethod
    def of_job(cls, start: str | None, end: str | None) -> "Period":
        """Parse a job's optional bounds; raise ``ValueError`` if the range is reversed."""
        period = cls(
            datetime.min if start is None else parse_bound(start),
            datetime.max if end is None else parse_bound(end),
        )
        if period.start > period.end:
            raise ValueError(f"the start {start!r} lies after the end {end!r}")
        return period

    def in_whole_slices(self) -> "Period":
        """Expand the range to midnight-aligned slice boundaries. Both bounds are required."""
        if self.start == datetime.min or self.end == datetime.max:
            raise ValueError("polling needs both a start and an end")
        start_pad = (self.start - datetime.min) % SLICE
        end_pad = (datetime.min - self.end) % SLICE
        return Period(self.start - start_pad, self.end + end_pad)

    def holds(self, timestamp: Column) -> Column:
        """Return true for timestamps within the range."""
        return timestamp.between(moment(self.start), moment(self.end))


ALL_TIME = Period()


def period_bounds(timeperiod: Column, pattern: str) -> Column:
    """Parse a range into ``n_bounds``, ``start_time`` and ``end_time`` columns in a ``select``.

    Bounds that cannot be parsed are null.
    """
    parts = F.split(timeperiod, SEPARATOR)
    pair = F.when(F.size(parts) == 2, parts)
    bounds = F.struct(
        F.size(parts).alias("n_bounds"),
        parse_timestamp(F.get(pair, 0), pattern).alias("start_time"),
        parse_timestamp(F.get(pair, 1), pattern).alias("end_time"),
    )
    return F.inline(F.array(bounds))


def format_timeperiod(start: Column, end: Column) -> Column:
    """Format whole-second bounds as the ``start::end`` string the API expects."""
    return F.concat(start.cast("string"), F.lit(SEPARATOR), end.cast("string"))


def _format_compact_timestamp(timestamp: Column) -> Column:
    """Format with integer arithmetic, several times faster than datetime formatting per event."""
    day = timestamp.cast("date")
    date_digits = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    time_digits = (
        F.hour(timestamp) * 10_000 + F.minute(timestamp) * 100 + F.second(timestamp)
    )
    return F.concat(
        F.lpad(date_digits, 8, "0"), F.lit("T"), F.lpad(time_digits, 6, "0")
    )


def batch_id(start: Column, end: Column) -> Column:
    """The name of a fetched range, such as ``20220117T000000_20220117T000500``."""
    return F.concat(
        _format_compact_timestamp(start), F.lit("_"), _format_compact_timestamp(end)
    )


def batch_bounds(batch: Column) -> Column:
    """Parse a batch id into the same columns as :func:`period_bounds`."""
    timestamp_pattern = "([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})"
    pattern = rf"\A{timestamp_pattern}_{timestamp_pattern}\z"
    replacement = f"$1-$2-$3 $4:$5:$6{SEPARATOR}$7-$8-$9 $10:$11:$12"
    timeperiod = F.when(
        batch.rlike(pattern), F.regexp_replace(batch, pattern, replacement)
    )
    return period_bounds(timeperiod, WHOLE_SECONDS_PATTERN)


def slice_start(timestamp: Column) -> Column:
    """Return the start of the five-minute slice (end-exclusive) containing ``timestamp``."""
    return floor_minutes(timestamp, SLICE_MINUTES)


def slice_end(start: Column) -> Column:
    """Return the end of the slice that begins at ``start``."""
    return start + minutes(SLICE_MINUTES)
