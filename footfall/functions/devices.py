"""Device attributes derived from the ``browser`` and ``os`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ColumnOrName, has_text

MOBILE = "mobile"
DESKTOP = "desktop"
UNKNOWN_DEVICE = "unknown"


def has_device(browser: ColumnOrName = "browser", os: ColumnOrName = "os") -> Column:
    """Return true if both ``browser`` and ``os`` are non-blank."""
    return has_text(browser) & has_text(os)


def device_observation(time_column: str) -> Column:
    """Return a ``(time, browser, os)`` struct, or null if the browser or OS is blank.

    The struct sorts by time first, so its minimum is the earliest observation.
    """
    return F.when(
        has_device(), F.struct(F.col(time_column).alias("time"), "browser", "os")
    )


def device_type(browser: ColumnOrName = "browser", os: ColumnOrName = "os") -> Column:
    """Classify the device as ``mobile``, ``desktop`` or ``unknown``.

    Case and surrounding whitespace are ignored. A mobile browser on Windows is treated as
    inconsistent and classified as ``unknown``.
    """
    is_mobile_browser = F.lower(browser).contains("mobile")
    is_android = F.lower(os).rlike(r"\A\p{IsWhite_Space}*android\p{IsWhite_Space}*\z")
    return (
        F.when(is_mobile_browser & F.lower(os).contains("windows"), UNKNOWN_DEVICE)
        .when(is_mobile_browser | is_android, MOBILE)
        .when(has_device(browser, os), DESKTOP)
        .otherwise(UNKNOWN_DEVICE)
    )
