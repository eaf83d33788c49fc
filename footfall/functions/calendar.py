"""Calendar attributes of a date or timestamp column, including US federal holidays."""

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLIDAY = "Holiday"

# English names are looked up by index, which is much cheaper than formatting a date.
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
_MONDAY, _THURSDAY, _FRIDAY = 0, 3, 4

# Federal holidays on a fixed date: month, day, first year.
_FIXED_HOLIDAYS = ((1, 1, 1), (6, 19, 2021), (7, 4, 1), (11, 11, 1), (12, 25, 1))

# Federal holidays on a specific weekday: month, weekday, earliest day of the month, first year.
_FLOATING_HOLIDAYS = (
    (1, _MONDAY, 15, 1986),
    (2, _MONDAY, 15, 1),
    (5, _MONDAY, 25, 1),
    (9, _MONDAY, 1, 1),
    (10, _MONDAY, 8, 1),
    (11, _THURSDAY, 22, 1),
)


def _observed_days() -> dict[int, list[tuple[int, int, int]]]:
    """Return every ``(month, day, weekday)`` on which a holiday is observed, keyed by first year."""
    observed = defaultdict(list)
    for month, day, first_year in _FIXED_HOLIDAYS:
        observed[first_year] += [
            (month, day, weekday) for weekday in range(_MONDAY, _FRIDAY + 1)
        ]
        for offset_days, weekday in ((-1, _FRIDAY), (1, _MONDAY)):
            observed_date = date(2001, month, day) + timedelta(offset_days)
            observed[first_year].append(
                (observed_date.month, observed_date.day, weekday)
            )
    for month, weekday, earliest_day, first_year in _FLOATING_HOLIDAYS:
        observed[first_year] += [
            (month, day, weekday) for day in range(earliest_day, earliest_day + 7)
        ]
    return observed


def is_us_holiday(column: str) -> Column:
    """Return true if a US federal holiday is observed on the date.

    A fixed holiday on a Saturday moves to the Friday before, one on a Sunday to the Monday after.
    """
    day_code_sql = f"month({column}) * 1000 + day({column}) * 10 + weekday({column})"
    conditions = []
    for first_year, days in _observed_days().items():
        holiday_codes = ", ".join(
            str(month * 1000 + day * 10 + weekday) for month, day, weekday in days
        )
        conditions.append(
            f"{day_code_sql} IN ({holiday_codes}) AND year({column}) >= {first_year}"
        )
    return F.expr(" OR ".join(conditions))


def quarter_label(column: str) -> Column:
    """Return the year and quarter, such as ``2021Q4``."""
    return F.concat(
        F.year(column).cast("string"), F.lit("Q"), F.quarter(column).cast("string")
    )


def month_name(column: str) -> Column:
    """Return the English name of the month."""
    return F.get(F.split(F.lit(_MONTHS), " "), F.month(column) - 1)


def weekday_name(column: str) -> Column:
    """Return the English name of the weekday."""
    return F.get(F.split(F.lit(_WEEKDAYS), " "), F.weekday(column))


def day_type(column: str) -> Column:
    """Return ``Holiday`` on an observed federal holiday, otherwise the weekday name."""
    return F.when(is_us_holiday(column), HOLIDAY).otherwise(weekday_name(column))


def calendar_attributes(column: str) -> dict[str, Column]:
    """Return the attribute columns of the date dimension, for ``DataFrame.withColumns``."""
    return {
        "month": month_name(column),
        "is_holiday": is_us_holiday(column),
        "year": F.year(column),
        "quarter": quarter_label(column),
        "day": weekday_name(column),
    }
