"""Date and time spines that let reports include periods with no data."""

from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.moments import minutes, moment


def get_column_bounds(df: DataFrame, column: Column | str) -> tuple[Any, Any]:
    """Return a column's minimum and maximum, or ``(None, None)`` if there are no rows."""
    [(min_value, max_value)] = df.agg(F.min(column), F.max(column)).collect()
    return min_value, max_value


def date_spine(spark: SparkSession, start: date | None, end: date | None) -> DataFrame:
    """Generate one ``date`` row per day in ``[start, end]``; empty if either bound is None."""
    n_days = 0 if start is None or end is None else (end - start).days + 1
    date_expr = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(n_days).select(date_expr.alias("date"))


def time_spine(
    spark: SparkSession,
    start: datetime | None,
    end: datetime | None,
    step_minutes: int,
    output_column: str,
) -> DataFrame:
    """Generate a timestamp every ``step_minutes`` in ``[start, end]``; empty if either bound is None."""
    n_steps = (
        0
        if start is None or end is None
        else (end - start) // timedelta(minutes=step_minutes) + 1
    )
    return spark.range(n_steps).select(
        (moment(start) + minutes(step_minutes) * F.col("id")).alias(output_column)
    )
