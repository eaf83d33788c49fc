"""Forecast daily events per country as site trend * day-type seasonality * country share.

Most countries have too few events to fit their own trend, so trend and seasonality are estimated
from site-wide totals. All computations are aggregates over one row per country and day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import day_type
from footfall.operators.lineage import materialize
from footfall.operators.spines import date_spine, get_column_bounds

HORIZON_DAYS = 28
TREND_HALF_LIFE_DAYS = 60
SHARE_HALF_LIFE_DAYS = 120

# Smooth each seasonal factor with this many average days to avoid overfitting rare day types.
SEASONALITY_PRIOR_DAYS = 1

# Added to the day offset variance to shrink the slope when there is only a week or two of history.
TREND_PRIOR_VARIANCE = 50


def _decay_weight(day_offset: Column, half_life: int) -> Column:
    """Return a weight that halves per half-life before the forecast start, clamped above zero."""
    return F.greatest(F.pow(2.0, day_offset / half_life), F.lit(1e-100))


def _forecast_site_total(
    history: DataFrame, start_date: date, day_offset: Column
) -> DataFrame:
    """Return the site-wide forecast over the horizon as ``(date, expected)``."""
    first_date, _ = get_column_bounds(history, "date")
    totals = history.groupBy("date").agg(F.sum("nevents").alias("nevents"))
    calendar = materialize(
        date_spine(
            history.sparkSession, first_date, start_date + timedelta(HORIZON_DAYS - 1)
        )
        .join(totals, "date", "left")
        .fillna(0)
        .withColumns({"day": day_offset, "day_type": day_type("date")})
    )
    training_days = calendar.filter("day < 0")
    [(daily_mean,)] = training_days.agg(F.avg("nevents")).collect()
    normalised_total = F.sum("nevents") / F.lit(daily_mean)
    seasonal_factors = training_days.groupBy("day_type").agg(
        (
            (normalised_total + SEASONALITY_PRIOR_DAYS)
            / (F.count("*") + SEASONALITY_PRIOR_DAYS)
        ).alias("rhythm")
    )
    days = calendar.join(seasonal_factors, "day_type", "left").fillna(
        1.0, subset=["rhythm"]
    )

    # Fit a weighted least squares trend to the seasonally adjusted daily totals.
    x = F.col("day").cast("double")
    y = F.col("nevents") / F.col("rhythm")
    weight = _decay_weight(x, TREND_HALF_LIFE_DAYS)
    mean_x, mean_y, mean_xx, mean_xy = (
        F.sum(weight * term) / F.sum(weight) for term in (x, y, x * x, x * y)
    )
    slope_expr = (mean_xy - mean_x * mean_y) / (
        mean_xx - mean_x**2 + TREND_PRIOR_VARIANCE
    )
    [(intercept, slope)] = (
        days.filter("day < 0").agg(mean_y - slope_expr * mean_x, slope_expr).collect()
    )

    trend = F.greatest(F.lit(intercept) + F.lit(slope) * x, F.lit(0.0))
    return days.filter("day >= 0").select(
        "date", (trend * F.col("rhythm")).alias("expected")
    )


def forecast_events(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Return ``(country, date, forecast)`` for the four weeks from ``start_date``.

    ``daily_counts`` has columns ``(country, date, nevents)``. Only earlier dates are used.
    """
    history = daily_counts.filter(F.col("date") < F.lit(start_date))
    day_offset = F.datediff("date", F.lit(start_date))
    weighted_count = F.sum(
        F.col("nevents") * _decay_weight(day_offset, SHARE_HALF_LIFE_DAYS)
    )
    [(total,)] = history.agg(weighted_count).collect()

    horizon = F.sequence(
        F.lit(start_date), F.date_add(F.lit(start_date), HORIZON_DAYS - 1)
    )
    return (
        history.groupBy("country")
        .agg((weighted_count / F.lit(total)).alias("share"))
        .withColumn("date", F.explode(horizon))
        .join(_forecast_site_total(history, start_date, day_offset), "date")
        .select(
            "country", "date", (F.col("share") * F.col("expected")).alias("forecast")
        )
    )


def backtest(daily_counts: DataFrame) -> DataFrame:
    """Forecast the last four weeks from earlier data and include the ``actual`` counts."""
    _, last_date = get_column_bounds(daily_counts, "date")
    if last_date is None:
        return daily_counts.toDF("country", "date", "actual").withColumn(
            "forecast", F.lit(0.0)
        )
    return (
        forecast_events(daily_counts, last_date - timedelta(HORIZON_DAYS - 1))
        .join(daily_counts, ["country", "date"], "left")
        .select("country", "date", F.zeroifnull("nevents").alias("actual"), "forecast")
    )
