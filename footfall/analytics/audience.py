"""Exact active-user counts and cohort retention.

Facts are deduplicated to one row per visitor and day (or week) before any window function runs.
The size of a visitor's window partition is then bounded by the date range, not by event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.analytics.facts import facts_with_date
from footfall.operators.lineage import materialize
from footfall.operators.spines import date_spine, get_column_bounds
from footfall.schemas import VISITOR
from footfall.storage.warehouse import StarSchema

ROLLING_DAYS = (1, 7, 28)


def rolling_active_users(star: StarSchema) -> DataFrame:
    """Count distinct visitors and users over the 1, 7 and 28 days ending on each date.

    On any date, a member is counted only through their most recent active day: each active day is
    carried forward until the next one. This turns sliding-window distinct counts into plain sums.
    """
    audiences = {
        "visitors": F.col(VISITOR),
        "users": F.col("ha_user_key").cast("string"),
    }
    members = F.posexplode(F.array(*audiences.values())).alias("audience", "member")
    active_days = (
        facts_with_date(star)
        .select("date", members)
        .filter("member IS NOT NULL")
        .distinct()
    )

    next_active_day = F.lead("date").over(
        Window.partitionBy("audience", "member").orderBy("date")
    )
    n_days = F.least(F.datediff(next_active_day, "date"), F.lit(max(ROLLING_DAYS)))
    interval_counts = materialize(
        active_days.withColumn("n_days", n_days)
        .groupBy("audience", "date", "n_days")
        .count()
    )

    age = F.col("age")
    exploded = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1))
    )
    active_counts = exploded.groupBy(F.date_add("date", age).alias("date")).agg(
        *(
            F.sum(
                F.when((F.col("audience") == index) & (age < days), F.col("count"))
            ).alias(f"{name}_{days}d")
            for index, name in enumerate(audiences)
            for days in ROLLING_DAYS
        )
    )
    calendar = date_spine(
        interval_counts.sparkSession, *get_column_bounds(interval_counts, "date")
    )
    return calendar.join(active_counts, "date", "left").fillna(0)


def weekly_retention(star: StarSchema) -> DataFrame:
    """Compute weekly retention, grouping visitors into cohorts by the week of their first event."""
    active_weeks = (
        facts_with_date(star)
        .select(VISITOR, F.trunc("date", "week").alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy(VISITOR))
    activity = materialize(
        active_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("n_active"))
    )

    _, last_week = get_column_bounds(activity, "week")
    weeks = F.sequence(
        "cohort_week", F.lit(last_week).cast("date"), F.expr("INTERVAL 7 DAYS")
    )
    spine = activity.filter("week = cohort_week").select(
        "cohort_week",
        F.col("n_active").alias("cohort_size"),
        F.explode(weeks).alias("week"),
    )
    n_active = F.zeroifnull("n_active")
    return spine.join(activity, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_size",
        n_active.alias("n_active"),
        (n_active / F.col("cohort_size")).alias("retention"),
    )
