"""Warehouse traffic breakdowns by geography, time and device."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.analytics.facts import daily_country_counts, with_fact_country
from footfall.etl.countries import with_geography
from footfall.functions.calendar import day_type, quarter_label
from footfall.functions.devices import UNKNOWN_DEVICE, device_type
from footfall.functions.users import UNAUTHENTICATED, user_type
from footfall.operators.lineage import materialize
from footfall.operators.spines import date_spine, get_column_bounds
from footfall.schemas import DEVICE_DIM, TIME_DIM, UNKNOWN, USER_DIM, VISITOR
from footfall.storage.warehouse import StarSchema

ALL = "ALL"
GEOGRAPHY_LEVELS = ["country", "continent", "total"]


def _label_subtotals(col_name: str) -> Column:
    """Return a grouping column with its subtotal rows labelled ``ALL``."""
    return F.when(F.grouping(col_name) == 1, ALL).otherwise(F.col(col_name))


def by_geography(star: StarSchema, countries: DataFrame) -> DataFrame:
    """Roll up events, visitors and users by country, by continent and overall.

    ``share`` is each row's fraction of the events at its parent level.
    """
    audiences = star.facts.groupBy("location_key", VISITOR, "ha_user_key").count()
    enriched = with_geography(with_fact_country(audiences, star), countries)
    totals = enriched.rollup("continent", "country").agg(
        F.get(F.lit(GEOGRAPHY_LEVELS), F.bit_count(F.grouping_id())).alias("level"),
        F.struct(
            *(_label_subtotals(name).alias(name) for name in ("continent", "country"))
        ).alias("place"),
        F.sum("count").alias("nevents"),
        F.count_distinct(VISITOR).alias("n_visitors"),
        F.count_distinct("ha_user_key").alias("n_users"),
    )
    parent_window = Window.partitionBy(
        "level", F.when(F.col("level") == "country", F.col("continent"))
    )
    share = F.col("nevents") / F.sum("nevents").over(parent_window)
    flattened = totals.select("level", "place.*", "nevents", "n_visitors", "n_users")
    return flattened.withColumn("share", share)


def by_quarter_device_and_user(star: StarSchema) -> DataFrame:
    """Count events and visitors by quarter, device type and user type, with all subtotals."""
    labels = {
        "device_type": (DEVICE_DIM, device_type(), UNKNOWN_DEVICE),
        "user_type": (USER_DIM, user_type(), UNAUTHENTICATED),
        "quarter": (TIME_DIM, quarter_label("time"), UNKNOWN),
    }
    facts = star.facts
    for name, (dimension, label, default_label) in labels.items():
        lookup_df = star.members(dimension).select(
            dimension.fact_key, label.alias(name)
        )
        facts = star.attach(facts, lookup_df).fillna(default_label, subset=[name])

    # The cube expands its input eightfold, so pre-aggregate to roughly one row per visitor.
    cube_cols = ("quarter", "device_type", "user_type")
    cube = facts.groupBy(*cube_cols, VISITOR).count().cube(*cube_cols)
    return cube.agg(
        F.struct(*(_label_subtotals(name).alias(name) for name in cube_cols)).alias(
            "cell"
        ),
        F.sum("count").alias("nevents"),
        F.count_distinct(VISITOR).alias("n_visitors"),
    ).select("cell.*", "nevents", "n_visitors")


def by_day_type(star: StarSchema) -> DataFrame:
    """Average each country's daily events by day of week, treating federal holidays separately."""
    daily = daily_country_counts(star)
    day_type_col = day_type("date").alias("day_type")
    calendar = date_spine(daily.sparkSession, *get_column_bounds(daily, "date"))

    # Collects at most eight rows: one per day of the week, plus one for holidays.
    day_counts = [
        F.lit(value)
        for row in calendar.groupBy(day_type_col).count().collect()
        for value in row
    ]
    day_types = F.explode(F.create_map(day_counts).cast("map<string, bigint>"))
    spine = (
        daily.select("country")
        .distinct()
        .select("*", day_types.alias("day_type", "n_days"))
    )

    event_counts = daily.groupBy("country", day_type_col).agg(
        F.sum("nevents").alias("nevents")
    )
    return (
        spine.join(event_counts, ["country", "day_type"], "left")
        .fillna(0, subset=["nevents"])
        .withColumn("events_per_day", F.col("nevents") / F.col("n_days"))
    )


def top_events(star: StarSchema, n_places: int = 5) -> DataFrame:
    """Return each country's most frequent events, with their share of the country's total."""
    counts = with_fact_country(
        star.facts.groupBy("location_key", "event").count(), star
    )
    event_counts = materialize(
        counts.groupBy("country", "event").agg(F.sum("count").alias("nevents"))
    )
    totals = event_counts.groupBy("country").agg(F.sum("nevents").alias("total"))

    # Spark applies a limit on row_number within each task, before the window's shuffle.
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("nevents"), "event")
    )
    top_ranked = event_counts.withColumn("place", rank).filter(
        F.col("place") <= n_places
    )
    return top_ranked.join(totals, "country").select(
        "country",
        "place",
        "event",
        "nevents",
        (F.col("nevents") / F.col("total")).alias("share"),
    )


def monthly_growth(star: StarSchema) -> DataFrame:
    """Count monthly events per country, with a running total and month-over-month growth.

    Each country's series starts in its first month with events.
    """
    daily = daily_country_counts(star)
    month = F.trunc("date", "month")
    _, last_month = get_column_bounds(daily, month)

    months = F.sequence(
        F.min(month), F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH")
    )
    spine = daily.groupBy("country").agg(F.explode(months).alias("month_start"))
    by_month = daily.groupBy("country", month.alias("month_start"))
    monthly_counts = by_month.agg(F.sum("nevents").alias("nevents"))

    window = Window.partitionBy("country").orderBy("month_start")
    prev_count = F.lag("nevents").over(window)
    return (
        spine.join(monthly_counts, ["country", "month_start"], "left")
        .fillna(0, subset=["nevents"])
        .withColumn("running_total", F.sum("nevents").over(window))
        .withColumn("growth", F.try_divide(F.col("nevents") - prev_count, prev_count))
    )
