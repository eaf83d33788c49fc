"""Helpers that enrich warehouse facts with dimension attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.lineage import materialize
from footfall.schemas import LOCATION_DIM, TIME_DIM, UNKNOWN
from footfall.storage.warehouse import StarSchema


def facts_with_date(star: StarSchema) -> DataFrame:
    """Join facts to the time dimension to add ``date``, dropping unmatched facts."""
    dates = star.members(TIME_DIM).select(
        TIME_DIM.fact_key, F.col("time").cast("date").alias("date")
    )
    return star.attach(star.facts, dates, "inner")


def with_fact_country(df: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``country`` by looking up ``location_key``, using ``Unknown`` for unmatched keys."""
    return star.attach(df, star.members(LOCATION_DIM)).fillna(
        UNKNOWN, subset=["country"]
    )


def daily_country_counts(star: StarSchema) -> DataFrame:
    """Return non-zero ``(country, date, nevents)`` counts, scanning the fact table only once."""
    counts = with_fact_country(
        facts_with_date(star).groupBy("location_key", "date").count(), star
    )
    return materialize(
        counts.groupBy("country", "date").agg(F.sum("count").alias("nevents"))
    )
