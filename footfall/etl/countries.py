"""Normalize country codes and names to short names, and look up official names and continents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.schemas import UNKNOWN

# The columns of the country list that serve as aliases, in order of precedence.
ALIAS_COLUMNS = (
    "alpha_2",
    "alpha_3",
    "numeric_code",
    "country",
    "official_name",
    "common_name",
)


def country_aliases(countries: DataFrame) -> DataFrame:
    """Return one row per lower-case ``spelling``. If ambiguous, the country sorting first wins."""
    candidates = countries.select(
        "country",
        F.posexplode(F.array(*map(F.lower, ALIAS_COLUMNS))).alias("place", "spelling"),
    )
    return (
        candidates.filter("spelling IS NOT NULL")
        .groupBy("spelling")
        .agg(F.min(F.struct("country", "place")).alias("best"))
        .select(
            "spelling",
            "best.country",
            F.get(F.lit(list(ALIAS_COLUMNS)), "best.place").alias("matched_on"),
        )
    )


def match_country(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Look up ``country_code`` to add ``country`` and ``matched_on``, both null if unmatched."""
    normalized = df.withColumn("spelling", F.lower("country_code"))
    return lookup_join(normalized, aliases, ["spelling"]).drop("spelling")


def with_country(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``country_code`` with ``country``, using ``Unknown`` for unmatched codes."""
    matched = match_country(df, aliases).fillna(UNKNOWN, subset=["country"])
    return matched.drop("country_code", "matched_on")


def with_geography(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``continent`` and ``official_country_name``, which fall back rather than stay null."""
    geography = F.min_by(F.struct("continent", "official_name"), "alpha_2").alias(
        "listed"
    )
    return lookup_join(
        df, countries.groupBy("country").agg(geography), ["country"]
    ).select(
        *df.columns,
        F.coalesce("listed.continent", F.lit(UNKNOWN)).alias("continent"),
        F.coalesce("listed.official_name", "country").alias("official_country_name"),
    )
