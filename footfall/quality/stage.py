"""Raw stage audits: duplicates, inconsistent values, missing data and cleaning outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.etl.cleaning import audit_cleaning
from footfall.etl.countries import country_aliases, match_country
from footfall.etl.visitors import aggregate_visitor_stats
from footfall.functions.devices import device_observation, has_device
from footfall.functions.moments import hour_start, moment
from footfall.functions.text import has_text, null_to_blank
from footfall.functions.users import user_id
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.spines import get_column_bounds, time_spine
from footfall.schemas import DECLARED_LENGTHS, EVENT_DETAILS, EVENT_KEY, EVENTS, VISITOR

BASELINE_DAYS = 7
ANOMALY_FACTOR = 3


def _count_rows_where(condition: Column) -> Column:
    """Sum ``n_rows`` over the pre-aggregated rows that match ``condition``."""
    return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))


def count_event_duplicates(raw: DataFrame) -> DataFrame:
    """Count the copies of each distinct row and the batches it was staged in.

    The grouping key includes the time, so a high-volume visitor does not cause skew. A row's set
    of batches is bounded by the polling schedule, regardless of its number of duplicates.
    """
    batches = F.collect_set("batch_id")
    return raw.groupBy(EVENTS.names).agg(
        F.count("*").alias("n_copies"),
        F.size(batches).cast("long").alias("n_batches"),
        F.array_min(batches).alias("first_batch_id"),
    )


def profile_country_codes(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Resolve each raw country code (null as ``''``) and count its rows and visitors."""
    code_counts = raw.groupBy(null_to_blank("country_code").alias("country_code")).agg(
        F.count("*").alias("n_rows"), F.count_distinct(VISITOR).alias("n_visitors")
    )
    matched = match_country(code_counts, country_aliases(countries))
    return matched.select(
        "country_code", "country", "matched_on", "n_rows", "n_visitors"
    )


def profile_user_ids(raw: DataFrame) -> DataFrame:
    """Normalize each raw user id, counting its rows and the variants sharing its normalized id."""
    by_raw_id = raw.groupBy(F.col("ha_user_id").alias("raw_user_id"))
    raw_id_counts = by_raw_id.agg(F.count("*").alias("n_rows"))
    variants = materialize(raw_id_counts.withColumn("user_id", user_id("raw_user_id")))
    variant_counts = materialize(
        variants.groupBy("user_id").agg(F.count("*").alias("n_spellings"))
    )
    return lookup_join(variants, variant_counts, ["user_id"]).select(
        "raw_user_id", "user_id", "n_rows", "n_spellings"
    )


def check_device_consistency(raw: DataFrame) -> DataFrame:
    """Return each visitor's first device, device count, and partial and blank device row counts."""
    device_stats = aggregate_visitor_stats(raw, "browser", "os")
    first_device = F.min(device_observation("first_time"))
    return device_stats.groupBy(VISITOR).agg(
        first_device.browser.alias("browser"),
        first_device.os.alias("os"),
        F.count_if(has_device()).alias("n_devices"),
        _count_rows_where(has_text("browser") != has_text("os")).alias("n_half_rows"),
        _count_rows_where(~has_text("browser") & ~has_text("os")).alias("n_blank_rows"),
    )


def count_cleaning_outcomes(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Count cleaning outcomes per day. Every raw row counts as duplicate, deleted or clean."""
    by_day = audit_cleaning(raw, countries).groupBy(
        F.col("time").cast("date").alias("date")
    )
    return by_day.agg(
        F.sum("n_copies").alias("n_raw"),
        F.sum(F.col("n_copies") - 1).alias("n_repeats"),
        F.count_if("is_unknown_country").alias("n_unknown_country"),
        F.count_if("device_filled").alias("n_device_filled"),
        F.count_if("user_filled").alias("n_user_filled"),
        F.count_if("has_conflict").alias("n_conflict"),
        F.count_if("is_stale").alias("n_deleted"),
        F.count_if(~F.col("is_stale")).alias("n_clean"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count null, blank, distinct and overlong values per day and string column.

    Values are pre-aggregated, so each distinct value is checked only once.
    """
    columns = [name for name in EVENTS.names if name in DECLARED_LENGTHS]
    value_counts = (
        raw.select(
            F.col("time").cast("date").alias("date"),
            F.posexplode(F.array(*columns)).alias("place", "value"),
        )
        .groupBy("date", "place", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    declared_length = F.get(
        F.lit([DECLARED_LENGTHS[name] for name in columns]), "place"
    )
    return value_counts.groupBy(
        "date", F.get(F.lit(columns), "place").alias("column_name")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        _count_rows_where(F.isnull("value")).alias("n_null"),
        _count_rows_where(F.isnotnull("value") & ~has_text("value")).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        _count_rows_where(F.length("value") > declared_length).alias("n_too_long"),
        F.max(F.length("value")).alias("max_length"),
    )


def reconcile(raw: DataFrame, source: DataFrame) -> DataFrame:
    """Find ``missing``, ``extra`` or ``different`` events in the time range both tables cover.

    Both sides are unioned and aggregated instead of joined: an event matches if the minimum and
    maximum of all its versions are equal.
    """
    in_overlap = F.lit(True)
    for df in (raw, source):
        in_overlap &= F.col("time").between(*map(moment, get_column_bounds(df, "time")))

    details = F.struct(*map(null_to_blank, EVENT_DETAILS)).alias("details")
    staged_events, source_events = (
        df.filter(in_overlap).select(
            *EVENT_KEY, details, F.lit(is_staged).alias("staged")
        )
        for df, is_staged in ((raw, True), (source, False))
    )
    finding = (
        F.when(~F.bool_or("staged"), "missing")
        .when(F.bool_and("staged"), "extra")
        .when(F.min("details") != F.max("details"), "different")
    )
    return (
        staged_events.unionByName(source_events)
        .groupBy(*EVENT_KEY)
        .agg(finding.alias("finding"), F.count_if("staged").alias("n_staged"))
        .filter("finding IS NOT NULL")
    )


def detect_hourly_anomalies(raw: DataFrame) -> DataFrame:
    """Compare each hour's distinct event count with that hour's median over the previous week."""
    events = raw.select(*EVENT_KEY).distinct()
    volumes = materialize(
        events.groupBy(hour_start(F.col("time")).alias("hour_start")).count()
    )
    hours = time_spine(
        raw.sparkSession, *get_column_bounds(volumes, "hour_start"), 60, "hour_start"
    )

    hour_window = Window.partitionBy(F.hour("hour_start")).orderBy("hour_start")
    baseline = F.percentile("nevents", 0.5).over(
        hour_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    n_events = F.col("nevents")
    expected = F.col("expected")
    verdict = (
        F.when(expected.isNull(), "no_baseline")
        .when(n_events > ANOMALY_FACTOR * expected, "spike")
        .when(ANOMALY_FACTOR * n_events < expected, "drop")
        .otherwise("normal")
    )
    return (
        hours.join(volumes, "hour_start", "left")
        .select("hour_start", F.zeroifnull("count").alias("nevents"))
        .withColumn("expected", baseline)
        .withColumn("verdict", verdict)
    )
