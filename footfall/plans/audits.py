"""Data quality queries for each pipeline stage: feed, requests, polling, raw stage and warehouse."""

from pyspark.sql import DataFrame, SparkSession

from footfall.etl.extract import parse_responses
from footfall.plans.inputs import read_cleaning_inputs
from footfall.quality import feed, integrity, polling, requests, stage
from footfall.schemas import DIMENSIONS
from footfall.sources.dataset import EXPORTED_NAMES, read_star, read_table


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's JSON keys and value types against the declared schema."""
    return feed.detect_schema_drift(read_table(spark, data_dir, "event_feed"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly event arrival delays, to tune how long to wait before fetching a slice."""
    return feed.compute_arrival_delays(read_table(spark, data_dir, "event_feed"))


def parse_timeperiods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested time range's validation status and, if valid, its bounds and batch ID."""
    validated_df = requests.validate_requests(
        read_table(spark, data_dir, "api_requests")
    )
    return validated_df.drop("event_name", "timeperiod")


def request_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing events that match each logged request."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return requests.count_matches(
        requests_df, read_table(spark, data_dir, "raw_events")
    )


def plan_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each endpoint's time ranges that have no successful fetch and need refetching."""
    return polling.find_coverage_gaps(
        parse_responses(read_table(spark, data_dir, "api_responses"))
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving and retracted events detected by refetching a slice."""
    return polling.diff_refetches(read_table(spark, data_dir, "api_responses"))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, empty and incomplete fetches per endpoint and hour to find unhealthy servers."""
    return polling.count_hourly_outcomes(read_table(spark, data_dir, "api_responses"))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw stage and report the batches in which each row appeared."""
    return stage.count_event_duplicates(read_table(spark, data_dir, "raw_stage"))


def resolve_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each country value in the raw stage to its short name, or null if unmatched."""
    return stage.profile_country_codes(*read_cleaning_inputs(spark, data_dir))


def user_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw account ID to its digits, showing which variants normalize to the same user."""
    return stage.profile_user_ids(read_table(spark, data_dir, "raw_stage"))


def visitor_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visitor's first complete device and rows with different, partial or no device."""
    return stage.check_device_consistency(read_table(spark, data_dir, "raw_stage"))


def conflict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per day that cleaning deduplicates, fills, flags as conflicts or deletes."""
    return stage.count_cleaning_outcomes(*read_cleaning_inputs(spark, data_dir))


def profile_raw_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, distinct and overlong values per day for each raw stage string column."""
    return stage.profile_columns(read_table(spark, data_dir, "raw_stage"))


def reconcile_stage_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched events between the raw stage and the landing table, where they overlap."""
    raw_df = read_table(spark, data_dir, "raw_stage")
    return stage.reconcile(raw_df, read_table(spark, data_dir, "raw_events"))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly staged volume against its recent baseline to detect outages and spikes."""
    return stage.detect_hourly_anomalies(read_table(spark, data_dir, "raw_stage"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null, key and length constraint violations in the stored warehouse."""
    return integrity.audit_star(read_star(spark, data_dir, *DIMENSIONS), EXPORTED_NAMES)
