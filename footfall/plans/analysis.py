"""Analytics queries for traffic, audiences, user journeys and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import audience, identity, journeys, reach, sketches, traffic
from footfall.operators.lineage import new_scratch_folder
from footfall.plans.inputs import build_cleaned_events, read_cleaning_inputs
from footfall.schemas import DEVICE_DIM, LOCATION_DIM, TIME_DIM, USER_DIM
from footfall.sources.dataset import read_star, read_table
from footfall.storage.table import Table


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event, visitor and user counts by country, continent and site total."""
    countries_df = read_table(spark, data_dir, "countries")
    return traffic.by_geography(read_star(spark, data_dir, LOCATION_DIM), countries_df)


def device_user_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and visitors for every combination of quarter, device type and user type."""
    return traffic.by_quarter_device_and_user(
        read_star(spark, data_dir, DEVICE_DIM, USER_DIM, TIME_DIM)
    )


def holiday_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily traffic on US federal holidays and regular days of the week."""
    return traffic.by_day_type(read_star(spark, data_dir, LOCATION_DIM, TIME_DIM))


def top_events_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent events per country."""
    return traffic.top_events(read_star(spark, data_dir, LOCATION_DIM))


def monthly_country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly events per country, with month-over-month growth and a running total."""
    return traffic.monthly_growth(read_star(spark, data_dir, LOCATION_DIM, TIME_DIM))


def rolling_active_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active visitor and user counts for each day."""
    return audience.rolling_active_users(read_star(spark, data_dir, TIME_DIM))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly visitor retention, with cohorts defined by the week of the first event."""
    return audience.weekly_retention(read_star(spark, data_dir, TIME_DIM))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build visitor sessions with entry and exit events, using a 30-minute inactivity timeout."""
    return journeys.build_sessions(read_table(spark, data_dir, "raw_stage"))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability and typical delay of each event transition within sessions."""
    return journeys.transitions(read_table(spark, data_dir, "raw_stage"))


def booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered conversion funnel from search to confirmed booking."""
    return journeys.funnel(build_cleaned_events(spark, data_dir, dedup=False))


def booking_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a confirmed booking from each event."""
    return reach.reach_probabilities(read_table(spark, data_dir, "raw_stage"))


def visitor_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each visitor's peak five-minute event rate, for bot detection."""
    return journeys.peak_rates(read_table(spark, data_dir, "raw_stage"))


def visitor_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each visitor to its first user, its latest user and the user retained by cleaning."""
    return identity.identity_map(read_table(spark, data_dir, "raw_stage"))


def visitor_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of visitor-to-user mappings as validity intervals."""
    return identity.user_history(read_table(spark, data_dir, "raw_stage"))


def attribute_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each event to its browser's last known user as of the event time."""
    return identity.attribute_as_of(read_table(spark, data_dir, "raw_stage"))


def time_to_sign_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute identified visitor counts and time to sign-in by first-visit date."""
    return identity.sign_in_waits(read_table(spark, data_dir, "raw_stage"))


def cross_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each authenticated user across browsers, devices and countries."""
    return identity.user_summaries(build_cleaned_events(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of visitors linked by shared accounts."""
    return identity.visitor_groups(read_table(spark, data_dir, "raw_stage"))


def spread_country_over_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's country, falling back to that of the nearest connected visitor."""
    return identity.spread_countries(*read_cleaning_inputs(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and users per day and event name."""
    return sketches.daily_event_audiences(read_table(spark, data_dir, "raw_stage"))


def approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors per day, week, month, quarter and year from stored daily summaries."""
    summary_table = Table(
        spark,
        new_scratch_folder(spark, "daily_audience"),
        sketches.DAILY_SUMMARY_SCHEMA,
    )
    summary_table.overwrite(
        sketches.summarize_days(read_star(spark, data_dir, TIME_DIM))
    )
    return sketches.roll_up_days(summary_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of events."""
    return sketches.audience_overlaps(read_table(spark, data_dir, "raw_stage"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the raw stage's visitors, account IDs and country values."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "raw_stage"))
