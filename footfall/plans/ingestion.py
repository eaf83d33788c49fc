"""Event ingestion queries for the landing table, API responses and raw stage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.etl import extract, landing, slices
from footfall.etl.polling import Poller, TableSource
from footfall.functions.periods import Period
from footfall.operators.lineage import materialize, new_scratch_folder
from footfall.schemas import EVENT_KEY
from footfall.sources.dataset import read_table
from footfall.storage.stages import Landing, StageStore

# Predefined landing table exports, as (event name, time range) filters.
_EXPORT_DAY = "2022-01-17 00:00:00::2022-01-18 00:00:00"
PREDEFINED_REQUESTS = {
    "name": ("search", None),
    "period": (None, _EXPORT_DAY),
    "both": ("search", _EXPORT_DAY),
    "all": (None, None),
}


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the landing table, keeping the first valid line per key."""
    landing_zone = Landing(spark, new_scratch_folder(spark, "landing"))
    landing.load_feed(read_table(spark, data_dir, "event_feed"), landing_zone)
    return landing_zone.events.read()


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed lines that the landing table would reject, with a reason for each."""
    quarantine = Landing(spark, new_scratch_folder(spark, "landing")).quarantine
    _, rejected_df = landing.validate_and_deduplicate_feed(
        read_table(spark, data_dir, "event_feed")
    )
    quarantine.overwrite(rejected_df)
    return quarantine.read()


def upsert_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the landing table and return each row with its merge outcome."""
    landing_zone = Landing(spark, new_scratch_folder(spark, "landing"))
    landing_zone.events.overwrite(read_table(spark, data_dir, "raw_events"))
    changes_df = landing.merge_feed(
        read_table(spark, data_dir, "event_feed"), landing_zone
    )
    merged_df = landing_zone.events.read().join(
        changes_df.select(*EVENT_KEY, "outcome"), [*EVENT_KEY], "left"
    )
    return merged_df.fillna("unchanged", subset=["outcome"])


def query_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing events that match each predefined request, as JSON envelopes."""
    events_df = read_table(spark, data_dir, "raw_events")
    result_dfs = []
    for request_name, filters in PREDEFINED_REQUESTS.items():
        envelopes_df = landing.to_envelopes(landing.filter_events(events_df, *filters))
        result_dfs.append(
            envelopes_df.select(F.lit(request_name).alias("request"), "*")
        )
    return reduce(DataFrame.unionByName, result_dfs)


def extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract API responses into the raw stage, using the latest fetch of each batch."""
    store = StageStore(spark, new_scratch_folder(spark, "stages"))
    extract.extract_batches(read_table(spark, data_dir, "api_responses"), store)
    return store.raw.read()


def backfill_raw_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw stage from the landing table in five-minute batches."""
    store = StageStore(spark, new_scratch_folder(spark, "stages"))
    slices.backfill(read_table(spark, data_dir, "raw_events"), store)
    return store.raw.read().drop("endpoint_id")


def replace_stage_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing table's batches to the raw stage, overwriting those with the same ID."""
    store = StageStore(spark, new_scratch_folder(spark, "stages"))
    store.replace_raw(read_table(spark, data_dir, "raw_stage"))
    store.write_batches(
        materialize(slices.slice_events(read_table(spark, data_dir, "raw_events")))
    )
    return store.raw.read().drop("endpoint_id")


def poll_due_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the landing table for slices missing from the raw stage, stopping halfway and resuming."""
    store = StageStore(spark, new_scratch_folder(spark, "stages"))
    store.replace_raw(read_table(spark, data_dir, "raw_stage"))
    source = TableSource(lambda: read_table(spark, data_dir, "raw_events"))
    start, end = slices.event_day_bounds(source.read_events())
    if start is not None:
        initial_poller = Poller(store, source)
        initial_poller.plan(Period(start, end))
        initial_poller.poll(before=start + (end - start) / 2)
        Poller(store, source).catch_up(Period(start, end))
    return store.polled_slices.read().drop("endpoint_id")


def tumbling_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five-minute polling schedule for the landing table's days, with traffic per slice."""
    return slices.slice_schedule(read_table(spark, data_dir, "raw_events"))
