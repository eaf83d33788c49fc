"""Queries that replay an entire table through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.lineage import new_scratch_folder
from footfall.sources.dataset import read_table
from footfall.sources.inbox import replay_table
from footfall.streaming.job import StreamJob
from footfall.streaming.loading import DeduplicateFeed, IngestResponses, LoadStar
from footfall.streaming.slices import CountCountrySlices, WatchLateSlices
from footfall.streaming.visitors import ReportUserTypes, TrackIdentities, TrackSessions


def _replay_stream(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    replay_table(
        read_table(job.spark, data_dir, table_name),
        lambda stream_df: job.start(stream_df, drain=True),
    )
    return job.result()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the raw stage from a stream of API responses.

    Each replayed micro-batch touches nearly every stage batch, so the stage is partitioned by hour.
    """
    job = IngestResponses(spark, new_scratch_folder(spark, "stages"), grain="hour")
    return _replay_stream(job, data_dir, "api_responses")


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of JSON envelopes, returning each distinct event exactly once."""
    job = DeduplicateFeed(spark, new_scratch_folder(spark, "feed"))
    return _replay_stream(job, data_dir, "event_feed")


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema from a stream and return the facts joined to their dimensions."""
    countries_df = read_table(spark, data_dir, "countries")
    job = LoadStar(spark, new_scratch_folder(spark, "warehouse"), countries_df)
    return _replay_stream(job, data_dir, "raw_events")


def stream_country_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming events per five-minute slice and country."""
    countries_df = read_table(spark, data_dir, "countries")
    job = CountCountrySlices(spark, new_scratch_folder(spark, "slices"), countries_df)
    return _replay_stream(job, data_dir, "raw_events")


def stream_late_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slices that need refetching because events arrived after polling."""
    job = WatchLateSlices(spark, new_scratch_folder(spark, "slices"))
    return _replay_stream(job, data_dir, "event_feed")


def stream_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each visitor's first user, latest user and first device, handling out-of-order events."""
    job = TrackIdentities(spark, new_scratch_folder(spark, "identities"))
    return _replay_stream(job, data_dir, "raw_stage")


def stream_user_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by user type, updating the counts when a visitor signs in or switches user."""
    job = ReportUserTypes(spark, new_scratch_folder(spark, "report"))
    return _replay_stream(job, data_dir, "raw_events")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visitor events, extending and merging sessions as late events arrive."""
    job = TrackSessions(spark, new_scratch_folder(spark, "sessions"))
    return _replay_stream(job, data_dir, "raw_events")
