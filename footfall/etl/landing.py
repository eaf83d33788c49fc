"""Load the landing table from a feed of JSON envelopes, and export its events as envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import DataError
from footfall.functions.envelopes import envelope_text, flatten_envelope, parse_envelope
from footfall.functions.periods import Period
from footfall.operators.constraints import (
    enforce_constraints,
    find_null_rows,
    find_duplicate_keys,
)
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize, with_column_once
from footfall.schemas import EVENT_DETAILS, EVENT_KEY, REJECTED_LINES, VISITOR
from footfall.storage.stages import Landing


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each line into the seven event columns and a rejection ``reason`` (null if valid)."""
    envelope = F.col("envelope")
    reason = (
        F.when(envelope.isNull(), "not_json_object")
        .when(F.isnull("event"), "missing_event")
        .when(F.isnull(VISITOR), "missing_visitor")
        .when(envelope.properties.time.isNull(), "missing_time")
        .when(F.isnull("time"), "bad_time")
    )
    return (
        with_column_once(feed, "envelope", parse_envelope(F.col("payload")))
        .select("*", F.inline(F.array(flatten_envelope(envelope))))
        .withColumn("reason", reason)
        .drop("envelope")
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines of a parsed feed that contain a valid event."""
    return parsed.filter("reason IS NULL").drop("reason", "payload")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines of a parsed feed in the quarantine table's schema."""
    invalid = parsed.filter("reason IS NOT NULL")
    return invalid.withColumn("kept_line_id", F.lit(None).cast("long")).select(
        REJECTED_LINES.names
    )


def split_by_validity(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid and invalid in one pass, keeping payloads only for invalid lines."""
    lines = materialize(
        parsed.withColumn("payload", F.when(F.isnotnull("reason"), parsed.payload))
    )
    return valid_lines(lines), invalid_lines(lines)


def validate_and_deduplicate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into deduplicated events (first valid line per key) and rejected lines."""
    parsed = materialize(parse_feed(feed))
    details = F.struct(*EVENT_DETAILS)
    first_lines = materialize(
        valid_lines(parsed)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min("line_id").alias("kept_line_id"),
            F.min_by(details, "line_id").alias("kept"),
            F.count("*").alias("n_lines"),
        )
    )
    duplicate_keys = first_lines.filter("n_lines > 1")
    duplicate_reason = F.when(details == F.col("kept"), "repeated_row").otherwise(
        "conflicting_key"
    )
    duplicates = (
        lookup_join(
            parsed.filter("reason IS NULL"),
            duplicate_keys,
            EVENT_KEY,
            "inner",
            weight="n_lines",
        )
        .filter("line_id != kept_line_id")
        .withColumn("reason", duplicate_reason)
        .select(REJECTED_LINES.names)
    )
    return first_lines.select(*EVENT_KEY, "kept.*"), invalid_lines(parsed).unionByName(
        duplicates
    )


def _enforce_primary_key(events: DataFrame) -> None:
    enforce_constraints(
        {
            ("raw_events", "not_null"): find_null_rows(events, EVENT_KEY),
            ("raw_events", "primary_key"): find_duplicate_keys(events, EVENT_KEY),
        }
    )


def load_feed(feed: DataFrame, landing: Landing, *, strict: bool = False) -> None:
    """Overwrite the landing table with a feed's events, and quarantine the rejected lines.

    With ``strict``, any rejected line fails the load and leaves the landing table unchanged.
    """
    events, rejected = validate_and_deduplicate_feed(feed)
    landing.quarantine.overwrite(rejected)
    if strict and (n_rejected := landing.quarantine.read().count()):
        raise DataError(
            f"{n_rejected} lines were rejected; see {landing.quarantine.path}"
        )
    _enforce_primary_key(events)
    landing.events.overwrite(events)


def merge_feed(feed: DataFrame, landing: Landing) -> DataFrame:
    """Upsert a feed into the landing table by key. The last line received wins, including nulls.

    Returns the changed rows, with ``outcome`` set to ``inserted`` or ``updated``. Only the day
    partitions present in the feed are read, and only those with an update are rewritten.
    """
    valid, invalid = split_by_validity(parse_feed(feed))
    landing.quarantine.overwrite(invalid)

    details = F.struct(*EVENT_DETAILS)
    latest = F.max_by(details, F.struct("received_at", "line_id"))
    incoming = materialize(valid.groupBy(*EVENT_KEY).agg(latest.alias("offered")))
    partitions = landing.events.parts_of(incoming)
    stored = landing.events.read(partitions).select(*EVENT_KEY, details.alias("stored"))
    outcome = F.when(F.isnull("stored"), "inserted").otherwise("updated")
    changes = materialize(
        incoming.join(stored, list(EVENT_KEY), "left")
        .filter("offered IS DISTINCT FROM stored")
        .select(*EVENT_KEY, "offered.*", outcome.alias("outcome"))
    )
    landing.events.replace(changes, EVENT_KEY)
    _enforce_primary_key(landing.events.read(partitions))
    return changes


def filter_events(
    events: DataFrame, event_name: str | None = None, timeperiod: str | None = None
) -> DataFrame:
    """Filter events by exact name and ``start::end`` time range. Empty filters are ignored.

    A malformed range raises ``ValueError`` before any row is read.
    """
    if timeperiod:
        events = events.filter(Period.parse(timeperiod).holds(F.col("time")))
    if event_name:
        events = events.filter(F.col("event") == F.lit(event_name))
    return events


def to_envelopes(events: DataFrame) -> DataFrame:
    """Return each event's key and a JSON ``envelope`` that round-trips through the feed parser."""
    return events.select(*EVENT_KEY, envelope_text().alias("envelope"))


def export_events(
    landing: Landing, event_name: str | None = None, timeperiod: str | None = None
) -> DataFrame:
    """Export matching events as envelopes, reading only the day partitions in the time range."""
    events = (
        landing.days_of(Period.parse(timeperiod))
        if timeperiod
        else landing.events.read()
    )
    return to_envelopes(filter_events(events, event_name, timeperiod))
