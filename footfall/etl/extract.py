"""Parse events API responses and write them to the raw stage as batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.envelopes import (
    flatten_envelope,
    is_json_object,
    parse_envelope_list,
)
from footfall.functions.moments import WHOLE_SECONDS_PATTERN
from footfall.functions.periods import ALL_TIME, Period, batch_id, period_bounds
from footfall.operators.concurrency import run_concurrently
from footfall.operators.lineage import materialize, with_column_once
from footfall.schemas import BATCH_KEY, FETCH_ERRORS, VISITOR
from footfall.storage.stages import StageStore

# Fetch failure reasons; the first that applies is recorded.
FAILURES = BAD_TIMEPERIOD, BAD_STATUS, BAD_BODY = (
    "bad_timeperiod",
    "bad_status",
    "bad_body",
)


def to_staging_format(events: DataFrame) -> DataFrame:
    """Fill null user and device fields with ``''``, as in both stages. Country nulls are kept."""
    return events.fillna("", subset=["ha_user_id", "browser", "os"])


def fetch_order() -> Column:
    """Return the sort key that orders a batch's fetches from earliest to latest."""
    return F.struct("fetched_at", "fetch_id")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into its time range, ``failure`` (null on success) and ``events``.

    ``n_skipped`` counts a successful fetch's envelopes that lack an event name, a visitor or a
    valid timestamp.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    body = F.col("body")
    failure = (
        F.when(start.isNull() | end.isNull(), BAD_TIMEPERIOD)
        .when(~F.col("status").eqNullSafe(200), BAD_STATUS)
        .when(~is_json_object(body), BAD_BODY)
    )
    envelopes = F.when(F.isnull("failure"), parse_envelope_list(body)).otherwise(
        F.array()
    )
    events = F.filter(
        F.transform("envelopes", flatten_envelope),
        lambda row: row.event.isNotNull()
        & row.time.isNotNull()
        & row[VISITOR].isNotNull(),
    )
    fetches = responses.select(
        "*", period_bounds(F.col("timeperiod"), WHOLE_SECONDS_PATTERN)
    )
    fetches = with_column_once(fetches, "failure", failure).withColumn(
        "envelopes", envelopes
    )
    return (
        with_column_once(fetches, "events", events)
        .withColumn("batch_id", batch_id(start, end))
        .withColumn("n_skipped", F.size("envelopes") - F.size("events"))
        .drop("body", "envelopes", "n_bounds")
    )


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest non-empty fetch for each batch. Empty fetches never replace a batch."""
    latest = F.max_by(F.struct("fetched_at", "fetch_id", "events"), fetch_order())
    with_events = fetches.filter(F.size("events") > 0)
    return (
        with_events.groupBy(*BATCH_KEY)
        .agg(latest.alias("fetch"))
        .select(*BATCH_KEY, "fetch.*")
    )


def explode_fetch_events(fetches: DataFrame) -> DataFrame:
    """Explode the events of parsed fetches into raw stage rows."""
    return to_staging_format(fetches.select(*BATCH_KEY, F.inline("events")))


def problem_fetches(fetches: DataFrame) -> DataFrame:
    """Return the parsed fetches that failed or had skipped envelopes."""
    return fetches.filter("failure IS NOT NULL OR n_skipped > 0").select(
        FETCH_ERRORS.names
    )


def record_problems(fetches: DataFrame, store: StageStore) -> None:
    """Log fetches that failed or had skipped envelopes to the store, unless already logged."""
    store.fetch_problems.append_missing(
        problem_fetches(fetches), ["fetched_at", "fetch_id"]
    )


def stage_responses(
    responses: DataFrame, store: StageStore, period: Period = ALL_TIME
) -> DataFrame:
    """Stage the responses whose time range is within ``period``, and return the parsed fetches."""
    in_period = period.holds(F.col("start_time")) & period.holds(F.col("end_time"))
    fetches = materialize(
        parse_responses(responses).filter(F.coalesce(in_period, F.lit(True)))
    )
    run_concurrently(
        store.spark,
        lambda: store.write_batches(
            explode_fetch_events(materialize(latest_fetches(fetches)))
        ),
        lambda: record_problems(fetches, store),
    )
    return fetches


def extract_batches(
    responses: DataFrame, store: StageStore, period: Period = ALL_TIME
) -> DataFrame:
    """Run :func:`stage_responses` and return the fetches that failed or had skipped envelopes."""
    return problem_fetches(stage_responses(responses, store, period))
