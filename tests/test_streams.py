from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from footfall import schemas
from footfall.etl import landing
from footfall.functions.moments import moment
from footfall.operators.numbering import number_rows
from footfall.plans.sql import render_sql
from footfall.sources.dataset import read_table
from footfall.sources.inbox import replay_table, read_inbox_stream
from footfall.streaming.loading import DeduplicateFeed, IngestResponses, LoadStar
from footfall.streaming.slices import CountCountrySlices, WatchLateSlices
from footfall.streaming.visitors import ReportUserTypes, TrackIdentities, TrackSessions
from tests.golden_day import EVENTS, make_timestamp, make_response_body
from tests.helpers import assert_same_rows, make_df, measured, rows, run_sql

JOBS = {
    "stream_ingest": (IngestResponses, "api_responses"),
    "stream_dedup_feed": (DeduplicateFeed, "event_feed"),
    "stream_star_load": (LoadStar, "raw_events", "countries"),
    "stream_country_slices": (CountCountrySlices, "raw_events", "countries"),
    "stream_late_slices": (WatchLateSlices, "event_feed"),
    "stream_identity_map": (TrackIdentities, "raw_stage"),
    "stream_user_type_report": (ReportUserTypes, "raw_events"),
    "stream_sessions": (TrackSessions, "raw_events"),
}


@pytest.mark.parametrize("name", JOBS)
def test_failure_between_write_and_checkpoint_creates_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job_type, *table_names = JOBS[name]
    source_df, *static_dfs = (
        read_table(spark, odd_dir, table) for table in table_names
    )
    job = job_type(spark, str(tmp_path), *static_dfs)
    original_apply = job_type.apply
    epochs = []

    def apply_then_fail_once(self, batch_df, epoch):
        original_apply(self, batch_df, epoch)
        epochs.append(epoch)
        if epochs == [0, 1]:
            raise OSError("stopped by the test")

    def start_with_retry(stream_df):
        query = job.start(stream_df, drain=True)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return job.start(stream_df, drain=True)
        return query

    monkeypatch.setattr(job_type, "apply", apply_then_fail_once)
    replay_table(source_df, start_with_retry, n_deliveries=2)

    assert epochs == [0, 1, 1]
    assert_same_rows(job.result(), run_sql(odd_dir, render_sql(name)))
    if job_type is DeduplicateFeed:
        invalid_lines_sql = (
            f"FROM ({render_sql('quarantine_feed_lines')}) WHERE kept_line_id IS NULL"
        )
        assert_same_rows(job.quarantine.read(), run_sql(odd_dir, invalid_lines_sql))


def run_micro_batch(job, schema, *records):
    """Process the records as one micro-batch and return the job's result rows."""
    inbox_path = f"{job.root}/inbox"
    make_df(job.spark, schema, records).write.parquet(inbox_path, mode="append")
    job.start(
        read_inbox_stream(job.spark, inbox_path, schema), drain=True
    ).awaitTermination()
    return rows(job.result())


def make_event(time_of_day, user_id=None):
    return "view", make_timestamp(time_of_day), "V", user_id, None, None, None


def test_late_events_merge_and_extend_sessions(spark, tmp_path):
    job = TrackSessions(spark, str(tmp_path))
    assert (
        len(
            run_micro_batch(
                job, schemas.EVENTS, make_event("10:00"), make_event("11:00")
            )
        )
        == 2
    )
    assert run_micro_batch(job, schemas.EVENTS, make_event("10:30")) == [
        ("V", make_timestamp("10:00"), make_timestamp("11:00"), 3)
    ]
    assert run_micro_batch(job, schemas.EVENTS, make_event("09:45")) == [
        ("V", make_timestamp("09:45"), make_timestamp("11:00"), 4)
    ]


def test_logins_update_earlier_counts(spark, tmp_path):
    job = ReportUserTypes(spark, str(tmp_path))
    assert run_micro_batch(
        job, schemas.EVENTS, make_event("01:00"), make_event("02:00")
    ) == [("Unauthenticated", 2)]
    assert run_micro_batch(job, schemas.EVENTS, make_event("03:00", "7")) == [
        ("Authenticated", 3)
    ]
    assert run_micro_batch(job, schemas.EVENTS, make_event("04:00", "0")) == [
        ("Unauthenticated", 1)
    ]
    assert run_micro_batch(job, schemas.EVENTS, make_event("05:00")) == [
        ("Authenticated", 4)
    ]


def test_ingest_ignores_late_arriving_stale_response(spark, tmp_path):
    def make_response(fetch_id, *events):
        timeperiod = f"{make_timestamp('00:00')}::{make_timestamp('00:05')}"
        return (
            fetch_id,
            1,
            timeperiod,
            make_timestamp(f"0{fetch_id}:00"),
            200,
            make_response_body(*events),
        )

    job = IngestResponses(spark, str(tmp_path), "batch")
    staged_rows = run_micro_batch(job, schemas.RESPONSES, make_response(2, *EVENTS[:2]))
    assert len(staged_rows) == 2
    assert (
        run_micro_batch(
            job, schemas.RESPONSES, make_response(1, EVENTS[0]), make_response(4)
        )
        == staged_rows
    )
    assert (
        run_micro_batch(job, schemas.RESPONSES, make_response(3, EVENTS[1]))
        == staged_rows[:1]
    )


def test_refetch_rewrites_only_affected_batch(spark, tmp_path):
    def make_response(fetch_id, start, end):
        timeperiod = f"{make_timestamp(start)}::{make_timestamp(end)}"
        return (
            fetch_id,
            1,
            timeperiod,
            make_timestamp(f"0{fetch_id}:00"),
            200,
            make_response_body(EVENTS[0]),
        )

    job = IngestResponses(spark, str(tmp_path))
    run_micro_batch(
        job,
        schemas.RESPONSES,
        make_response(1, "00:00", "00:05"),
        make_response(2, "00:05", "00:10"),
    )
    files_before = set(job.result().inputFiles())
    run_micro_batch(job, schemas.RESPONSES, make_response(3, "00:05", "00:10"))
    [replaced_file] = files_before - set(job.result().inputFiles())
    assert "T000500_20201022T001000" in replaced_file


def make_feed_rows(events_df, first_id):
    """Build one valid and one invalid feed line for each event."""
    lines_df = landing.to_envelopes(events_df).selectExpr(
        "explode(array(envelope, '?')) AS payload"
    )
    numbered_df = number_rows(lines_df, ["payload"], "line_id", first_id)
    return numbered_df.withColumn("received_at", moment(make_timestamp("13:00")))


@pytest.mark.parametrize(
    "job_type", [TrackSessions, ReportUserTypes, DeduplicateFeed, LoadStar]
)
def test_micro_batch_avoids_full_history_scan(spark, tmp_path, countries, job_type):
    job = job_type(spark, str(tmp_path), *[countries] * (job_type is LoadStar))
    history = [
        (make_timestamp("00:00", 10) + timedelta(seconds=n), str(n))
        for n in range(3_000)
    ]
    for epoch, visits in enumerate(
        [
            history,
            [(make_timestamp("12:00", 20), "1")],
            [(make_timestamp("12:00"), "1")],
        ]
    ):
        events_df = make_df(
            spark,
            schemas.EVENTS,
            [("view", *visit, "7", "", "", "") for visit in visits],
        )
        batch_df = (
            make_feed_rows(events_df, epoch * 10**9)
            if job_type is DeduplicateFeed
            else events_df
        )
        batch_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        with measured(spark) as metrics:
            stream_df = read_inbox_stream(spark, f"{tmp_path}/inbox", batch_df.schema)
            job.start(stream_df, drain=True).awaitTermination()
    assert metrics.rows_read < 0.2 * len(history)
