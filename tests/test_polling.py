from urllib.parse import parse_qs, urlsplit

import pytest

from footfall import schemas
from footfall.errors import IncompleteFetchError
from footfall.etl import polling, report, slices
from footfall.etl.polling import ApiSource, Poller, TableSource
from footfall.etl.refresh import ApiRefresh
from footfall.functions.periods import Period
from footfall.sources import events_api
from footfall.storage.stages import StageStore
from tests.golden_day import EVENTS, EXPECTED_REPORT, make_timestamp, make_response_body
from tests.helpers import make_df, rows

ENDPOINTS = ["http://api.invalid"]


@pytest.fixture
def store(spark, tmp_path):
    return StageStore(spark, str(tmp_path))


def answer(url):
    """Return a fake API response with the golden-day events in the requested period."""
    period = Period.parse(parse_qs(urlsplit(url).query)["timeperiod"][0])
    return 200, make_response_body(
        *(row for row in EVENTS if period.start <= row[1] <= period.end)
    )


def get_polling_progress(store):
    polled = rows(store.polled_slices.read(), "slice_start", "reason", "n_rows")
    return [(f"{start:%H:%M}", *outcome) for start, *outcome in polled]


def test_requests_are_aligned_to_midnight(spark):
    requests_df = events_api.plan_requests(
        spark, ENDPOINTS, Period(make_timestamp("00:02"), make_timestamp("00:07"))
    )
    expected = [
        (f"{make_timestamp(start)}::{make_timestamp(end)}",)
        for start, end in (("00:00", "00:05"), ("00:05", "00:10"))
    ]
    assert rows(requests_df, "timeperiod") == expected


def test_catch_up_polls_only_uncovered_slices_and_recovers_from_failure(
    spark, store, golden_events
):
    batch_ids = [
        "20201022T000300_20201022T001700",
        "20201022T000000_20201022T990000",
        "other",
    ]
    store.replace_raw(
        make_df(
            spark,
            schemas.BATCHED_EVENTS,
            [(*EVENTS[0], batch_id) for batch_id in batch_ids],
        )
    )
    files_before = set(store.raw.read().inputFiles())
    period = Period(make_timestamp("00:00"), make_timestamp("00:25"))

    class FailingSource(TableSource):
        def fetch(self, pending_slices, store):
            super().fetch(pending_slices, store)
            raise OSError("stopped by the test")

    with pytest.raises(OSError):
        Poller(store, FailingSource(lambda: golden_events)).catch_up(period)
    assert files_before <= set(store.raw.read().inputFiles())
    Poller(store, TableSource(lambda: golden_events)).catch_up(period)
    Poller(store, FailingSource(lambda: golden_events)).catch_up(period)
    assert get_polling_progress(store) == [
        ("00:00", "gap", 2),
        ("00:15", "gap", 3),
        ("00:20", "new", 0),
    ]
    assert store.raw.read().count() == 3 + 5


def test_truncated_response_is_retried_and_slice_stays_pending(
    spark, store, golden_events
):
    def fetch_truncated(url):
        status, body = answer(url)
        return status, body[:-1] if "00%3A05%3A00%3A%3A" in url else body

    period = Period(make_timestamp("00:00"), make_timestamp("00:20"))
    with pytest.raises(
        IncompleteFetchError, match="1 slices are still due, first 20201022T000500"
    ):
        Poller(store, ApiSource(ENDPOINTS, fetch_truncated, pause_seconds=0)).catch_up(
            period
        )
    assert rows(store.fetch_problems.read(), "failure") == [("bad_body",)] * 3

    Poller(store, ApiSource(ENDPOINTS, answer)).catch_up(period)
    staged_rows = rows(store.raw.read(), *schemas.BATCHED_EVENTS.names)
    assert staged_rows == rows(slices.slice_events(golden_events))


def test_gaps_are_fetched_as_whole_slices(spark, store, golden_events):
    poller = Poller(store, TableSource(lambda: golden_events))
    gaps_df = make_df(
        spark,
        schemas.FETCH_GAPS,
        [(None, make_timestamp("00:08"), make_timestamp("00:15"), "", 0)],
    )
    for _ in range(2):
        poller.plan_gaps(gaps_df)
        poller.poll()
    assert get_polling_progress(store) == [("00:05", "gap", 2), ("00:10", "gap", 3)]


def test_follow_polls_each_slice_after_it_ends(store, golden_events, monkeypatch):
    clock_times = [make_timestamp("00:07"), make_timestamp("00:10")]

    def fake_sleep(seconds):
        assert seconds == (180 if len(clock_times) == 2 else 300)
        clock_times.pop(0)

    monkeypatch.setattr(polling, "_now", lambda: clock_times[0])
    monkeypatch.setattr(polling, "sleep", fake_sleep)
    with pytest.raises(IndexError):
        Poller(store, TableSource(lambda: golden_events)).follow(
            make_timestamp("00:00")
        )
    assert get_polling_progress(store) == [("00:00", "new", 2), ("00:05", "new", 2)]


def test_api_refresh_produces_golden_report_and_records_gap(spark, tmp_path, countries):
    def make_response(fetch_id, endpoint, start, end, status, *events):
        timeperiod = f"{make_timestamp(start)}::{make_timestamp(end)}"
        return (
            fetch_id,
            endpoint,
            timeperiod,
            make_timestamp("02:00"),
            status,
            make_response_body(*events),
        )

    requests_df = events_api.plan_requests(
        spark, ENDPOINTS, Period(make_timestamp("00:15"), make_timestamp("00:20"))
    )
    live_refresh = ApiRefresh(
        spark, str(tmp_path), requests_df, countries, strict=True, transport=answer
    )
    live_refresh.run(until="stage_source")
    assert live_refresh.stages.raw.read().count() == 3

    responses = [
        make_response(1, 1, "00:00", "00:10", 200, *EVENTS[:3]),
        make_response(2, 1, "00:10", "00:20", 503, ("lost", *EVENTS[0][1:])),
        make_response(3, 2, "00:00", "00:20", 200, *EVENTS[2:]),
    ]
    refresh = ApiRefresh(
        spark, str(tmp_path), make_df(spark, schemas.RESPONSES, responses), countries
    )
    refresh.run()
    assert rows(report.read_report(spark, refresh.report_location)) == EXPECTED_REPORT
    gaps_df = refresh.stages.fetch_gaps.read().drop("timeperiod")
    assert rows(gaps_df) == [(1, make_timestamp("00:10"), make_timestamp("00:20"), 1)]
