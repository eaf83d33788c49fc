import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from footfall import schemas
from footfall.errors import DataError
from footfall.etl import extract, landing, slices
from footfall.functions.periods import Period
from footfall.sources import events_api
from footfall.sources.dataset import read_table
from footfall.sources.feed_files import read_feed
from footfall.storage.stages import Landing, StageStore
from tests.golden_day import EVENTS, make_timestamp, make_envelope, make_response_body
from tests.helpers import make_df, rows, settings


def make_feed(spark, *lines):
    payloads = (
        line if isinstance(line, str) else json.dumps(make_envelope(line))
        for line in lines
    )
    return make_df(
        spark,
        schemas.FEED,
        [(n, make_timestamp("01:00"), text) for n, text in enumerate(payloads)],
    )


@pytest.fixture
def target(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def test_load_keeps_first_record_per_key_and_quarantines_rejects(spark, target):
    conflicting = (*EVENTS[0][:6], "NL")
    for _ in range(2):
        landing.load_feed(
            make_feed(spark, EVENTS[0], conflicting, EVENTS[0], "[]", "{}"), target
        )
        assert rows(target.events.read()) == [EVENTS[0]]
        assert rows(target.quarantine.read().drop("payload")) == [
            (1, "conflicting_key", 0),
            (2, "repeated_row", 0),
            (3, "not_json_object", None),
            (4, "missing_event", None),
        ]


def test_strict_load_fails_before_modifying_table(spark, target):
    landing.load_feed(make_feed(spark, EVENTS[0]), target, strict=True)
    with pytest.raises(DataError, match="1 lines were rejected"):
        landing.load_feed(make_feed(spark, EVENTS[1], EVENTS[1]), target, strict=True)
    assert rows(target.events.read()) == [EVENTS[0]]


def test_merge_feed_is_idempotent(spark, target):
    landing.load_feed(make_feed(spark, *EVENTS[:2]), target)
    event_with_nulls = (*EVENTS[0][:3], None, None, None, None)
    feed = make_feed(spark, EVENTS[0], event_with_nulls, EVENTS[1], EVENTS[2])
    changes = rows(landing.merge_feed(feed, target))
    assert changes == [(*event_with_nulls, "updated"), (*EVENTS[2], "inserted")]
    assert landing.merge_feed(feed, target).isEmpty()
    assert rows(target.events.read()) == [EVENTS[1], event_with_nulls, EVENTS[2]]


def test_export_filters_are_injection_safe_and_prune_partitions(spark, target):
    injection_event = (
        "it's\" OR 1=1 --",
        make_timestamp("00:00:00", day=23),
        *EVENTS[0][2:],
    )
    target.events.overwrite(make_df(spark, schemas.EVENTS, [*EVENTS, injection_event]))
    assert rows(landing.export_events(target, injection_event[0]), "event") == [
        injection_event[:1]
    ]
    assert landing.export_events(target, "", "").count() == 10

    first_slice = landing.export_events(
        target, timeperiod=f"{make_timestamp('00:00')}::{make_timestamp('00:05')}"
    )
    assert rows(first_slice, "event") == [("login",), ("view",)]
    assert all("2020-10-22" in file for file in first_slice.inputFiles())
    with pytest.raises(ValueError):
        landing.export_events(target, timeperiod="2020-10-22::2020-10-23")


def test_exported_envelopes_round_trip(spark, odd_dir, tmp_path, target):
    events = read_table(spark, odd_dir, "raw_events")
    landing.to_envelopes(events).select("envelope").write.text(str(tmp_path / "lines"))
    landing.load_feed(
        read_feed(spark, str(tmp_path / "lines"), "lines"), target, strict=True
    )
    assert rows(target.events.read()) == rows(events)


def test_json_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"line {n}" for n in range(1, 1_501)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:200]))
    (tmp_path / "b.jsonl").write_text("\n".join(lines[200:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        feed = read_feed(spark, str(tmp_path), "lines")
        assert rows(feed, "line_id", "payload") == list(enumerate(lines, start=1))


def test_json_array_files_load_and_truncated_file_is_quarantined(
    spark, tmp_path, target, golden_events
):
    document = json.dumps([make_envelope(event) for event in EVENTS], indent=2)
    (tmp_path / "a.json").write_text(document)
    (tmp_path / "b.json").write_text(document[:-9])
    landing.load_feed(read_feed(spark, f"{tmp_path}/*.json", "array"), target)
    assert rows(target.events.read()) == rows(golden_events)
    assert rows(target.quarantine.read()) == [
        (10, "not_json_object", None, document[:-9])
    ]


def test_boundary_event_appears_in_both_adjacent_batches(golden_events):
    batch_sizes = slices.slice_events(golden_events).groupBy("batch_id").count()
    assert rows(batch_sizes) == [
        ("20201022T000000_20201022T000500", 2),
        ("20201022T000500_20201022T001000", 2),
        ("20201022T001000_20201022T001500", 3),
        ("20201022T001500_20201022T002000", 3),
    ]
    one_slice = slices.slice_events(
        golden_events, Period(make_timestamp("00:05:00"), make_timestamp("00:10:00"))
    )
    assert rows(one_slice.groupBy("batch_id").count()) == rows(batch_sizes)[1:2]


def test_extract_stages_latest_non_empty_fetch_and_records_problems(spark, tmp_path):
    first_period, second_period = (
        f"{make_timestamp(start)}::{make_timestamp(end)}"
        for start, end in (("00:00", "00:05"), ("00:05", "00:10"))
    )
    unnamed_event = (None, *EVENTS[0][1:])
    fetches = [
        (
            1,
            7,
            first_period,
            make_timestamp("01:00"),
            200,
            make_response_body(*EVENTS[:2]),
        ),
        (
            2,
            7,
            first_period,
            make_timestamp("02:00"),
            200,
            make_response_body(EVENTS[1], unnamed_event),
        ),
        (3, 7, first_period, make_timestamp("03:00"), 200, make_response_body()),
        (
            4,
            7,
            first_period,
            make_timestamp("04:00"),
            503,
            make_response_body(EVENTS[0]),
        ),
        (
            5,
            7,
            first_period,
            make_timestamp("05:00"),
            200,
            make_response_body(EVENTS[0])[:-1],
        ),
        (
            6,
            7,
            second_period,
            make_timestamp("01:00"),
            200,
            make_response_body(EVENTS[2]),
        ),
    ]
    store = StageStore(spark, str(tmp_path))
    for _ in range(2):
        responses = make_df(spark, schemas.RESPONSES, fetches)
        extract.extract_batches(responses, store, Period(end=make_timestamp("00:05")))
        assert rows(store.raw.read(), "event", "browser") == [("login", "")]
        problems = rows(store.fetch_problems.read(), "fetch_id", "failure", "n_skipped")
        assert problems == [(2, None, 1), (4, "bad_status", 0), (5, "bad_body", 0)]


def test_polling_retries_and_produces_same_batches_as_slicing(
    spark, tmp_path, golden_events
):
    failed_urls = set()

    def flaky_http_get(url):
        parsed_url = urlsplit(url)
        if parsed_url.hostname == "down.invalid" or parsed_url.path != "/v1/events/":
            return None, None
        if url not in failed_urls:
            failed_urls.add(url)
            return 503, None
        period = Period.parse(parse_qs(parsed_url.query)["timeperiod"][0])
        return 200, make_response_body(
            *(e for e in EVENTS if period.start <= e[1] <= period.end)
        )

    period = Period(make_timestamp("00:00"), make_timestamp("00:27"))
    endpoints = ["http://up.invalid/", "http://down.invalid"]
    requests = events_api.plan_requests(spark, endpoints, period)
    responses = events_api.fetch_responses(requests, flaky_http_get, pause_seconds=0.01)
    assert rows(responses.groupBy("status").count()) == [(None, 18), (200, 6), (503, 6)]
    unreachable_requests = events_api.plan_requests(spark, endpoints[1:], period)
    assert set(rows(responses.join(unreachable_requests, "endpoint_id"), "status")) == {
        (None,)
    }

    store = StageStore(spark, str(tmp_path))
    assert (
        extract.extract_batches(responses, store, period.in_whole_slices()).count()
        == 24
    )
    staged = rows(store.raw.read(), *schemas.BATCHED_EVENTS.names)
    assert staged == rows(slices.slice_events(golden_events))


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (None, (200, "é")),
        (HTTPError("", 429, "", None, io.BytesIO()), (429, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(
    monkeypatch, failure, expected
):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if failure:
            raise failure
        return FakeResponse("é".encode())

    monkeypatch.setattr(events_api, "urlopen", fake_urlopen)
    assert events_api.http_get("http://up.invalid/") == expected
