"""Test analytics and data quality checks on small datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from footfall import schemas
from footfall.analytics import audience, journeys, traffic
from footfall.etl.extract import parse_responses
from footfall.quality import polling, requests, stage
from footfall.schemas import DEVICE_DIM, LOCATION_DIM, TIME_DIM, USER_DIM
from footfall.storage.warehouse import StarSchema
from tests.golden_day import EVENTS, make_timestamp, make_response_body
from tests.helpers import make_df, rows

VISITS_SCHEMA = "event string, time timestamp_ntz, unique_visitor_id string"


@pytest.fixture(scope="module")
def star(spark):
    """Star schema with six fact rows. 31 May 2021 is a Monday and a holiday; 9 is an orphan foreign key."""
    timestamps = {
        1: datetime(2021, 5, 31, 9),
        2: datetime(2021, 6, 1),
        3: datetime(2021, 6, 14, 23),
    }
    dim_rows = {
        TIME_DIM: timestamps.items(),
        USER_DIM: [(1, "7"), (2, "000")],
        LOCATION_DIM: [(1, "Germany"), (2, "Netherlands")],
        DEVICE_DIM: [(1, "Chrome", "Android")],
    }
    fact_rows = [
        ("view", 1, "A", 1, 1, 1),
        ("login", 2, "A", 1, 1, 1),
        ("view", 3, "A", None, 1, None),
        ("view", 1, "B", 1, 2, None),
        ("view", 3, "C", 2, 9, 9),
        ("View", 9, "D", None, 1, None),
    ]
    dimensions = {
        dim: make_df(spark, dim.key_schema, values) for dim, values in dim_rows.items()
    }
    return StarSchema(make_df(spark, schemas.FACTS_SCHEMA, fact_rows), dimensions)


def test_traffic_rollup_by_geography(star, countries):
    assert rows(traffic.by_geography(star, countries)) == [
        ("continent", "Europe", "ALL", 5, 3, 1, 5 / 6),
        ("continent", "Unknown", "ALL", 1, 1, 1, 1 / 6),
        ("country", "Europe", "Germany", 4, 2, 1, 4 / 5),
        ("country", "Europe", "Netherlands", 1, 1, 1, 1 / 5),
        ("country", "Unknown", "Unknown", 1, 1, 1, 1.0),
        ("total", "ALL", "ALL", 6, 4, 2, 1.0),
    ]


def test_traffic_cube_by_quarter_device_and_user(star):
    cells = {row[:3]: row[3:] for row in rows(traffic.by_quarter_device_and_user(star))}
    assert len(cells) == 20
    assert cells["ALL", "ALL", "ALL"] == (6, 4)
    assert cells["2021Q2", "ALL", "Authenticated"] == (3, 2)
    assert cells["2021Q2", "mobile", "Authenticated"] == (2, 1)
    assert cells["ALL", "unknown", "Unauthenticated"] == (3, 3)
    assert cells["Unknown", "ALL", "ALL"] == (1, 1)


def test_traffic_by_day_type_separates_holidays_from_weekdays(star):
    actual = rows(traffic.by_day_type(star))
    assert len(actual) == 3 * 8
    assert [row for row in actual if row[3]] == [
        ("Germany", "Holiday", 1, 1, 1.0),
        ("Germany", "Monday", 2, 1, 0.5),
        ("Germany", "Tuesday", 2, 1, 0.5),
        ("Netherlands", "Holiday", 1, 1, 1.0),
        ("Unknown", "Monday", 2, 1, 0.5),
    ]


def test_top_events(star):
    assert rows(traffic.top_events(star, n_places=2)) == [
        ("Germany", 1, "view", 2, 0.5),
        ("Germany", 2, "View", 1, 0.25),
        ("Netherlands", 1, "view", 1, 1.0),
        ("Unknown", 1, "view", 1, 1.0),
    ]


def test_monthly_growth(star):
    may, june = date(2021, 5, 1), date(2021, 6, 1)
    assert rows(traffic.monthly_growth(star)) == [
        ("Germany", may, 1, 1, None),
        ("Germany", june, 2, 3, 1.0),
        ("Netherlands", may, 1, 1, None),
        ("Netherlands", june, 0, 1, -1.0),
        ("Unknown", june, 1, 1, None),
    ]


def test_rolling_active_users(star):
    counts_by_day = {
        f"{day:%m-%d}": tuple(counts)
        for day, *counts in rows(audience.rolling_active_users(star))
    }
    assert len(counts_by_day) == 15
    assert counts_by_day["05-31"] == (2, 2, 2, 1, 1, 1)
    assert counts_by_day["06-06"] == (0, 2, 2, 0, 1, 1)
    assert counts_by_day["06-07"] == (0, 1, 2, 0, 1, 1)
    assert counts_by_day["06-08"] == (0, 0, 2, 0, 0, 1)
    assert counts_by_day["06-14"] == (2, 2, 3, 1, 1, 2)


def test_weekly_retention(star):
    assert rows(audience.weekly_retention(star)) == [
        (date(2021, 5, 31), 0, 2, 2, 1.0),
        (date(2021, 5, 31), 1, 2, 0, 0.0),
        (date(2021, 5, 31), 2, 2, 1, 0.5),
        (date(2021, 6, 14), 0, 1, 1, 1.0),
    ]


def test_funnel_tracks_users_across_browsers_and_requires_strict_order(spark):
    steps = [
        ("search", "01:00", "A", "7"),
        ("listing_view", "02:00", "B", "7"),
        ("confirm_booking", "03:00", "B", "7"),
        ("start_booking", "04:00", "7", ""),
        ("search", "01:00", "C", "0"),
        ("listing_view", "01:00", "C", "0"),
        ("listing_view", "02:00", "D", "0"),
    ]
    events = [(name, make_timestamp(time_str), *ids) for name, time_str, *ids in steps]
    assert rows(
        journeys.funnel(make_df(spark, f"{VISITS_SCHEMA}, ha_user_id string", events))
    ) == [
        (1, "search", 2, None),
        (2, "listing_view", 1, 0.5),
        (3, "start_booking", 0, 0.0),
        (4, "confirm_booking", 0, None),
    ]


def test_peak_rate_five_minute_window_is_end_exclusive(spark):
    times = ["00:55", "01:00", "01:04:59.999999", "01:05", "01:05"]
    events = [("a", make_timestamp(time_str), "V") for time_str in times] + [
        ("b", make_timestamp("01:00"), "V")
    ]
    assert rows(journeys.peak_rates(make_df(spark, VISITS_SCHEMA, events))) == [
        ("V", 5, 2, 3, make_timestamp("01:00"))
    ]


def test_hourly_anomalies_use_median_of_previous_days_as_baseline(spark):
    counts_by_day = {20: 2, 21: 6, 22: 13, 23: 1}
    events = [
        ("a", make_timestamp("09:30", day), str(i))
        for day, count in counts_by_day.items()
        for i in range(count)
    ]
    actual = rows(
        stage.detect_hourly_anomalies(make_df(spark, VISITS_SCHEMA, events * 2))
    )
    assert len(actual) == 73
    assert [row[1:] for row in actual[::24]] == [
        (2, None, "no_baseline"),
        (6, 2.0, "normal"),
        (13, 4.0, "spike"),
        (1, 6.0, "drop"),
    ]


def test_count_matches_uses_inclusive_bounds_and_drops_malformed_requests(
    spark, golden_events
):
    request_rows = [
        (1, None, None),
        (2, "login", ""),
        (3, "", f"{make_timestamp('00:05')}::{make_timestamp('00:11')}"),
        (4, "view", f"{make_timestamp('00:17')}::{make_timestamp('00:17')}"),
        (5, "View", None),
        (6, None, f"{make_timestamp('00:11')}::{make_timestamp('00:05')}"),
        (7, None, "yesterday"),
    ]
    actual_df = requests.count_matches(
        make_df(spark, schemas.REQUESTS, request_rows), golden_events
    )
    assert rows(actual_df) == [(1, 9), (2, 3), (3, 3), (4, 2), (5, 0), (6, 0)]


def test_endpoint_coverage_gaps_and_hourly_outcomes(spark):
    attempts = [
        (
            1,
            "00:00",
            "00:05",
            200,
            make_response_body(EVENTS[0], (None, *EVENTS[0][1:])),
        ),
        (1, "00:05", "00:10", 503, None),
        (1, "00:05", "00:10", 200, "{"),
        (1, "00:15", "00:20", 200, "{}"),
        (2, "00:00", "00:12", 200, make_response_body(*EVENTS[:3])),
    ]
    fetches = [
        (
            fetch_id,
            endpoint,
            f"{make_timestamp(start)}::{make_timestamp(end)}",
            make_timestamp("03:30"),
            *outcome,
        )
        for fetch_id, (endpoint, start, end, *outcome) in enumerate(attempts)
    ]
    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [*fetches, (9, 2, "?", make_timestamp("03:00"), 200, "{}")],
    )
    assert rows(
        polling.find_coverage_gaps(parse_responses(responses_df)).drop("timeperiod")
    ) == [
        (1, make_timestamp("00:05"), make_timestamp("00:15"), 2),
        (2, make_timestamp("00:12"), make_timestamp("00:20"), 0),
    ]
    assert rows(polling.count_hourly_outcomes(responses_df)) == [
        (1, make_timestamp("03:00"), 4, 0, 1, 1, 1, 1, 1),
        (2, make_timestamp("03:00"), 2, 1, 0, 0, 0, 3, 0),
    ]
