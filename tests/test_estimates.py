"""Validate estimates against exact counts and reach probabilities against their equations."""

import math
from collections import defaultdict
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from footfall.analytics import reach, sketches
from footfall.plans import analysis, audits
from footfall.plans.sql import render_sql
from footfall.schemas import TIME_DIM
from footfall.sources.dataset import read_table
from footfall.storage.warehouse import StarSchema
from tests.golden_day import make_timestamp
from tests.helpers import make_df, rows, run_sql, to_tuples


@pytest.fixture(params=["site traffic", "edge cases"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "edge cases" else f"{data_root}/sf0.1"


def approx_count(count, scale=None):
    return pytest.approx(
        count, abs=max(3, 0.05 * (scale or count)) if scale or count else 0
    )


def query_exact_rows(data_dir, name):
    return sorted(to_tuples(run_sql(data_dir, render_sql(name))))


def test_daily_visitors(spark, data_dir):
    counts = query_exact_rows(data_dir, "exact_daily_audiences")
    expected = [
        (*exact_values, approx_count(visitors), approx_count(users))
        for *exact_values, visitors, users in counts
    ]
    assert rows(analysis.approx_daily_visitors(spark, data_dir)) == expected


def test_audience_rollup(spark, data_dir):
    counts = query_exact_rows(data_dir, "exact_period_audiences")
    expected = [
        (*exact_values, approx_count(visitors)) for *exact_values, visitors in counts
    ]
    assert rows(analysis.approx_audience_rollup(spark, data_dir)) == expected


def test_audience_overlap(spark, data_dir):
    audiences = [
        (name, set(visitors))
        for name, _, visitors in query_exact_rows(data_dir, "event_audiences")
    ]
    expected = [
        (
            event_a,
            event_b,
            approx_count(len(ids_a | ids_b)),
            approx_count(len(ids_a & ids_b), len(ids_a | ids_b)),
        )
        for i, (event_a, ids_a) in enumerate(audiences)
        for event_b, ids_b in audiences[i + 1 :]
    ]
    assert rows(analysis.approx_audience_overlap(spark, data_dir)) == expected


def test_sketches_stay_accurate_at_high_cardinality(spark):
    raw = spark.range(900_000).selectExpr(
        "if(id < 500000, 'a', 'b') AS event",
        "timestamp_ntz '2022-01-03 00:00:00' AS time",
        "string(id % 700000) AS unique_visitor_id",
        "string(id % 100000) AS ha_user_id",
        "id DIV 500000 AS event_date_key",
    )
    daily = rows(sketches.daily_event_audiences(raw).drop("date", "event", "n_rows"))
    assert daily == [
        (approx_count(400_000), approx_count(100_000)),
        (approx_count(500_000), approx_count(100_000)),
    ]
    with_duplicates = raw.unionByName(raw.filter("ha_user_id LIKE '1%'")).repartition(
        5, "ha_user_id"
    )
    assert (
        rows(
            sketches.daily_event_audiences(with_duplicates).drop(
                "date", "event", "n_rows"
            )
        )
        == daily
    )

    assert rows(sketches.audience_overlaps(raw)) == [
        ("a", "b", approx_count(700_000), approx_count(200_000))
    ]

    time_dim = make_df(
        spark,
        "id long, time timestamp_ntz",
        enumerate([make_timestamp("00:00", 20), make_timestamp("00:00")]),
    )
    periods = sketches.roll_up_days(
        sketches.summarize_days(StarSchema(raw, {TIME_DIM: time_dim}))
    )
    assert rows(periods.filter("grain = 'week'"), "approx_visitors") == [
        (approx_count(700_000),)
    ]


def test_arrival_delay(spark, data_dir):
    hourly_delays = query_exact_rows(data_dir, "hourly_delays")
    actual = rows(audits.approx_arrival_delay(spark, data_dir))
    for (hour, n, *estimates, max_delay), (expected_hour, delays) in zip(
        actual, hourly_delays, strict=True
    ):
        assert (hour, n, max_delay) == (expected_hour, len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_reach_satisfies_its_equations(spark, data_dir):
    actual = analysis.booking_reach_probability(spark, data_dir)
    reach_by_event = dict(rows(actual, "event", "reach"))
    expected = defaultdict(float)
    for event, next_event, _, probability, _ in query_exact_rows(
        data_dir, "event_transitions"
    ):
        expected[event] += probability * reach_by_event[next_event]
    expected["confirm_booking"] = 1.0

    assert reach_by_event == {
        event: pytest.approx(expected[event], rel=1e-9) for event in reach_by_event
    }
    assert rows(actual.drop("reach")) == [
        row[:2] for row in query_exact_rows(data_dir, "event_audiences")
    ]


@pytest.mark.parametrize("tile_states", [1, 2, 100])
def test_reach_matches_hand_computed_values_for_any_tile_size(spark, tile_states):
    sessions = ["a a a b goal", "a b", "b dead dead", "goal after"]
    events = [
        (name, make_timestamp(f"00:0{minute}"), str(visitor))
        for visitor, session in enumerate(sessions)
        for minute, name in enumerate(session.split())
    ]
    raw = make_df(
        spark, "event string, time timestamp_ntz, unique_visitor_id string", events
    )
    actual = dict(
        rows(reach.reach_probabilities(raw, "goal", tile_states), "event", "reach")
    )
    one_third = pytest.approx(1 / 3, rel=1e-7)
    assert actual == {
        "a": one_third,
        "b": one_third,
        "goal": 1.0,
        "dead": 0.0,
        "after": 0.0,
    }


def test_reach_converges_quickly_with_many_states_and_long_loops(spark, monkeypatch):
    sessions = [
        ["hub", f"page{n}", "hub", "goal" if n % 4 else "exit"] for n in range(1_100)
    ]
    sessions += [["rare"] * 200 + ["goal"], ["ping", "pong"] * 500 + ["hub"]]
    events = [
        (name, make_timestamp("00:00") + timedelta(seconds=second), str(visitor))
        for visitor, session in enumerate(sessions)
        for second, name in enumerate(session)
    ]
    squared_spy = Mock(wraps=reach._squared)
    monkeypatch.setattr(reach, "_squared", squared_spy)

    raw = make_df(
        spark, "event string, time timestamp_ntz, unique_visitor_id string", events
    )
    actual = dict(rows(reach.reach_probabilities(raw, "goal"), "event", "reach"))
    expected = dict.fromkeys(actual, 825 / 1_101) | {"goal": 1, "rare": 1, "exit": 0}
    assert len(actual) == 1_106 and actual == pytest.approx(expected, rel=1e-8)
    assert squared_spy.call_count < 20


def test_reach_is_zero_when_goal_event_is_absent(spark, odd_dir):
    actual = reach.reach_probabilities(read_table(spark, odd_dir, "raw_stage"), "never")
    assert rows(actual.agg(F.count("*"), F.max("reach"))) == [(8, 0.0)]
