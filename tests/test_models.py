"""Test the models' held-out accuracy, invariants and behaviour on minimal data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.models import device_type, forecast, robots, segments, sign_in
from footfall.schemas import VISITOR
from footfall.sources.dataset import read_table
from tests.golden_day import make_timestamp
from tests.helpers import make_df, rows, to_tuples


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def event(name, time, visitor, user="", browser="", os_name="", country="US"):
    return name, time, visitor, user, browser, os_name, country


def test_classifiers_learn_signal_from_rare_event_names(spark):
    """The 40 common event names are noise; each of the 60 rare ones predicts device and sign-in."""
    rng, events = Random(6), []
    for visitor_id in range(1_200):
        device = ("Chrome", "Android" if visitor_id % 2 else "Linux")
        names = [
            f"common{visitor_id // 2 % 40}",
            f"common{rng.randrange(40)}",
            f"rare{visitor_id % 60}",
        ]
        events += [
            event(name, make_timestamp(f"01:0{n}"), str(visitor_id))
            for n, name in enumerate(names)
        ]
        events.append(
            event(
                "last",
                make_timestamp("01:05"),
                str(visitor_id),
                "7" * (visitor_id % 2),
                *device,
            )
        )

    raw = make_df(spark, schemas.EVENTS, events)
    device_preds = device_type.infer_device_types(raw)
    sign_in_preds = sign_in.predict_sign_in_probabilities(raw)
    device_preds = device_preds.toPandas()
    sign_in_preds = sign_in_preds.toPandas()
    assert (
        compute_auc(device_preds.p_mobile, device_preds.known_type == "mobile") >= 0.99
    )
    assert compute_auc(sign_in_preds.p_sign_in, sign_in_preds.signed_in) >= 0.99


def test_classifiers_handle_single_visitor(spark):
    raw = make_df(
        spark,
        schemas.EVENTS,
        [event(name, make_timestamp("01:00"), "V") for name in "abc"],
    )
    assert rows(device_type.infer_device_types(raw)) == [("V", None, 0.5, "mobile")]
    assert rows(sign_in.predict_sign_in_probabilities(raw)) == [("V", False, 0.5)]


def test_segmentation_separates_four_profiles_across_300_event_names(spark):
    events = [
        event(name, make_timestamp("01:00"), f"{profile}-{i}")
        for profile in range(4)
        for i in range(5 - profile)
        for name in [*map(str, range(296)), f"only{profile}"]
    ]
    actual = rows(
        segments.segment_visitors(make_df(spark, schemas.EVENTS, events)),
        VISITOR,
        "segment",
    )
    assert len(actual) == 14 and all(
        visitor[0] == str(segment) for visitor, segment in actual
    )


@pytest.mark.parametrize("n_profiles", [1, 2, 4])
def test_segmentation_with_few_profiles_assigns_one_segment_per_profile(
    spark, n_profiles
):
    events = [event("common", make_timestamp("01:00"), str(n)) for n in range(300)]
    events += [
        event(f"rare{n}", make_timestamp("01:00"), f"rare{n}")
        for n in range(n_profiles - 1)
    ]
    actual = segments.segment_visitors(make_df(spark, schemas.EVENTS, events))
    segment_stats = rows(
        actual.groupBy("segment").agg(F.count("*"), F.max("sq_distance"))
    )
    assert segment_stats == [(n, 1 if n else 300, 0.0) for n in range(n_profiles)]


def make_daily_counts(spark, counts):
    records = [
        (country, date(2022, 2, 28) + timedelta(day), n) for country, day, n in counts
    ]
    return make_df(spark, "country string, date date, nevents long", records)


def test_forecast_fits_trend_and_weekly_seasonality_without_holdout_leakage(spark):
    def baseline_count(day):
        return (100 + day) * (1 if day % 7 > 4 else 2)

    def make_history(holdout_multiplier):
        return [
            (
                country,
                day,
                scale * baseline_count(day) * (holdout_multiplier if day >= 63 else 1),
            )
            for day in range(91)
            for country, scale in (("large", 9), ("small", 1))
        ]

    baseline, perturbed = (
        rows(forecast.backtest(make_daily_counts(spark, make_history(n))))
        for n in (1, 50)
    )
    assert [row[3] for row in baseline] == pytest.approx(
        [row[2] for row in baseline], rel=0.15
    )
    assert [row[3] for row in baseline] == pytest.approx(
        [row[3] for row in perturbed], rel=1e-12
    )


@pytest.mark.parametrize("days", [[], [0], [0, 27], [0, 28], [0, 40_000]])
def test_forecast_is_finite_on_any_history(spark, days):
    daily = make_daily_counts(spark, [("a", day, 5) for day in days])
    actual = rows(forecast.backtest(daily), "forecast")
    assert len(actual) == (28 if days and days[-1] >= 28 else 0)
    assert all(0 <= value <= 10 for (value,) in actual)


def test_detects_each_robot_type_without_false_positives(spark):
    rng, events = Random(5), []

    def simulate_visitor(visitor, n_events, sample_gap_seconds):
        time = make_timestamp("00:00")
        for _ in range(n_events):
            time += timedelta(seconds=sample_gap_seconds())
            events.append(event(rng.choice("abcdefgh"), time, visitor))

    simulate_visitor("metronome", 80, lambda: 60)
    simulate_visitor("scraper", 900, lambda: rng.expovariate(2))
    simulate_visitor("sleepless", 600, lambda: rng.expovariate(1 / 400))
    for i in range(100):
        simulate_visitor(
            f"person{i}", rng.randrange(1, 120), lambda: rng.lognormvariate(3.4, 1.2)
        )
    events += [event("a", make_timestamp("01:00"), "refetched")] * 500

    scores = robots.robot_scores(make_df(spark, schemas.EVENTS, events))
    assert rows(scores.where("is_robot"), VISITOR) == [
        ("metronome",),
        ("scraper",),
        ("sleepless",),
    ]
    assert scores.where("robot_score BETWEEN 0 AND 1").count() == 104
