"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from footfall.analytics import traffic
from footfall.etl import cleaning, landing, star
from footfall.models import sign_in
from footfall.plans import analysis, audits, staging
from footfall.schemas import LOCATION_DIM
from footfall.sources.dataset import read_star, read_table
from footfall.storage.warehouse import Warehouse
from tests.helpers import measured


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_dir(data_root):
    """Return the path of a dataset too small to have hot keys, so plans omit skew handling."""
    return f"{data_root}/sf0.001"


def get_shuffle_keys(plan):
    """Return the first partitioning key of each shuffle in a plan."""
    return sorted(re.findall(r"\bExchange \w+\(?(\w*)", plan))


@pytest.mark.parametrize(
    "query",
    [
        analysis.visitor_sessions,
        analysis.visitor_peak_rates,
        analysis.visitor_user_history,
        analysis.attribute_events_as_of,
    ],
)
def test_visitor_queries_use_one_shuffle_and_no_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert get_shuffle_keys(plan) == ["unique_visitor_id"]
    assert "Python" not in plan


def test_cleaning_shuffles_events_once(spark, small_dir, countries, plan_of):
    plan = plan_of(cleaning.clean(read_table(spark, small_dir, "raw_stage"), countries))
    assert get_shuffle_keys(plan) == ["spelling", "unique_visitor_id"]
    assert re.search(r"BroadcastHashJoin \[spelling", plan)
    assert "Window" not in plan
    assert "batch_id" not in plan


def test_export_pushes_down_event_name_filter(spark, small_dir, plan_of):
    events_df = landing.filter_events(
        read_table(spark, small_dir, "raw_events"), "search"
    )
    plan = plan_of(landing.to_envelopes(events_df))
    assert "EqualTo(event,search)" in plan
    assert get_shuffle_keys(plan) == []


def test_top_n_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    for result_df in (
        traffic.top_events(read_star(spark, small_dir, LOCATION_DIM)),
        sign_in.get_initial_events(read_table(spark, small_dir, "raw_stage")),
    ):
        assert re.search("WindowGroupLimit.*Partial", plan_of(result_df))


def test_dedup_counts_duplicate_rows_in_one_shuffle(spark, small_dir, plan_of):
    assert get_shuffle_keys(plan_of(audits.dedup_events(spark, small_dir))) == ["event"]


@pytest.mark.parametrize(
    ("query", "scans"), [(audits.dedup_events, 1), (analysis.visitor_user_history, 3.3)]
)
def test_scan_count_is_bounded_under_visitor_skew(spark, data_root, query, scans):
    n_rows = read_table(spark, f"{data_root}/sf0.1", "raw_stage").count()
    with measured(spark) as metrics:
        query(spark, f"{data_root}/sf0.1").write.format("noop").mode("overwrite").save()
    assert n_rows <= metrics.rows_read <= scans * n_rows


def test_star_load_shuffles_events_once_and_avoids_time_dimension_join(
    spark, data_root, countries, tmp_path, plan_of
):
    cleaned_df = staging.clean_events(spark, f"{data_root}/sf0.01")
    loader = star.StarLoad(cleaned_df, countries, Warehouse(spark, str(tmp_path)))
    with measured(spark) as metrics:
        loader.load_dimensions()
        loader.load_facts()
    assert metrics.rows_shuffled < 1.5 * cleaned_df.count()
    plan = plan_of(loader.facts())
    assert get_shuffle_keys(plan) == [] and "Join [time" not in plan
