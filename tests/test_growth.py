"""Scalability tests for shuffle volume, state size and rows per task. All events are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.analytics import journeys, reach
from footfall.etl import cleaning, star, updates
from footfall.models import device_type, robots
from footfall.operators.locality import range_partitioned_join, bloom_filter_join
from footfall.quality.integrity import audit_star
from footfall.schemas import TIME_DIM, VISITOR
from footfall.sources.inbox import read_inbox_stream
from footfall.storage import catalog
from footfall.storage.stages import StageStore
from footfall.storage.warehouse import StarSchema, Warehouse
from footfall.streaming.visitors import ReportUserTypes
from tests.helpers import NO_BROADCAST_CONF, measured, rows, settings

N_ROWS = 20_000
SMALL_TASKS_CONF = {"spark.footfall.rowsPerTask": "1500"}


def make_events(spark, n_rows=N_ROWS, **columns):
    """Generate events for consecutive visitors, each with 40 events one second apart."""
    columns = {
        "event": "array('search', 'confirm_booking')[int(id % 2)]",
        "time": "timestampadd(SECOND, id, TIMESTAMP_NTZ '2022-01-01 00:00:00')",
        VISITOR: "md5(string(id DIV 40))",
        **dict.fromkeys(("ha_user_id", "browser", "os"), "''"),
        **dict.fromkeys(("country_code", "country"), "'NL'"),
        "batch_id": "'20220101'",
    } | columns
    return spark.range(n_rows).withColumns(
        {name: F.expr(sql) for name, sql in columns.items()}
    )


def run_and_assert_no_skew(spark, job, *columns):
    """Return the job's rows, asserting that each task's shuffle read is under ``N_ROWS / 4`` rows."""
    with settings(spark, SMALL_TASKS_CONF), measured(spark) as metrics:
        actual = rows(job(), *columns)
    assert 0 < metrics.most_rows_in_task < N_ROWS / 4
    return actual


def test_peak_rates_scale_out_with_event_count(spark):
    raw = make_events(
        spark, unique_visitor_id="if(id < 4000, 'robot', string(id DIV 40))"
    )
    actual = run_and_assert_no_skew(
        spark, lambda: journeys.peak_rates(raw), "nevents", "peak_events"
    )
    assert actual == [(40, 40)] * 400 + [(4000, 300)]


def make_star_schema(spark):
    """Build a star schema with one fact per timestamp; the first three have orphaned time keys."""
    keys = dict.fromkeys(schemas.SURROGATE_KEYS, "1L")
    keys |= {TIME_DIM.fact_key: "id - 3", "ha_user_key": "nullif(id, 7)"}
    events = make_events(spark, **keys)
    return StarSchema(
        events.select(schemas.FACTS_SCHEMA.names),
        {TIME_DIM: events.select("id", "time")},
    )


def test_constraint_checks_scale_out_with_key_count(spark):
    star_schema = make_star_schema(spark)
    with_duplicates = star_schema.facts.union(
        star_schema.facts.filter("event_date_key = -1")
    )
    actual = run_and_assert_no_skew(
        spark, lambda: audit_star(StarSchema(with_duplicates, star_schema.dimensions))
    )
    assert [row[1:] for row in actual if row[2]] == [
        ("fk_event_date_key", 4),
        ("primary_key", 1),
    ]


def test_reach_scales_out_with_event_count(spark):
    actual = run_and_assert_no_skew(
        spark, lambda: reach.reach_probabilities(make_events(spark))
    )
    assert actual == [("confirm_booking", 10_000, 1.0), ("search", 10_000, 1.0)]


def test_transitions_scale_out_with_event_count(spark):
    actual = run_and_assert_no_skew(
        spark, lambda: journeys.transitions(make_events(spark)), "n_transitions"
    )
    assert actual == [(9_500,), (10_000,)]


def test_range_partitioned_join_matches_plain_join_and_shuffles_once(
    spark, no_broadcast
):
    facts = spark.range(N_ROWS).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id, 5)) AS key"
    )
    dimension = spark.range(9000).selectExpr(
        "nullif(id % 8000, 3) AS key", "id AS value"
    )
    joined = range_partitioned_join(facts, dimension, "key", like=facts)
    with measured(spark) as metrics:
        actual = rows(joined)
    assert actual == rows(facts.join(dimension, "key", "left"))
    assert metrics.rows_shuffled < 1.1 * (N_ROWS + 9000)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join(spark, no_broadcast, how):
    facts = spark.range(N_ROWS).selectExpr("nullif(id DIV 2, 5) AS key", "id")
    dimension = spark.range(90).selectExpr("nullif(id % 80, 3) AS key", "id AS value")
    assert rows(bloom_filter_join(facts, dimension, ["key"], how)) == rows(
        facts.join(dimension, "key", how)
    )


def test_incremental_load_shuffles_once(spark, countries, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    star.append_events(make_events(spark, 100), countries, warehouse)
    with measured(spark) as metrics:
        appended = star.append_events(make_events(spark), countries, warehouse)
    assert rows(appended, TIME_DIM.fact_key) == [
        (key + 1,) for key in range(100, N_ROWS)
    ]
    assert metrics.rows_shuffled < 2 * N_ROWS


def test_incremental_update_does_not_shuffle_cleaned_history(
    spark, countries, tmp_path
):
    store = StageStore(spark, str(tmp_path))
    store.replace_raw(make_events(spark))
    cleaning.clean_store(store, countries)
    next_day = {"time": "TIMESTAMP_NTZ '2022-01-02 00:00:00'", "batch_id": "'20220102'"}
    store.raw.append(
        make_events(spark, 1, ha_user_id="'7'", endpoint_id="1L", **next_day)
    )
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        changes = updates.update_stage(store, {"20220102"}, countries)
    assert rows(changes, "ha_user_id", "delta") == [("", -1)] * 40 + [("7", 1)] * 41
    assert store.preprocess.read().count() == N_ROWS + 1
    assert metrics.rows_shuffled < N_ROWS / 4


def test_revise_facts_does_not_shuffle_unchanged_facts(spark, countries, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    columns = schemas.CLEAN_EVENTS.names
    star.load_star(make_events(spark).select(columns), countries, warehouse)
    changed = (
        make_events(spark, ha_user_id="'7'")
        .filter(f"id IN (0, {N_ROWS - 1})")
        .select(columns)
    )
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        revised = star.revise_facts(changed, changed, countries, warehouse)
    assert rows(revised, "ha_user_id", "outcome") == [("7", "updated")] * 2
    assert warehouse.facts.read().count() == N_ROWS
    assert metrics.rows_shuffled < N_ROWS / 4


def test_robot_scores_scale_out_with_event_count(spark):
    actual = run_and_assert_no_skew(
        spark, lambda: robots.robot_scores(make_events(spark)), "nevents"
    )
    assert actual == [(40,)] * 500


def test_cleaning_scales_out_with_event_count(spark, countries):
    assert (
        len(
            run_and_assert_no_skew(
                spark, lambda: cleaning.clean(make_events(spark), countries)
            )
        )
        == N_ROWS
    )


def test_sessionization_scales_out_with_event_count(spark):
    actual = run_and_assert_no_skew(
        spark, lambda: journeys.build_sessions(make_events(spark)), "nevents"
    )
    assert actual == [(40,)] * 500


def test_visitor_state_group_count_is_preserved_across_restarts(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    for n_groups, user_id_expr in ((4, "''"), (9, "if(id < 400, '7', '')")):
        batch = make_events(spark, 2000, ha_user_id=user_id_expr).select(
            schemas.EVENTS.names
        )
        batch.write.parquet(inbox, mode="append")
        job = ReportUserTypes(spark, str(tmp_path), n_groups)
        query = job.start(read_inbox_stream(spark, inbox, schemas.EVENTS), drain=True)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    assert rows(job.result()) == [("Authenticated", 800), ("Unauthenticated", 3200)]


def test_device_model_scales_out_with_feature_count(spark):
    raw = make_events(spark, event="string(id % 40)")
    assert (
        len(run_and_assert_no_skew(spark, lambda: device_type.infer_device_types(raw)))
        == 500
    )


def test_column_profiling_scales_out_with_cardinality(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.reset()
    star.import_star(make_star_schema(spark), warehouse)
    catalog.register_tables(warehouse, "grown")
    actual = run_and_assert_no_skew(
        spark, lambda: catalog.profile_tables(spark, "grown")
    )
    assert len(actual) == 24
    assert ("fact_events", "ha_user_key", "bigint", N_ROWS, 1, N_ROWS - 1) in actual
    assert ("fact_events", VISITOR, "string", N_ROWS, 0, 500) in actual


def make_skewed_events(spark):
    """Generate skewed data: one visitor has 8,000 events plus 6,000 duplicates of the first."""
    raw = make_events(
        spark, unique_visitor_id="if(id < 8000, 'robot', string(id DIV 40))"
    )
    duplicates = spark.range(6000).select().crossJoin(F.broadcast(raw.filter("id = 0")))
    return raw.union(duplicates)


def test_reach_scales_out_with_skewed_visitor(spark):
    actual = run_and_assert_no_skew(
        spark, lambda: reach.reach_probabilities(make_skewed_events(spark))
    )
    assert actual == [("confirm_booking", 10_000, 1.0), ("search", 10_000, 1.0)]


def test_transitions_scale_out_with_skewed_visitor(spark):
    raw = make_skewed_events(spark)
    assert run_and_assert_no_skew(spark, lambda: journeys.transitions(raw)) == [
        ("confirm_booking", "search", 9_699, 0.9699, 1.0),
        ("search", "confirm_booking", 10_000, 1.0, 1.0),
    ]


def test_robot_scores_scale_out_with_distinct_slices_and_event_names(spark):
    hourly_time_expr = (
        "timestampadd(HOUR, id % 40, TIMESTAMP_NTZ '2022-01-01 00:00:00')"
    )
    raw = make_events(spark, event="string(id % 40)", time=hourly_time_expr)
    feature_columns = (
        "nevents",
        "hours_per_active_day",
        "peak_slice_events",
        "event_entropy",
    )
    actual = run_and_assert_no_skew(
        spark, lambda: robots.robot_scores(raw), *feature_columns
    )
    assert actual == [(40, 20.0, 1, pytest.approx(np.log2(40)))] * 500


def test_sessionization_scales_out_with_skewed_visitor(spark):
    actual = run_and_assert_no_skew(
        spark, lambda: journeys.build_sessions(make_skewed_events(spark)), "nevents"
    )
    assert actual == [(40,)] * 300 + [(8000,)]


def test_transitions_split_all_skewed_visitors_with_few_shuffle_partitions(spark):
    raw = make_events(
        spark,
        50_000,
        unique_visitor_id="string(if(id < 48000, id DIV 8000, id DIV 40))",
    )
    with_duplicates = raw.union(raw.filter("id % 100 = 0"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        actual = run_and_assert_no_skew(
            spark, lambda: journeys.transitions(with_duplicates)
        )
    assert actual == [
        ("confirm_booking", "search", 24_944, 0.99776, 1.0),
        ("search", "confirm_booking", 25_000, 1.0, 1.0),
    ]
