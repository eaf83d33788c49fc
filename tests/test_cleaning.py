import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall import schemas
from footfall.errors import DataError
from footfall.etl import cleaning, slices, star, updates
from footfall.plans.inputs import build_previous_day_stages
from footfall.sources.dataset import read_table
from footfall.storage.stages import StageStore
from footfall.storage.warehouse import Warehouse
from tests.golden_day import EXPECTED_CLEANED_EVENTS, EVENTS, make_timestamp
from tests.helpers import make_df, measured, rows


@pytest.fixture
def stage(spark, tmp_path):
    return StageStore(spark, str(tmp_path)).preprocess


def make_event(day, user_id, visitor="V"):
    return (
        "view",
        make_timestamp("12:00", day),
        visitor,
        user_id,
        "Chrome",
        "Linux",
        "NA",
    )


def test_cleaning_matches_golden_output(golden_events, countries, stage):
    raw_df = slices.slice_events(golden_events)
    summary = cleaning.clean_stage(raw_df, countries, stage, strict=True)
    assert rows(stage.read()) == EXPECTED_CLEANED_EVENTS
    assert summary == cleaning.CleaningSummary(n_conflict=3, n_deleted=2)


def test_trailing_anonymous_event_resolves_visitor_to_first_user(spark, countries):
    raw_df = make_df(
        spark,
        schemas.EVENTS,
        [make_event(20, "1"), make_event(21, "2"), make_event(22, "")],
    )
    actual = rows(cleaning.clean(raw_df, countries), "time", "ha_user_id")
    assert actual == [
        (make_timestamp("12:00", 20), "1"),
        (make_timestamp("12:00", 22), "1"),
    ]


@pytest.mark.parametrize("code", [None, "", "XX", " US"])
def test_strict_mode_rejects_unknown_country_and_leaves_stage_unchanged(
    spark, countries, stage, code
):
    stage.overwrite(make_df(spark, schemas.CLEAN_EVENTS, EXPECTED_CLEANED_EVENTS))
    raw_df = make_df(spark, schemas.EVENTS, [*EVENTS, (*EVENTS[0][:6], code)])
    with pytest.raises(DataError, match=re.escape(repr(code))):
        cleaning.clean_stage(raw_df, countries, stage, strict=True)
    assert rows(stage.read()) == EXPECTED_CLEANED_EVENTS


def test_empty_raw_stage_empties_the_preprocess_stage(
    spark, tmp_path, countries, stage
):
    stage.overwrite(make_df(spark, schemas.CLEAN_EVENTS, EXPECTED_CLEANED_EVENTS))
    summary = cleaning.clean_stage(
        StageStore(spark, str(tmp_path)).raw.read(), countries, stage
    )
    assert summary == cleaning.CleaningSummary(0, 0)
    assert stage.read().isEmpty()


def make_daily_batches(spark, *events):
    """Build a DataFrame that assigns each event to a batch based on its date."""
    return make_df(
        spark, schemas.BATCHED_EVENTS, [(*row, f"{row[1]:%Y%m%d}T12") for row in events]
    )


@pytest.fixture
def store(spark, tmp_path, countries):
    stages = StageStore(spark, str(tmp_path))
    stages.replace_raw(
        make_daily_batches(spark, make_event(10, "9", visitor="bystander"))
    )
    cleaning.clean_store(stages, countries)
    return stages


def test_daily_updates_backfill_delete_and_restore_earlier_events(
    spark, countries, store
):
    original_files = set(store.preprocess.read().inputFiles())
    new_events = [
        make_event(20, ""),
        make_event(21, "1"),
        make_event(22, "2"),
        make_event(23, ""),
    ]
    expected_deltas = [[1], [-1, 1, 1], [-1, -1, 1], [1, 1, -1, 1]]
    for event, expected in zip(new_events, expected_deltas, strict=True):
        store.write_batches(make_daily_batches(spark, event))
        changes_df = updates.update_stage(store, {f"{event[1]:%Y%m%d}"}, countries)
        assert [change[-1] for change in rows(changes_df)] == expected
        assert rows(store.preprocess.read()) == rows(
            cleaning.clean(store.raw.read(), countries)
        )

    assert updates.update_stage(store, {"20201023"}, countries).isEmpty()
    assert original_files <= set(store.preprocess.read().inputFiles())


def test_login_deletion_propagates_to_stage_and_star_schema(
    spark, tmp_path, countries, store
):
    store.write_batches(
        make_daily_batches(spark, make_event(20, ""), make_event(21, "7"))
    )
    cleaning.clean_store(store, countries)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    star.load_star(store.preprocess.read(), countries, warehouse)
    original_users = rows(warehouse.dimension(schemas.USER_DIM).read())

    store.write_batches(make_daily_batches(spark, make_event(21, "8", visitor="W")))
    changes_df = updates.update_warehouse(store, {"20201021"}, countries, warehouse)
    assert rows(changes_df, "time", "unique_visitor_id", "ha_user_id", "outcome") == [
        (make_timestamp("12:00", 20), "V", None, "updated"),
        (make_timestamp("12:00", 21), "V", "7", "deleted"),
        (make_timestamp("12:00", 21), "W", "8", "inserted"),
    ]
    id_columns = ("unique_visitor_id", "ha_user_id")
    identified_visitors = [("W", "8"), ("bystander", "9")]
    assert rows(store.preprocess.read(), *id_columns) == [
        ("V", ""),
        *identified_visitors,
    ]
    assert rows(warehouse.read().resolved(), *id_columns) == [
        ("V", None),
        *identified_visitors,
    ]
    assert rows(warehouse.dimension(schemas.USER_DIM).read()) == [
        *original_users,
        (3, "8"),
    ]
    assert updates.update_warehouse(store, {"20201021"}, countries, warehouse).isEmpty()


def test_incremental_update_matches_full_refresh_and_reads_fewer_rows(spark, data_root):
    countries = read_table(spark, f"{data_root}/sf0.01", "countries")
    store, batch_days = build_previous_day_stages(spark, f"{data_root}/sf0.01")
    with measured(spark) as incremental_metrics:
        updates.update_stage(store, batch_days, countries)
    incremental_rows = rows(store.preprocess.read())
    with measured(spark) as full_refresh_metrics:
        cleaning.clean_stage(store.raw.read(), countries, store.preprocess)
    assert incremental_rows == rows(store.preprocess.read())
    assert incremental_metrics.rows_read < full_refresh_metrics.rows_read


def clean_one_visitor(raw_rows):
    """Apply the reference cleaning rules to one visitor's ``(time, id, browser, os)`` rows."""
    distinct_rows = [
        (t, "".join(re.findall(r"\d+", raw_id)[:1]), b, o)
        for t, raw_id, b, o in set(raw_rows)
    ]
    devices = [
        (time, b, o) for time, _, b, o in distinct_rows if b.strip() and o.strip()
    ]
    _, first_browser, first_os = min(devices, default=(None, "", ""))
    _, first_user_id = min(
        (row[:2] for row in distinct_rows if row[1]), default=(None, "")
    )
    filled_rows = [
        (
            time,
            user_id or first_user_id,
            b if b.strip() else first_browser,
            o if o.strip() else first_os,
        )
        for time, user_id, b, o in distinct_rows
    ]
    return [row for row in filled_rows if row[1] == max(filled_rows)[1]]


RAW_ROW_STRATEGY = st.tuples(
    st.sampled_from(
        [make_timestamp("01:00"), make_timestamp("02:00"), make_timestamp("03:00")]
    ),
    st.sampled_from(["", "guest", "1", "u1", "01", "2", "٣"]),
    st.sampled_from(["", " ", "a", "b"]),
    st.sampled_from(["", "\t", "x", "y"]),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(RAW_ROW_STRATEGY, min_size=1, max_size=6), min_size=40, max_size=40
    )
)
def test_cleaning_matches_per_visitor_reference_implementation(
    spark, countries, visitors
):
    def build_events(transform):
        return [
            ("view", time, str(visitor_id), *attributes, "Namibia")
            for visitor_id, raw_rows in enumerate(visitors)
            for time, *attributes in transform(raw_rows)
        ]

    cleaned_df = cleaning.clean(
        make_df(spark, schemas.EVENTS, build_events(list)), countries
    )
    assert rows(cleaned_df) == sorted(build_events(clean_one_visitor))
