import pytest

from footfall import schemas
from footfall.errors import ConstraintError, IncompleteLoadError
from footfall.etl import dimensions, repairs, report, star
from footfall.etl.refresh import STEPS, Refresh
from footfall.quality.integrity import audit_star
from footfall.schemas import DEVICE_DIM, DIMENSIONS, LOCATION_DIM, TIME_DIM, USER_DIM
from footfall.sources.dataset import read_star
from footfall.storage import catalog
from footfall.storage.warehouse import Layout, StarSchema, Warehouse
from tests.golden_day import EXPECTED_CLEANED_EVENTS, EXPECTED_REPORT, make_timestamp
from tests.helpers import make_df, rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def cleaned(spark, events=EXPECTED_CLEANED_EVENTS):
    return make_df(spark, schemas.CLEAN_EVENTS, events)


def collect_tables(warehouse):
    return {name: rows(table.read()) for name, table in warehouse.tables().items()}


def test_load_builds_golden_star_schema_and_quarantines_duplicate_keys(
    spark, countries, warehouse
):
    conflicting_event = (*EXPECTED_CLEANED_EVENTS[0][:6], "Brazil")
    star.load_star(
        cleaned(
            spark,
            [conflicting_event, *EXPECTED_CLEANED_EVENTS, EXPECTED_CLEANED_EVENTS[0]],
        ),
        countries,
        warehouse,
    )

    loaded_tables = collect_tables(warehouse)
    row_counts = {name: len(table) for name, table in loaded_tables.items()}
    assert row_counts == dict(
        fact_events=7, device_details=5, locations=4, users=4, event_date=6
    )
    assert loaded_tables["users"] == [(1, "0"), (2, "007"), (3, "101"), (4, "202")]
    assert rows(warehouse.quarantine.read()) == [
        conflicting_event,
        EXPECTED_CLEANED_EVENTS[0],
    ]
    assert audit_star(warehouse.read_complete()).filter("violations > 0").isEmpty()

    warehouse.create_views()
    assert (
        spark.sql("SELECT * FROM fact_events JOIN users ON id = ha_user_key").count()
        == 6
    )

    star.load_star(
        cleaned(spark, EXPECTED_CLEANED_EVENTS[::-1]).repartition(3),
        countries,
        warehouse,
    )
    assert collect_tables(warehouse) == loaded_tables
    assert warehouse.quarantine.read().isEmpty()


def test_fact_load_fails_on_missing_dimension_members(spark, countries, warehouse):
    warehouse.reset(loading=True)
    star.StarLoad(
        cleaned(spark, EXPECTED_CLEANED_EVENTS[:1]), countries, warehouse
    ).load_dimensions()
    message = "same_numbering: 1 rows.*fk_event_date_key: 5 rows; fact_events not_null: 4 rows"
    with pytest.raises(ConstraintError, match=message):
        star.StarLoad(cleaned(spark), countries, warehouse).load_facts()
    assert warehouse.facts.read().isEmpty()
    with pytest.raises(IncompleteLoadError):
        star.append_events(cleaned(spark), countries, warehouse)


def test_append_preserves_keys_and_resumes_after_dimension_load(
    spark, countries, warehouse
):
    star.append_events(
        cleaned(spark, EXPECTED_CLEANED_EVENTS[3:]), countries, warehouse
    )
    tables_before = collect_tables(warehouse)

    for dimension in (USER_DIM, TIME_DIM):
        dimensions.extend_dimension(cleaned(spark), dimension, warehouse, countries)
    assert star.append_events(cleaned(spark), countries, warehouse).count() == 3

    tables_after = collect_tables(warehouse)
    assert all(
        set(tables_before[name]) < set(tables_after[name]) for name in tables_before
    )
    assert audit_star(warehouse.read()).filter("violations > 0").isEmpty()
    assert star.append_events(cleaned(spark), countries, warehouse).isEmpty()
    assert collect_tables(warehouse) == tables_after


def test_new_dimension_members_do_not_reuse_orphaned_foreign_keys(spark, warehouse):
    warehouse.dimension(USER_DIM).append(make_df(spark, USER_DIM.schema, [(4, "202")]))
    warehouse.facts.append(
        make_df(spark, schemas.FACTS_SCHEMA, [("view", 1, "A", 50, 1, None)])
    )
    dimensions.extend_dimension(cleaned(spark), USER_DIM, warehouse)
    users = rows(warehouse.dimension(USER_DIM).read())
    assert users == [(4, "202"), (51, "101"), (52, "0"), (53, "007")]


def test_last_key_used_ignores_stale_hint_after_reset(spark, warehouse):
    for key in (90, 3, -2):
        warehouse.reset()
        warehouse.dimension(USER_DIM).append(
            make_df(spark, USER_DIM.schema, [(key, "7")])
        )
        assert warehouse.last_key_used(USER_DIM) == key


def test_merge_members_preserves_events_and_is_idempotent(spark, odd_dir, warehouse):
    def collect_event_keys():
        return set(rows(warehouse.read().resolved(), *schemas.EVENT_KEY))

    star.import_star(read_star(spark, odd_dir, DEVICE_DIM, TIME_DIM), warehouse)
    keys_before = collect_event_keys()
    repairs.merge_members(warehouse)
    assert collect_event_keys() == keys_before
    violations_df = audit_star(warehouse.read()).filter("violations > 0")
    assert violations_df.filter("rule IN ('natural_key', 'primary_key')").isEmpty()

    repaired_tables = collect_tables(warehouse)
    repairs.merge_members(warehouse)
    assert collect_tables(warehouse) == repaired_tables


def test_user_backfill_updates_only_null_user_keys_and_is_idempotent(
    spark, odd_dir, warehouse
):
    source_star = read_star(spark, odd_dir, USER_DIM, TIME_DIM)
    star.import_star(source_star, warehouse)
    n_updated = repairs.fill_anonymous_facts(warehouse).count()

    facts_df = warehouse.facts.read()
    assert rows(facts_df.drop("ha_user_key")) == rows(
        source_star.facts.drop("ha_user_key")
    )
    assert (
        rows(source_star.facts.exceptAll(facts_df), "ha_user_key")
        == [(None,)] * n_updated
    )
    assert n_updated > 0
    assert repairs.fill_anonymous_facts(warehouse).isEmpty()


def test_repairs_rewrite_only_affected_partitions(spark, warehouse):
    time_rows = [
        (1, make_timestamp("01:00", 20)),
        (11, make_timestamp("01:00", 21)),
        (21, make_timestamp("01:00", 21)),
        (31, make_timestamp("01:00")),
    ]
    fact_rows = [
        ("a", 1, "A", 5, 1, 1),
        ("a", 21, "B", 5, 1, 1),
        ("a", 31, "A", None, 1, 1),
    ]
    dimension_dfs = {
        TIME_DIM: make_df(spark, TIME_DIM.key_schema, time_rows),
        USER_DIM: make_df(spark, USER_DIM.key_schema, [(5, "7")]),
        DEVICE_DIM: make_df(spark, DEVICE_DIM.key_schema, [(1, "b", "o")]),
    }
    warehouse.reset(layout=Layout(date_keys=10, time_grain="day"))
    star.import_star(
        StarSchema(make_df(spark, schemas.FACTS_SCHEMA, fact_rows), dimension_dfs),
        warehouse,
    )

    def get_rewritten_partitions(repair_fn):
        tables = warehouse.tables().values()
        files_before = {file for table in tables for file in table.read().inputFiles()}
        repair_fn(Warehouse(spark, warehouse.root))
        files_after = {file for table in tables for file in table.read().inputFiles()}
        return {file.split("/")[-2] for file in files_before - files_after}

    assert get_rewritten_partitions(repairs.fill_anonymous_facts) == {"part=3"}
    assert get_rewritten_partitions(repairs.merge_members) == {
        "part=2",
        "part=2020-10-21",
    }
    keys = rows(warehouse.facts.read(), "event_date_key", "ha_user_key")
    assert keys == [(1, 5), (11, 5), (31, 5)]


def test_registered_tables_and_appends_are_visible_to_other_sessions(
    spark, countries, warehouse
):
    star.append_events(
        cleaned(spark, EXPECTED_CLEANED_EVENTS[3:]), countries, warehouse
    )
    catalog.register_tables(warehouse, "site")
    spark.range(3).write.saveAsTable("site.notes")
    catalog.register_tables(warehouse, "site")

    other_session = spark.newSession()
    join_sql = (
        "SELECT * FROM site.fact_events JOIN site.event_date ON id = event_date_key"
    )
    assert (
        other_session.sql(join_sql).count(),
        other_session.table("site.notes").count(),
    ) == (4, 3)
    star.append_events(cleaned(spark), countries, warehouse)
    assert spark.newSession().sql(join_sql).count() == 7

    spark.sql("DROP TABLE site.users")
    spark.range(3).write.saveAsTable("site.users")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_tables(warehouse, "site")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_round_trips(spark, tmp_path, file_format):
    labels = ["", " padded ", 'Zed, "the\nIsles"', "back\\slash"]
    facts_df = make_df(
        spark, schemas.FACTS_SCHEMA, [("view", n, "A", None, n, None) for n in range(5)]
    )
    dimension_dfs = {
        LOCATION_DIM: make_df(spark, "id long, country string", enumerate(labels)),
        USER_DIM: make_df(spark, USER_DIM.schema, []),
    }
    for _ in range(2):
        report_path = report.write_report(
            StarSchema(facts_df, dimension_dfs), str(tmp_path), file_format
        )

    assert rows(report.read_report(spark, report_path, file_format)) == [
        *((report.PER_COUNTRY, n, label, 1) for n, label in enumerate([None, *labels])),
        (report.BY_USER_TYPE, 0, "Unauthenticated", 5),
    ]
    sheet_df = spark.read.load(
        f"{report_path}/events_per_country", file_format, header=True
    )
    assert sheet_df.columns == ["Row Num #", "country", "nevents"]


def test_refresh_stops_on_failure_and_resumes_from_failed_step(
    spark, tmp_path, golden_events, countries, monkeypatch
):
    def fail(*_):
        raise OSError("stopped by the test")

    Refresh(
        spark,
        str(tmp_path),
        golden_events.filter(f"time > '{make_timestamp('00:10')}'"),
        countries,
    ).run()
    refresh = Refresh(spark, str(tmp_path), golden_events, countries)
    with monkeypatch.context() as patch:
        patch.setattr(Refresh, "load_facts", fail)
        with pytest.raises(OSError):
            refresh.run()

    assert refresh.finished_steps() == list(STEPS[:5])
    assert all(
        not refresh.warehouse.dimension(dim).read().isEmpty() for dim in DIMENSIONS
    )
    with pytest.raises(IncompleteLoadError):
        refresh.write_report()

    for finished_step in STEPS[:5]:
        monkeypatch.setattr(Refresh, finished_step, fail)
    refresh.run(resume=True)
    assert rows(report.read_report(spark, refresh.report_location)) == EXPECTED_REPORT
