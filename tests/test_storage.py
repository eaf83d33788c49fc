import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.errors import IncompleteLoadError
from footfall.etl import slices
from footfall.plans.warehousing import create_star_schema
from footfall.schemas import LONG, RAW_STAGE, TEXT, build_schema
from footfall.storage.changelog import ChangeLog
from footfall.storage.stages import BATCH_GRAINS, StageStore
from footfall.storage.table import Table
from footfall.storage.warehouse import Warehouse
from tests.helpers import make_df, rows

ITEMS_SCHEMA = build_schema(shelf=TEXT, item=TEXT, amount=LONG)
ITEM_ROWS = [
    ("a", None, 1),
    ("a", "x", 2),
    ("a", "x", 3),
    ("b: 5%", "y", 4),
    ("c", "z", 5),
]


@pytest.fixture
def table(spark, tmp_path):
    items_table = Table(
        spark, str(tmp_path / "with space"), ITEMS_SCHEMA, partition="shelf"
    )
    items_table.overwrite(make_df(spark, ITEMS_SCHEMA, ITEM_ROWS))
    return items_table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    empty_df = Table(spark, str(tmp_path / "new"), ITEMS_SCHEMA).read()
    assert empty_df.schema == ITEMS_SCHEMA
    assert empty_df.isEmpty()


def test_truncate_preserves_schema_and_append_matches_columns_by_name(spark, table):
    table.truncate()
    assert spark.read.parquet(table.path).schema == ITEMS_SCHEMA
    reordered_schema = "amount int, extra int, item string, shelf string"
    table.append(make_df(spark, reordered_schema, [(1, 0, "x", "a")]))
    assert rows(table.read()) == [("a", "x", 1)]


def test_replace_rewrites_only_partitions_with_matching_keys(spark, table):
    unchanged_files = set(table.read({"b: 5%", "c"}).inputFiles())
    upserts_df = make_df(
        spark, ITEMS_SCHEMA, [("a", None, 10), ("c", "w", 11), ("d", "v", 12)]
    )
    expected = [
        ("a", None, 10),
        *ITEM_ROWS[1:4],
        ("c", "w", 11),
        ITEM_ROWS[4],
        ("d", "v", 12),
    ]

    table.replace(upserts_df, ["shelf", "item"])
    assert rows(table.read()) == expected
    assert unchanged_files <= set(table.read().inputFiles())
    table.replace(upserts_df, ["shelf", "item"])
    assert rows(table.read()) == expected


def test_rewrite_clears_target_partitions_without_new_rows(table):
    table.rewrite(table.read().filter("amount = 2"), {"a", "b: 5%"})
    assert rows(table.read()) == [ITEM_ROWS[1], ITEM_ROWS[4]]


def test_failed_rewrite_leaves_table_unchanged(table):
    failing_expr = F.when(F.col("amount") == 5, F.raise_error("lost")).otherwise(0)
    with pytest.raises(PySparkException):
        table.rewrite(table.read().withColumn("amount", failing_expr))
    assert rows(table.read()) == ITEM_ROWS


def test_append_missing_uses_null_safe_equality(spark, table):
    table.append_missing(
        make_df(spark, ITEMS_SCHEMA, [("a", None, 9), ("c", "zz", 6)]),
        ["shelf", "item"],
    )
    assert rows(table.read()) == [*ITEM_ROWS, ("c", "zz", 6)]


def test_change_log_handles_upserts_deletes_and_replayed_epochs(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), ITEMS_SCHEMA, ["item"], fan_in=2)
    expected_states = [{}]
    for epoch in range(6):
        upserts = [("a", None, epoch), ("a", f"item{epoch}", epoch)]
        deletes = [("a", f"item{epoch - 2}", None)]
        for _ in range(2):
            log.commit(
                epoch,
                make_df(spark, ITEMS_SCHEMA, upserts),
                make_df(spark, ITEMS_SCHEMA, deletes),
            )
        state = expected_states[-1] | {item: amount for _, item, amount in upserts}
        expected_states.append(
            {item: amount for item, amount in state.items() if item != deletes[0][1]}
        )

    assert [
        dict(rows(log.read(before_epoch), "item", "amount"))
        for before_epoch in range(7)
    ] == expected_states
    assert len({file.split("/")[-2] for file in log.read().inputFiles()}) == 2
    assert rows(log.read(matching=make_df(spark, "item string", [("item4",)]))) == [
        ("a", "item4", 4)
    ]


@pytest.mark.parametrize("grain", BATCH_GRAINS)
def test_overwriting_batch_preserves_other_batches(
    spark, tmp_path, golden_events, grain
):
    store = StageStore(spark, str(tmp_path), grain)
    batches_df = slices.slice_events(golden_events)
    store.write_batches(batches_df)
    store.write_batches(batches_df.filter("unique_visitor_id = 'F'"))
    assert rows(store.raw.read(), "unique_visitor_id") == [
        (visitor,) for visitor in "AAABCCCF"
    ]


def test_stage_store_rejects_mismatched_grain_and_unknown_stage(
    spark, tmp_path, golden_events
):
    batches_df = slices.slice_events(golden_events)
    store = StageStore(spark, str(tmp_path), "hour")
    store.write_batches(batches_df)
    with pytest.raises(ValueError, match="not partitioned by day"):
        StageStore(spark, str(tmp_path), "day").write_batches(batches_df)
    with pytest.raises(ValueError, match="unknown stage"):
        store.truncate("../raw")
    store.truncate("RAW")
    assert (store.raw.read().schema, store.raw.read().count()) == (RAW_STAGE, 0)


def test_reset_creates_or_replaces_declared_tables(spark, data_root, tmp_path):
    columns_by_table = {
        "fact_events": "event event_date_key unique_visitor_id ha_user_key location_key device_key",
        "device_details": "id browser os device_type",
        "locations": "id country continent official_country_name",
        "users": "id ha_user_id",
        "event_date": "id time date month is_holiday year quarter day",
    }
    types = dict(
        id="bigint", time="timestamp_ntz", date="date", is_holiday="boolean", year="int"
    )
    expected = []
    for table_name, columns in columns_by_table.items():
        for position, column in enumerate(columns.split(), start=1):
            data_type = (
                "bigint" if column.endswith("_key") else types.get(column, "string")
            )
            is_required = column not in ("ha_user_key", "device_key")
            expected.append((table_name, column, position, data_type, is_required, 0))

    (tmp_path / "other_table").write_text("kept")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.reset()
    assert rows(warehouse.describe()) == sorted(expected)
    assert rows(create_star_schema(spark, f"{data_root}/sf0.001")) == sorted(expected)
    assert (tmp_path / "other_table").read_text() == "kept"


def test_read_complete_rejects_missing_or_partially_loaded_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(IncompleteLoadError):
        warehouse.read_complete()
    warehouse.reset(loading=True)
    with pytest.raises(IncompleteLoadError):
        warehouse.read_complete()
