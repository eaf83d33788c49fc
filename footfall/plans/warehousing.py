"""Queries that build, extend, repair and report from the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.etl import dimensions, repairs, report, slices, star, updates
from footfall.etl.refresh import ApiRefresh, Refresh
from footfall.etl.visitors import visitor_profiles
from footfall.functions.periods import Period
from footfall.operators.concurrency import map_concurrently
from footfall.operators.lineage import new_scratch_folder
from footfall.operators.spines import get_column_bounds
from footfall.plans.inputs import build_cleaned_events, build_previous_day_stages
from footfall.plans.staging import clean_events
from footfall.schemas import (
    CLEAN_EVENTS,
    DEVICE_DIM,
    DIMENSIONS,
    FACT_KEY,
    LOCATION_DIM,
    SURROGATE_KEYS,
    TIME_DIM,
    USER_DIM,
    Dimension,
)
from footfall.sources.dataset import (
    EXPORTED_NAMES,
    read_dimensions,
    read_star,
    read_table,
)
from footfall.storage import catalog
from footfall.storage.warehouse import StarSchema, Warehouse

PUBLISHED_NAME = "footfall_dataset"


def _build_dataset_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    cleaned = build_cleaned_events(spark, data_dir, dedup=False)
    return dimensions.build_dimension(
        cleaned, dimension, read_table(spark, data_dir, "countries")
    )


def _create_working_copy(
    spark: SparkSession, data_dir: str, *wanted: Dimension
) -> Warehouse:
    """Copy the dataset's facts and the given dimensions into a writable scratch warehouse."""
    countries = (
        read_table(spark, data_dir, "countries") if LOCATION_DIM in wanted else None
    )
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    star.import_star(read_star(spark, data_dir, *wanted), warehouse, countries)
    return warehouse


def _create_refresh(spark: SparkSession, data_dir: str) -> Refresh:
    source, countries = (
        read_table(spark, data_dir, name) for name in ("raw_events", "countries")
    )
    return Refresh(spark, new_scratch_folder(spark, "refresh"), source, countries)


def dim_device_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension: each complete browser and OS pair, with its device type."""
    return _build_dataset_dimension(spark, data_dir, DEVICE_DIM)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension: each user id still assigned to a visitor after cleaning."""
    profiles = visitor_profiles(read_table(spark, data_dir, "raw_stage"))
    return dimensions.build_dimension(
        profiles.select("kept_user_id").toDF("ha_user_id"), USER_DIM
    )


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: each country with events, its official name and continent."""
    return _build_dataset_dimension(spark, data_dir, LOCATION_DIM)


def dim_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: each event time, with its calendar attributes and holiday flag."""
    return _build_dataset_dimension(spark, data_dir, TIME_DIM)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse from the dataset, reset it, and return its columns and row counts."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))

    def copy_table(name: str) -> None:
        exported = read_table(spark, data_dir, EXPORTED_NAMES[name])
        exported.write.parquet(warehouse.tables()[name].path)

    map_concurrently(spark, list(EXPORTED_NAMES), copy_table)
    warehouse.reset()
    return warehouse.describe()


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema from the cleaned stage and return its facts with their natural keys."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    countries = read_table(spark, data_dir, "countries")
    star.load_star(clean_events(spark, data_dir), countries, warehouse)
    return (
        warehouse.read_complete()
        .resolved()
        .select(*CLEAN_EVENTS.names, *SURROGATE_KEYS)
    )


def append_star_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned stage to the warehouse and return the new facts with keys resolved."""
    warehouse = _create_working_copy(spark, data_dir, *DIMENSIONS)
    countries = read_table(spark, data_dir, "countries")
    new_facts = star.append_events(
        build_cleaned_events(spark, data_dir, dedup=False), countries, warehouse
    )
    return (
        StarSchema(new_facts, warehouse.read().dimensions)
        .resolved()
        .select(CLEAN_EVENTS.names)
    )


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest day incrementally and return the inserted, updated and deleted facts."""
    countries = read_table(spark, data_dir, "countries")
    store, batch_days = build_previous_day_stages(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    star.load_star(store.preprocess.read(), countries, warehouse)
    return updates.update_warehouse(store, batch_days, countries, warehouse)


def extend_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing users plus new ones from the cleaned stage, with ids in first-seen order."""
    warehouse = _create_working_copy(spark, data_dir, USER_DIM)
    cleaned = build_cleaned_events(spark, data_dir, dedup=False)
    user_keys = dimensions.extend_dimension(cleaned, USER_DIM, warehouse)
    new_user_flags = user_keys.select(F.col(USER_DIM.fact_key).alias("id"), "is_new")
    return (
        warehouse.dimension(USER_DIM)
        .read()
        .join(new_user_flags, "id", "left")
        .fillna(False)
    )


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each cleaned event's surrogate keys and count its missing dimension members."""
    stored_dimensions = read_dimensions(spark, data_dir, *DIMENSIONS)
    return dimensions.look_up_keys(
        build_cleaned_events(spark, data_dir), stored_dimensions
    )


def backfill_fact_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill anonymous facts with their visitor's first user and return the updated rows."""
    warehouse = _create_working_copy(spark, data_dir, USER_DIM, TIME_DIM)
    updated = repairs.fill_anonymous_facts(warehouse)
    return (
        warehouse.facts.read()
        .select(*FACT_KEY, USER_DIM.fact_key)
        .join(updated, list(FACT_KEY))
    )


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate device and time members and return the deduplicated fact table."""
    warehouse = _create_working_copy(spark, data_dir, DEVICE_DIM, TIME_DIM)
    repairs.merge_members(warehouse)
    return warehouse.facts.read()


def denormalize_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all facts and their dimension attributes to one wide table and read it back."""
    table = Warehouse(spark, new_scratch_folder(spark, "warehouse")).wide
    countries = read_table(spark, data_dir, "countries")
    table.overwrite(star.wide_facts(read_star(spark, data_dir, *DIMENSIONS), countries))
    return table.read()


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse in the catalog and profile its columns from a second session."""
    catalog.register_tables(
        _create_working_copy(spark, data_dir, *DIMENSIONS), PUBLISHED_NAME
    )
    profile = catalog.profile_tables(spark.newSession(), PUBLISHED_NAME)
    return spark.createDataFrame(profile.toArrow())


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the warehouse report: event counts by country and by user type."""
    star_schema = read_star(spark, data_dir, LOCATION_DIM, USER_DIM)
    return report.read_report(
        spark, report.write_report(star_schema, new_scratch_folder(spark, "report"))
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, clean and load the landing table from scratch, and return the report."""
    refresh = _create_refresh(spark, data_dir)
    refresh.run()
    return report.read_report(spark, refresh.report_location)


def refresh_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean and load the API responses from scratch, and return the report."""
    inputs = (
        read_table(spark, data_dir, name) for name in ("api_responses", "countries")
    )
    refresh = ApiRefresh(spark, new_scratch_folder(spark, "refresh"), *inputs)
    refresh.run()
    return report.read_report(spark, refresh.report_location)


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by interrupting and resuming a refresh twice, and return the row counts.

    It first stops with half the source staged, and then with the dimensions loaded but no facts.
    """
    refresh = _create_refresh(spark, data_dir)
    refresh.run(until="empty_raw")
    min_time, max_time = get_column_bounds(refresh.source, "time")
    if min_time is not None:
        first_half = Period(min_time, min_time + (max_time - min_time) / 2)
        refresh.stages.replace_raw(slices.slice_events(refresh.source, first_half))

    refresh.run(resume=True, until="load_dimensions")
    refresh.run(resume=True)
    return refresh.row_counts()
