"""Readers for a dataset: a directory with one ``<name>.parquet`` file or subdirectory per input."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.schemas import DEVICE_DIM, LOCATION_DIM, TIME_DIM, USER_DIM, Dimension
from footfall.storage.warehouse import StarSchema

# Maps each warehouse table to the name of its export in a dataset.
EXPORTED_NAMES = {
    schemas.FACT_TABLE: "wh_facts",
    DEVICE_DIM.table: "wh_devices",
    LOCATION_DIM.table: "wh_locations",
    USER_DIM.table: "wh_users",
    TIME_DIM.table: "wh_times",
}

TABLE_SCHEMAS = {
    "raw_stage": schemas.BATCHED_EVENTS,
    "raw_events": schemas.EVENTS,
    "tracked_events": schemas.TRACKED_EVENTS,
    "visitor_reviews": schemas.REVIEWS,
    "event_feed": schemas.FEED,
    "api_responses": schemas.RESPONSES,
    "api_requests": schemas.REQUESTS,
    "countries": schemas.COUNTRIES_SCHEMA,
    "wh_facts": schemas.FACTS_SCHEMA,
    **{
        EXPORTED_NAMES[dimension.table]: dimension.key_schema
        for dimension in schemas.DIMENSIONS
    },
}
_JSON_TABLES = ("event_feed", "api_responses")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the dataset with its declared schema.

    JSON text compresses so well that a table can have fewer input splits than there are cores,
    even though parsing is the most expensive step. Only then is it repartitioned by its id column.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    if name in _JSON_TABLES and df.rdd.getNumPartitions() < n_cores:
        return df.repartition(n_cores, df.columns[0])
    return df


def read_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> dict[Dimension, DataFrame]:
    """Read the ids and natural keys of the given dimensions from the dataset's warehouse."""
    return {
        dim: read_table(spark, data_dir, EXPORTED_NAMES[dim.table])
        for dim in dimensions
    }


def read_star(spark: SparkSession, data_dir: str, *dimensions: Dimension) -> StarSchema:
    """Read the fact table and the given dimensions from the dataset's warehouse."""
    facts = read_table(spark, data_dir, "wh_facts")
    return StarSchema(facts, read_dimensions(spark, data_dir, *dimensions))
