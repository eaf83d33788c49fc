"""Input helpers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.etl.cleaning import clean, clean_store
from footfall.operators.lineage import new_scratch_folder
from footfall.operators.spines import get_column_bounds
from footfall.sources.dataset import read_table
from footfall.storage.stages import StageStore


def read_cleaning_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the dataset's raw stage and country lookup table."""
    return read_table(spark, data_dir, "raw_stage"), read_table(
        spark, data_dir, "countries"
    )


def build_cleaned_events(
    spark: SparkSession, data_dir: str, *, dedup: bool = True
) -> DataFrame:
    """Clean the dataset's raw stage without writing the result."""
    return clean(*read_cleaning_inputs(spark, data_dir), dedup=dedup)


def build_previous_day_stages(
    spark: SparkSession, data_dir: str
) -> tuple[StageStore, set[str]]:
    """Build stages cleaned through the previous day, then append the latest day's raw rows.

    Return the store and the batch days of the appended rows.
    """
    raw_df, countries_df = read_cleaning_inputs(spark, data_dir)
    event_date = F.col("time").cast("date")
    is_latest_day = event_date == F.lit(get_column_bounds(raw_df, event_date)[1]).cast(
        "date"
    )

    store = StageStore(spark, new_scratch_folder(spark, "stages"))
    store.replace_raw(raw_df.filter(~is_latest_day))
    clean_store(store, countries_df)
    latest_day_df = raw_df.filter(is_latest_day).withColumn("endpoint_id", F.lit(None))
    store.raw.append(latest_day_df)
    return store, store.raw.parts_of(latest_day_df)
