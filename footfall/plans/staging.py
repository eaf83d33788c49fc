"""Queries that clean the raw stage, and reports that depend only on the cleaned events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.etl import cleaning, report, updates
from footfall.operators.lineage import materialize, new_scratch_folder
from footfall.plans.inputs import (
    build_cleaned_events,
    read_cleaning_inputs,
    build_previous_day_stages,
)
from footfall.schemas import CLEAN_EVENTS
from footfall.sources.dataset import read_table
from footfall.storage.stages import STAGES, StageStore


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the preprocess stage by applying the six cleaning rules to the entire raw stage."""
    preprocess_table = StageStore(spark, new_scratch_folder(spark, "stages")).preprocess
    cleaning.clean_stage(*read_cleaning_inputs(spark, data_dir), preprocess_table)
    return preprocess_table.read()


def stale_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that cleaning deletes because their user is not the visitor's latest."""
    return cleaning.stale_rows(*read_cleaning_inputs(spark, data_dir))


def conflicting_visitor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events of visitors with multiple users, flagging those that cleaning deletes."""
    conflicts_df = cleaning.audit_conflicts(*read_cleaning_inputs(spark, data_dir))
    return conflicts_df.select(*CLEAN_EVENTS.names, "is_stale")


def incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest day to a stage cleaned through the previous day and return the changes."""
    countries_df = read_table(spark, data_dir, "countries")
    return updates.update_stage(
        *build_previous_day_stages(spark, data_dir), countries_df
    )


def truncate_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in both stages initially and after each truncation: raw twice, then preprocess."""
    raw_df, countries_df = read_cleaning_inputs(spark, data_dir)
    store = StageStore(spark, new_scratch_folder(spark, "stages"))
    store.replace_raw(raw_df)
    cleaning.clean_stage(store.raw.read(), countries_df, store.preprocess)

    def count_rows(step: int) -> DataFrame:
        count_dfs = (
            store.stage(stage_name)
            .read()
            .agg(F.lit(step), F.lit(stage_name), F.count("*"))
            for stage_name in STAGES
        )
        return materialize(
            reduce(DataFrame.union, count_dfs).toDF("step", "stage", "n_rows")
        )

    step_counts_df = count_rows(0)
    for step, stage_name in enumerate(("raw", "raw", "PREPROCESS"), start=1):
        store.truncate(stage_name)
        step_counts_df = step_counts_df.unionByName(count_rows(step))
    return step_counts_df


def events_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events per country, directly from the raw stage."""
    return report.count_by_country(build_cleaned_events(spark, data_dir))


def events_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events by user authentication status, directly from the raw stage."""
    return report.count_by_user_type(build_cleaned_events(spark, data_dir))
