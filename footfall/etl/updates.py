"""Incrementally update the preprocess stage after batches are added or refetched for some days.

A login applies retroactively: it can backfill, delete or restore any earlier event of its visitor,
and a refetch can remove that login. Only the changed batches are aggregated; the stored visitor
stats provide the previous profiles and the dates on which each visitor has rows. Reprocessing is
therefore limited to the changed days and the history of visitors whose cleaning profile changed.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import IncompleteLoadError
from footfall.etl.cleaning import (
    CLEANING_PROFILE_COLUMNS,
    aggregate_batch_stats,
    clean_profiled,
)
from footfall.etl.star import revise_facts
from footfall.etl.visitors import profiles_from_stats
from footfall.operators.lineage import materialize
from footfall.operators.locality import bloom_filter_join
from footfall.schemas import CLEAN_EVENTS, EVENTS, VISITOR
from footfall.storage.stages import StageStore
from footfall.storage.warehouse import Warehouse

_VISITOR_DAY = [VISITOR, "date"]


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.col("time").cast("date"))


def _days_to_clean(
    new_stats: DataFrame, stored_stats: DataFrame, batch_days: Collection[str]
) -> DataFrame:
    """Return the visitor-days to reprocess, with the profile ``before`` and ``after`` the change.

    ``is_touched`` is true if the changed batches contain, or used to contain, rows for that
    visitor-day. The ``batch_days`` column lists the raw-stage partitions that contain its rows.
    """
    is_changed = F.col("batch_day").isin(sorted(batch_days))
    affected_visitors = materialize(
        new_stats.unionByName(stored_stats.filter(is_changed))
        .select(VISITOR)
        .distinct()
    )
    old_stats = materialize(
        bloom_filter_join(stored_stats, affected_visitors, [VISITOR], "left_semi")
    )
    old_profiles, new_profiles = (
        profiles_from_stats(stats).select(
            VISITOR, F.struct(*CLEANING_PROFILE_COLUMNS, "has_conflict").alias(name)
        )
        for name, stats in (
            ("before", old_stats),
            ("after", old_stats.filter(~is_changed).union(new_stats)),
        )
    )
    return (
        old_stats.union(new_stats)
        .groupBy(_VISITOR_DAY)
        .agg(F.bool_or(is_changed), F.collect_set("batch_day"))
        .toDF(*_VISITOR_DAY, "is_touched", "batch_days")
        .join(old_profiles.join(new_profiles, VISITOR, "full"), VISITOR)
        .filter("is_touched OR before IS DISTINCT FROM after")
    )


@dataclass(frozen=True)
class StageUpdate:
    """A planned update to the preprocess stage that has not been committed yet.

    ``changes`` contains the cleaned rows whose occurrence count changes, with the difference in
    ``delta``. ``cleaned`` contains all rows, changed or not, of the reprocessed ``visitor_days``.
    """

    store: StageStore
    batch_days: Collection[str]
    tallies: DataFrame
    visitor_days: DataFrame
    cleaned: DataFrame
    changes: DataFrame

    @classmethod
    def plan(
        cls, store: StageStore, batch_days: Collection[str], countries: DataFrame
    ) -> Self:
        """Compute the changes caused by the batches that start on ``batch_days``."""
        target = store.preprocess
        if target.parts() and not store.tallies.parts():
            raise IncompleteLoadError(
                f"the stages at {store.root} must first be cleaned in full"
            )
        new_stats = materialize(aggregate_batch_stats(store.raw_of_days(batch_days)))
        visitor_days = materialize(
            _days_to_clean(new_stats, store.tallies.read(), batch_days)
        )
        touched_date = F.when(F.col("is_touched"), F.col("date").cast("string"))
        source_days, touched_dates = (
            visitor_days.withColumn("source", F.explode("batch_days"))
            .agg(F.collect_set("source"), F.collect_set(touched_date))
            .first()
        )

        # Raw rows of untouched days are unchanged, so cleaning them with the previous profile
        # reproduces the stored rows. Only touched days need to be read from the preprocess stage.
        stacked_profiles = F.expr(
            "stack(2, 1, after, -1, if(is_touched, NULL, before)) AS (delta, profile)"
        )
        profiles = visitor_days.select(*_VISITOR_DAY, stacked_profiles)
        profiles = profiles.dropna(subset="profile").select(
            *_VISITOR_DAY, "delta", "profile.*"
        )
        raw_df = _with_date(store.raw_of_days(source_days).select(EVENTS.names))
        profiled_df = bloom_filter_join(
            raw_df, profiles, _VISITOR_DAY, "inner"
        ).distinct()
        row_versions = materialize(clean_profiled(profiled_df, countries, "delta"))

        touched_keys = visitor_days.filter("is_touched").select(_VISITOR_DAY)
        existing_df = bloom_filter_join(
            _with_date(target.read(touched_dates)),
            touched_keys,
            _VISITOR_DAY,
            "left_semi",
        )
        changes = materialize(
            row_versions.union(existing_df.select(*CLEAN_EVENTS.names, F.lit(-1)))
            .groupBy(CLEAN_EVENTS.names)
            .agg(F.sum("delta").alias("delta"))
            .filter("delta != 0")
        )
        cleaned = row_versions.filter("delta = 1").drop("delta")
        return cls(
            store,
            batch_days,
            new_stats,
            visitor_days.select(_VISITOR_DAY),
            cleaned,
            changes,
        )

    def commit(self) -> None:
        """Rewrite the changed partitions. Stats are written last, so a failed update can be rerun."""
        target = self.store.preprocess
        stats_table = self.store.tallies
        if changed_partitions := target.parts_of(self.changes):
            existing_df = _with_date(target.read(changed_partitions))
            unaffected_df = bloom_filter_join(
                existing_df, self.visitor_days, _VISITOR_DAY, "left_anti"
            )
            reprocessed_df = target.gathered(
                self.cleaned.filter(target.belongs_in(changed_partitions))
            )
            target.rewrite(
                unaffected_df.drop("date").unionByName(reprocessed_df),
                changed_partitions,
            )
        stats_table.rewrite(stats_table.gathered(self.tallies), self.batch_days)


def update_stage(
    store: StageStore, batch_days: Collection[str], countries: DataFrame
) -> DataFrame:
    """Update the preprocess stage and return the changed rows with their row count ``delta``."""
    update = StageUpdate.plan(store, batch_days, countries)
    update.commit()
    return update.changes


def update_warehouse(
    store: StageStore,
    batch_days: Collection[str],
    countries: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Update the preprocess stage and the downstream star schema, and return the revised facts.

    The star schema is updated first, so a rerun after a failure detects the same changes and skips
    those already applied.
    """
    update = StageUpdate.plan(store, batch_days, countries)
    revised_facts = revise_facts(update.changes, update.cleaned, countries, warehouse)
    update.commit()
    return revised_facts
