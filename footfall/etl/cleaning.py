"""Clean events from the raw stage into the preprocess stage.

The cleaning rules must be applied in this order:

1. Remove exact duplicate rows caused by overlapping fetches.
2. Normalize country codes and names to the country's short name, or ``Unknown``.
3. Fill a blank browser or operating system from the visitor's first complete device.
4. Normalize account ids to their first sequence of digits.
5. Assign the visitor's first user to all of the visitor's anonymous events, earlier or later.
6. Delete events of all but the visitor's latest user, leaving one user per visitor.

Rules 3 to 6 need only a small profile per visitor, which is aggregated first and joined back. All
six rules then share one shuffle of the events, salted to spread bot traffic across all tasks.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import DataError
from footfall.etl.countries import country_aliases, match_country
from footfall.etl.visitors import (
    PROFILE_COLUMNS,
    profiles_from_stats,
    aggregate_visitor_stats,
    visitor_profiles,
)
from footfall.functions.devices import has_device
from footfall.functions.text import blank_to_null, null_to_blank
from footfall.functions.users import user_id
from footfall.operators.concurrency import run_concurrently
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.skew import SALT_COLUMN, find_hot_keys, repartition_by_row_count
from footfall.schemas import CLEAN_EVENTS, EVENTS, UNKNOWN, VISITOR
from footfall.storage.stages import BATCH_DAY_EXPR, StageStore
from footfall.storage.table import Table

log = logging.getLogger(__name__)

# The profile columns that determine how a visitor's rows are cleaned.
CLEANING_PROFILE_COLUMNS = (
    "first_browser",
    "first_os",
    "first_user_id",
    "kept_user_id",
)


@dataclass(frozen=True)
class CleaningSummary:
    """The distinct row count for visitors with multiple users, and how many were deleted."""

    n_conflict: int
    n_deleted: int


def _materialize_profiles(profiles: DataFrame) -> DataFrame:
    return materialize(
        profiles.select(VISITOR, *CLEANING_PROFILE_COLUMNS, "has_conflict", "n_rows")
    )


def _build_profiles(raw: DataFrame) -> DataFrame:
    return _materialize_profiles(visitor_profiles(raw))


def _deduplicate_with_profiles(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate rows (rule 1), adding ``n_copies`` and the visitor's profile.

    The aggregation and the join share one shuffle by visitor. Hot keys are salted by row content,
    so duplicates stay in the same partition, and their profiles are replicated for each salt.
    """
    hot_keys = find_hot_keys(profiles, [VISITOR], weight="n_rows")
    salted = hot_keys.scattered(raw.select(EVENTS.names), by=F.struct(*EVENTS.names))
    return (
        repartition_by_row_count(salted, hot_keys.n_rows, VISITOR, SALT_COLUMN)
        .groupBy(*EVENTS.names, SALT_COLUMN)
        .agg(F.count("*").alias("n_copies"))
        .join(hot_keys.repeated(profiles), [VISITOR, SALT_COLUMN], "left")
        .drop(SALT_COLUMN)
    )


def _apply_rules_with_trace(profiled: DataFrame, countries: DataFrame) -> DataFrame:
    """Apply rules 2 to 5 to rows joined with visitor profiles, and flag rows for rule 6."""
    rows = match_country(profiled, country_aliases(countries)).withColumn(
        "own_id", user_id()
    )
    resolved_user_id = F.coalesce("own_id", "first_user_id")
    return rows.withColumns(
        {
            "is_unknown_country": F.isnull("country"),
            "country": F.coalesce("country", F.lit(UNKNOWN)),
            "device_filled": F.isnotnull("first_browser") & ~has_device(),
            "browser": null_to_blank(
                F.coalesce(blank_to_null("browser"), "first_browser")
            ),
            "os": null_to_blank(F.coalesce(blank_to_null("os"), "first_os")),
            "user_filled": F.isnotnull("first_user_id") & F.isnull("own_id"),
            "ha_user_id": null_to_blank(resolved_user_id),
            "is_stale": F.col("has_conflict")
            & (resolved_user_id != F.col("kept_user_id")),
        }
    ).drop("country_code", "matched_on", "own_id", "n_rows")


def audit_cleaning(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Return every distinct raw row after rules 1 to 5, with audit columns.

    The audit columns are ``n_copies``, ``is_unknown_country``, ``device_filled``,
    ``user_filled``, ``has_conflict``, ``kept_user_id`` and ``is_stale`` (rule 6 deletes the row).
    """
    return _apply_rules_with_trace(
        _deduplicate_with_profiles(raw, _build_profiles(raw)), countries
    )


def audit_conflicts(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Like :func:`audit_cleaning`, but only for visitors with multiple users (see rule 6)."""
    conflicting = _build_profiles(raw).filter("has_conflict")
    rows = lookup_join(
        raw.select(EVENTS.names), conflicting, [VISITOR], "inner", weight="n_rows"
    )
    return _apply_rules_with_trace(
        rows.groupBy(rows.columns).agg(F.count("*").alias("n_copies")), countries
    )


def clean(raw: DataFrame, countries: DataFrame, *, dedup: bool = True) -> DataFrame:
    """Return the cleaned events. Duplicates introduced by rules 2 to 5 are not removed.

    Callers unaffected by duplicate rows can disable ``dedup`` to skip rule 1.
    """
    if dedup:
        return clean_profiled(
            _deduplicate_with_profiles(raw, _build_profiles(raw)), countries
        )
    profiled = lookup_join(
        raw.select(EVENTS.names), _build_profiles(raw), [VISITOR], weight="n_rows"
    )
    return clean_profiled(profiled, countries)


def stale_rows(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the rows that rule 6 deletes, with the id of the user retained instead."""
    return (
        audit_conflicts(raw, countries)
        .filter("is_stale")
        .select(
            *CLEAN_EVENTS.names,
            "kept_user_id",
            F.col("user_filled").alias("was_filled"),
        )
    )


def require_known_countries(raw: DataFrame, countries: DataFrame) -> None:
    """Raise :class:`DataError`, with examples, if any ``country_code`` is null or unrecognized."""
    codes = match_country(
        raw.select("country_code").distinct(), country_aliases(countries)
    )
    examples = [row.country_code for row in codes.filter("country IS NULL").take(5)]
    if examples:
        raise DataError(f"the raw stage holds unknown countries, such as {examples}")


def clean_profiled(
    profiled: DataFrame, countries: DataFrame, *extra_columns: str
) -> DataFrame:
    """Apply rules 2 to 6 to distinct rows with visitor profiles, retaining ``extra_columns``."""
    return (
        _apply_rules_with_trace(profiled, countries)
        .filter("NOT is_stale")
        .select(*CLEAN_EVENTS.names, *extra_columns)
    )


def _summarize(raw: DataFrame, profiles: DataFrame) -> CleaningSummary:
    conflicting = profiles.filter("has_conflict").drop("first_browser", "first_os")
    rows = lookup_join(
        raw.select(EVENTS.names), conflicting, [VISITOR], "inner", weight="n_rows"
    )
    is_stale = F.coalesce(user_id(), "first_user_id") != F.col("kept_user_id")
    return CleaningSummary(
        *rows.distinct().agg(F.count("*"), F.count_if(is_stale)).first()
    )


def _replace(
    raw: DataFrame, profiles: DataFrame, countries: DataFrame, target: Table
) -> CleaningSummary:
    cleaned = clean_profiled(_deduplicate_with_profiles(raw, profiles), countries)
    _, summary = run_concurrently(
        raw.sparkSession,
        lambda: target.overwrite(cleaned),
        lambda: _summarize(raw, profiles),
    )
    log.info("cleaned into %s: %s", target.path, summary)
    return summary


def clean_stage(
    raw: DataFrame, countries: DataFrame, target: Table, *, strict: bool = False
) -> CleaningSummary:
    """Overwrite ``target`` with cleaned rows. With ``strict``, an unknown country fails the run."""
    if strict:
        require_known_countries(raw, countries)
    return _replace(raw, _build_profiles(raw), countries, target)


def aggregate_batch_stats(batches: DataFrame) -> DataFrame:
    """Aggregate raw stage rows into the visitor statistics needed for incremental updates."""
    date_columns = F.expr(BATCH_DAY_EXPR).alias("batch_day"), F.col("time").cast(
        "date"
    ).alias("date")
    return aggregate_visitor_stats(batches, *date_columns, *PROFILE_COLUMNS)


def clean_store(
    store: StageStore, countries: DataFrame, *, strict: bool = False
) -> CleaningSummary:
    """Clean a store as :func:`clean_stage` does, saving visitor statistics for :mod:`.updates`."""
    raw = store.raw.read()
    if strict:
        require_known_countries(raw, countries)
    stats = materialize(
        store.tallies.gathered(aggregate_batch_stats(raw), scatter=False)
    )
    summary, _ = run_concurrently(
        store.spark,
        lambda: _replace(
            raw,
            _materialize_profiles(profiles_from_stats(stats)),
            countries,
            store.preprocess,
        ),
        lambda: store.tallies.overwrite(stats, gather=False),
    )
    return summary
