"""Full and incremental loads of cleaned events into the star schema.

Parquet has no multi-table transactions. Each table is validated before it is exposed to readers and
facts are written last, so an interrupted load leaves no orphan facts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import ConstraintError
from footfall.etl.dimensions import (
    DimensionExtension,
    build_dimension,
    with_dimension_attributes,
    references_member,
    plan_extension,
    with_surrogate_keys,
    prune_date_dimension,
)
from footfall.functions.users import user_type
from footfall.operators.concurrency import map_concurrently, run_concurrently
from footfall.operators.constraints import (
    Rules,
    enforce_constraints,
    find_null_rows,
    find_orphan_keys,
    find_duplicate_ids,
    find_duplicate_keys,
)
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize, snapshot
from footfall.operators.locality import bloom_filter_join
from footfall.operators.ranking import rank_in_time
from footfall.operators.spines import get_column_bounds
from footfall.quality.integrity import dimension_rules, fact_rules
from footfall.schemas import (
    CLEAN_EVENTS,
    DEVICE_DIM,
    DIMENSIONS,
    EVENT_KEY,
    FACT_KEY,
    FACT_TABLE,
    FACTS_SCHEMA,
    LOCATION_DIM,
    TIME_DIM,
    USER_DIM,
    VISITOR,
    WIDE_FACTS_SCHEMA,
    Dimension,
)
from footfall.storage.warehouse import StarSchema, Warehouse

# When cleaned rows share a fact key, keep the row that sorts highest by these columns.
_DEDUP_ORDER_COLUMNS = ("browser", "os", "country", "ha_user_id")

_LOOKUP_DIMENSIONS = (DEVICE_DIM, LOCATION_DIM, USER_DIM)


def _fact_constraints(star: StarSchema) -> Rules:
    """Return the fact table constraints, using foreign key checks that minimize shuffling."""
    return dict(fact_rules(StarSchema(star.facts, {}))) | {
        (FACT_TABLE, f"fk_{dim.fact_key}"): find_orphan_keys(
            star.facts, dim.fact_key, members
        )
        for dim, members in star.dimensions.items()
    }


def _ranked(cleaned: DataFrame) -> DataFrame:
    return rank_in_time(
        cleaned, [VISITOR, "event"], [F.desc(name) for name in _DEDUP_ORDER_COLUMNS]
    )


@dataclass(frozen=True)
class StarLoad:
    """A full load of the preprocess stage into an empty warehouse, in two separately runnable steps.

    Events are shuffled once, by time. That pass deduplicates them, assigns time keys and computes
    the inputs to the uniqueness checks, so facts are never joined to the time dimension.
    """

    cleaned: DataFrame
    countries: DataFrame
    warehouse: Warehouse

    @cached_property
    def _ranked(self) -> DataFrame:
        return _ranked(self.cleaned)

    def _times(self) -> DataFrame:
        return self._ranked.filter("opens_time").selectExpr("time_number AS id", "time")

    def _marked(self, flag_column: str) -> DataFrame:
        return self._ranked.filter(flag_column).selectExpr("1 AS violations")

    def _checked_members(self, dimension: Dimension) -> tuple[DataFrame, Rules]:
        if dimension != TIME_DIM:
            members = build_dimension(self.cleaned, dimension, self.countries)
            return members, dimension_rules(members, dimension)
        members = with_dimension_attributes(self._times(), TIME_DIM)
        return members, {
            (TIME_DIM.table, "not_null"): find_null_rows(members, members.columns),
            (TIME_DIM.table, "primary_key"): find_duplicate_ids(members),
            (TIME_DIM.table, "natural_key"): self._marked("repeats_time"),
        }

    def load_dimensions(self) -> None:
        """Validate and overwrite the four dimension tables."""

        def load_dimension(dimension: Dimension) -> None:
            members, rules = self._checked_members(dimension)
            enforce_constraints(rules)
            self.warehouse.dimension(dimension).overwrite(members, gather=False)

        map_concurrently(self.warehouse.spark, DIMENSIONS, load_dimension)

    def facts(self) -> DataFrame:
        """Return one fact per event, with surrogate keys from the stored dimensions."""
        star = self.warehouse.read()
        deduped = self._ranked.filter("is_first").withColumnRenamed(
            "time_number", TIME_DIM.fact_key
        )
        return with_surrogate_keys(
            deduped, {dim: star.members(dim) for dim in _LOOKUP_DIMENSIONS}
        )[FACTS_SCHEMA.names]

    def load_facts(self) -> None:
        """Overwrite the fact table and quarantine rows with duplicate keys.

        Facts are validated after the write. On a constraint violation, the fact table is truncated
        and the warehouse stays marked as incomplete.
        """
        warehouse = self.warehouse
        duplicates = self._ranked.filter("NOT is_first")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine.overwrite(duplicates),
            lambda: warehouse.facts.overwrite(self.facts(), gather=False),
        )
        star = warehouse.read()
        combined_time_keys = self._times().union(
            star.dimensions[TIME_DIM].select("id", "time")
        )
        rules = _fact_constraints(star) | {
            (FACT_TABLE, "primary_key"): self._marked("repeats_key"),
            (TIME_DIM.table, "same_numbering"): combined_time_keys.selectExpr(
                "int(bit_xor(xxhash64(id, time)) != 0) AS violations"
            ),
        }
        try:
            enforce_constraints(rules)
        except ConstraintError:
            warehouse.facts.truncate()
            raise
        warehouse.finish_load()


def load_star(cleaned: DataFrame, countries: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the warehouse from the preprocess stage. Surrogate keys may change between builds."""
    warehouse.reset(loading=True)
    load = StarLoad(cleaned, countries, warehouse)
    load.load_dimensions()
    load.load_facts()


def _deduplicate_events(cleaned: DataFrame) -> DataFrame:
    by_key = cleaned.groupBy(*EVENT_KEY)
    return by_key.agg(F.max(F.struct(*_DEDUP_ORDER_COLUMNS)).alias("row")).select(
        *EVENT_KEY, "row.*"
    )


def _look_up_time_keys(events: DataFrame, star: StarSchema) -> DataFrame:
    """Return every stored time key that matches an event timestamp, with its ``time``."""
    time_keys = prune_date_dimension(events, star.dimensions[TIME_DIM])
    time_keys = time_keys.select(F.col("id").alias(TIME_DIM.fact_key), "time")
    return materialize(
        bloom_filter_join(time_keys, events.select("time"), ["time"], "left_semi")
    )


def _facts_for_time_keys(time_keys: DataFrame, star: StarSchema) -> DataFrame:
    """Return the stored facts that match ``time_keys``, with their ``time``."""
    facts_in_range = star.facts.filter(
        F.col(TIME_DIM.fact_key).between(
            *get_column_bounds(time_keys, TIME_DIM.fact_key)
        )
    )
    return materialize(
        bloom_filter_join(facts_in_range, time_keys, [TIME_DIM.fact_key], "inner")
    )


def _validate_and_store_members(
    extensions: Mapping[Dimension, DimensionExtension],
    facts: DataFrame,
    extra_rules: Rules,
    warehouse: Warehouse,
) -> None:
    """Validate the facts and their new dimension members together, then write the new members."""
    member_ids = {
        dim: plan.index.select(dim.fact_key).toDF("id")
        for dim, plan in extensions.items()
    }
    base_rules = dict(_fact_constraints(StarSchema(facts, member_ids)))
    for extension in extensions.values():
        base_rules |= extension.rules()
    enforce_constraints(base_rules | dict(extra_rules))
    map_concurrently(
        warehouse.spark, DIMENSIONS, lambda dim: extensions[dim].store(warehouse)
    )


def _prepare_new_facts(
    events: DataFrame, countries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Build and validate facts from materialized events, and write any new dimension members."""
    extensions = map_concurrently(
        warehouse.spark,
        DIMENSIONS,
        lambda dim: plan_extension(events, dim, warehouse, countries),
    )
    key_lookups = {
        dim: extension.index.drop("is_new") for dim, extension in extensions.items()
    }
    facts = materialize(
        with_surrogate_keys(events, key_lookups).select(FACTS_SCHEMA.names)
    )
    _validate_and_store_members(extensions, facts, {}, warehouse)
    return facts


def _events_without_facts(
    existing_times: DataFrame, cleaned: DataFrame, star: StarSchema
) -> DataFrame:
    """Return events at ``existing_times`` that have no fact, each with its lowest matching time key."""
    events = materialize(
        _deduplicate_events(
            bloom_filter_join(cleaned, existing_times, ["time"], "left_semi")
        )
    )
    time_keys = _look_up_time_keys(events, star)
    missing_events = events.join(
        _facts_for_time_keys(time_keys, star), list(EVENT_KEY), "left_anti"
    )
    min_time_keys = time_keys.groupBy("time").agg(
        F.min(TIME_DIM.fact_key).alias(TIME_DIM.fact_key)
    )
    return materialize(
        lookup_join(missing_events, min_time_keys, ["time"], like=events)
    )


def append_events(
    cleaned: DataFrame, countries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append cleaned events to the warehouse, preserving existing keys, and return the new facts.

    The load is idempotent: existing members and facts are skipped, so it is safe to rerun after a
    failure. The warehouse may be new, but must not have an incomplete full load.

    Only events whose timestamp is already stored can have an existing fact. For the rest, a single
    shuffle deduplicates them, assigns time keys and checks uniqueness, as in a full load.
    """
    star = warehouse.read_complete(may_be_new=True)
    cleaned = snapshot(cleaned[CLEAN_EVENTS.names])
    existing_times = prune_date_dimension(cleaned, star.dimensions[TIME_DIM]).select(
        "time"
    )
    ranked = _ranked(bloom_filter_join(cleaned, existing_times, ["time"], "left_anti"))
    new_time_key = F.when(
        F.isnotnull("time"), F.col("time_number") + warehouse.last_key_used(TIME_DIM)
    )
    ranked = ranked.withColumn(TIME_DIM.fact_key, new_time_key)
    time_columns = ["time", TIME_DIM.fact_key]

    events = ranked.filter("is_first").select(*CLEAN_EVENTS.names, TIME_DIM.fact_key)
    time_keys = new_time_keys = (
        ranked.filter("opens_time").select(time_columns).dropna()
    )
    pk_violations = ranked.filter("repeats_key").selectExpr("1 AS violations")
    if not existing_times.isEmpty():
        missing_events = _events_without_facts(existing_times, cleaned, star)
        events, time_keys = events.unionByName(missing_events), time_keys.union(
            missing_events[time_columns].distinct()
        )
        pk_violations = pk_violations.union(
            find_duplicate_keys(missing_events, FACT_KEY)
        )

    extensions = map_concurrently(
        warehouse.spark,
        _LOOKUP_DIMENSIONS,
        lambda dim: plan_extension(events, dim, warehouse, countries),
    )
    key_lookups = {
        dim: extension.index.drop("is_new") for dim, extension in extensions.items()
    }
    facts = snapshot(
        with_surrogate_keys(events, key_lookups).select(FACTS_SCHEMA.names)
    )
    new_time_members = with_dimension_attributes(
        new_time_keys.toDF("time", "id"), TIME_DIM
    )
    extensions[TIME_DIM] = DimensionExtension(TIME_DIM, time_keys, new_time_members)
    rules = {
        (FACT_TABLE, "primary_key"): pk_violations,
        (TIME_DIM.table, "natural_key"): ranked.filter("repeats_time").selectExpr(
            "1 AS violations"
        ),
    }
    _validate_and_store_members(extensions, facts, rules, warehouse)
    warehouse.facts.append(facts, gather=False)
    return facts


def revise_facts(
    changed_events: DataFrame,
    cleaned: DataFrame,
    countries: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Merge changed events into the fact table (insert, update, delete), preserving member ids.

    ``changed_events`` identifies the events by key, and ``cleaned`` must include all their current
    cleaned rows. Returns the facts that differed from those rows, each with its ``outcome`` and its
    new values, or its previous values if it was deleted. A rerun therefore returns no rows.
    """
    star = warehouse.read_complete()
    key_columns = list(EVENT_KEY)
    event_keys = materialize(changed_events.select(key_columns).distinct())
    source_df = _deduplicate_events(
        lookup_join(cleaned, event_keys, key_columns, "left_semi")
    )
    value_columns = [name for name in CLEAN_EVENTS.names if name not in key_columns]
    normalized_columns = {
        name: F.when(references_member(dim), F.col(name))
        for dim in _LOOKUP_DIMENSIONS
        for name in dim.natural_key
    }
    source_df = source_df.withColumns(normalized_columns).select(
        *key_columns, F.struct(*value_columns).alias("new")
    )

    candidate_facts = _facts_for_time_keys(_look_up_time_keys(event_keys, star), star)
    target_df = lookup_join(candidate_facts, event_keys, key_columns, "left_semi")
    for dimension in _LOOKUP_DIMENSIONS:
        target_df = lookup_join(
            target_df,
            star.members(dimension),
            [dimension.fact_key],
            like=candidate_facts,
        )
    target_df = target_df.select(
        *key_columns, TIME_DIM.fact_key, F.struct(*value_columns).alias("old")
    )

    outcome = F.expr(
        "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated'))"
    )
    revisions = materialize(
        source_df.join(target_df, key_columns, "full")
        .filter("new IS DISTINCT FROM old")
        .withColumns({"outcome": outcome, "shown": F.coalesce("new", "old")})
        .select(*key_columns, "shown.*", "outcome", TIME_DIM.fact_key)
    )
    # An event duplicated by a repeated import has two revisions but must produce a single fact.
    upserts = _deduplicate_events(revisions.filter("outcome != 'deleted'").fillna(""))
    facts = _prepare_new_facts(materialize(upserts), countries, warehouse)
    warehouse.facts.replace(
        facts, FACT_KEY, deleted=revisions.filter("outcome != 'inserted'")
    )
    return revisions.drop(TIME_DIM.fact_key)


def import_star(
    star: StarSchema, warehouse: Warehouse, countries: DataFrame | None = None
) -> None:
    """Import an exported star schema, preserving its keys and deriving its dimension attributes."""

    def write_dimension(dimension: Dimension) -> None:
        members = with_dimension_attributes(
            star.dimensions[dimension], dimension, countries
        )
        warehouse.dimension(dimension).overwrite(members)

    map_concurrently(warehouse.spark, list(star.dimensions), write_dimension)
    warehouse.facts.overwrite(star.facts)


def wide_facts(star: StarSchema, countries: DataFrame) -> DataFrame:
    """Return the facts denormalized with all dimension attributes, which are null for orphan keys.

    Attributes of small dimensions are derived before the join and time attributes after it, to
    reduce shuffle size.
    """
    wide_df = star.facts
    for dimension in (DEVICE_DIM, LOCATION_DIM, USER_DIM):
        wide_df = star.attach(
            wide_df,
            with_dimension_attributes(star.members(dimension), dimension, countries),
        )
    wide_df = with_dimension_attributes(
        star.attach(wide_df, star.members(TIME_DIM)), TIME_DIM
    )
    return wide_df.withColumn("user_type", user_type()).select(WIDE_FACTS_SCHEMA.names)
