"""Extract dimension members from cleaned events, and assign and look up their surrogate keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.etl.countries import with_geography
from footfall.functions.calendar import calendar_attributes
from footfall.functions.devices import device_type
from footfall.functions.moments import moment
from footfall.operators.concurrency import map_concurrently
from footfall.operators.constraints import (
    Rules,
    enforce_constraints,
    find_null_rows,
    find_duplicate_ids,
    find_duplicate_keys,
)
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.locality import bloom_filter_join
from footfall.operators.numbering import number_rows
from footfall.operators.spines import get_column_bounds
from footfall.schemas import (
    DEVICE_DIM,
    DIMENSIONS,
    EVENT_KEY,
    LOCATION_DIM,
    SURROGATE_KEYS,
    TIME_DIM,
    USER_DIM,
    Dimension,
)
from footfall.storage.warehouse import Warehouse


def references_member(dimension: Dimension) -> Column:
    """Return a condition that is true unless an optional dimension's natural key is empty."""
    has_key = F.lit(True)
    for column in dimension.natural_key if dimension.optional else ():
        has_key &= F.col(column) != ""
    return has_key


def with_dimension_attributes(
    members: DataFrame, dimension: Dimension, countries: DataFrame | None = None
) -> DataFrame:
    """Add the attributes derived from the natural key. Locations require ``countries``."""
    if dimension == DEVICE_DIM:
        return members.withColumn("device_type", device_type())
    if dimension == TIME_DIM:
        with_date = members.withColumn("date", F.col("time").cast("date"))
        return with_date.withColumns(calendar_attributes("date"))
    if dimension == LOCATION_DIM:
        if countries is None:
            raise ValueError("describing locations needs the country list")
        return with_geography(members, countries)
    return members


def build_dimension(
    events: DataFrame, dimension: Dimension, countries: DataFrame | None = None
) -> DataFrame:
    """Build a dimension from cleaned events, assigning ids from 1 in natural key order."""
    members = (
        events.filter(references_member(dimension))
        .select(*dimension.natural_key)
        .distinct()
    )
    numbered = number_rows(members, dimension.natural_key)
    return with_dimension_attributes(numbered, dimension, countries).select(
        dimension.schema.names
    )


def prune_date_dimension(events: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Filter the date dimension, which spans the full history, to the events' time range."""
    min_time, max_time = map(moment, get_column_bounds(events, "time"))
    if "date" in date_dim.columns:
        # Spark can skip Parquet row groups on a date filter, but not on a TIMESTAMP_NTZ filter.
        date_dim = date_dim.filter(
            F.col("date").between(min_time.cast("date"), max_time.cast("date"))
        )
    return date_dim.filter(F.col("time").between(min_time, max_time))


def _key_index(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each natural key to its smallest id, aliased to the fact table's foreign key name."""
    members = stored.filter(references_member(dimension))
    return members.groupBy(*dimension.natural_key).agg(
        F.min("id").alias(dimension.fact_key)
    )


def with_surrogate_keys(
    events: DataFrame, indexes: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate key from its index, which must be unique by natural key."""
    keyed = events
    for dimension, index in indexes.items():
        keyed = lookup_join(keyed, index, dimension.natural_key, like=events)
    return keyed


def look_up_keys(
    cleaned: DataFrame, stored: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Look up each cleaned event's surrogate keys, and count its missing dimension members."""
    events = materialize(cleaned)
    members = {**stored, TIME_DIM: prune_date_dimension(events, stored[TIME_DIM])}
    indexes = map_concurrently(
        events.sparkSession,
        DIMENSIONS,
        lambda dim: materialize(_key_index(members[dim], dim)),
    )
    missing_flags = (
        (references_member(dim) & F.isnull(dim.fact_key)).cast("int")
        for dim in DIMENSIONS
    )
    keyed = with_surrogate_keys(events, indexes)
    return keyed.select(
        *EVENT_KEY, *SURROGATE_KEYS, sum(missing_flags).alias("n_missing")
    )


@dataclass(frozen=True)
class DimensionExtension:
    """The key index and new dimension members needed to load a set of events.

    ``index`` has the natural and surrogate key of every referenced member, with ``is_new``.
    ``additions`` holds the new members as dimension rows, or is None if there are none.
    """

    dimension: Dimension
    index: DataFrame
    additions: DataFrame | None = None

    def rules(self) -> Rules:
        """Return the constraints to enforce before writing the new members."""
        if self.additions is None:
            return {}
        table = self.dimension.table
        ids = self.index.select(self.dimension.fact_key).toDF("id")
        return {
            (table, "not_null"): find_null_rows(
                self.additions, self.dimension.schema.names
            ),
            (table, "primary_key"): find_duplicate_ids(ids),
            (table, "natural_key"): find_duplicate_keys(
                self.index, self.dimension.natural_key
            ),
        }

    def store(self, warehouse: Warehouse) -> None:
        """Append any new members to the dimension table."""
        if self.additions is not None:
            warehouse.dimension(self.dimension).append(self.additions, gather=False)


def plan_extension(
    events: DataFrame,
    dimension: Dimension,
    warehouse: Warehouse,
    countries: DataFrame | None = None,
) -> DimensionExtension:
    """Find the members referenced by cleaned events, and assign surrogate keys to new ones.

    New keys continue from the last key in use, without gaps, in order of first appearance.
    """
    key = list(dimension.natural_key)
    stored = warehouse.dimension(dimension).read()
    referenced = events.filter(references_member(dimension)).select(
        *key, F.col("time").alias("first_seen")
    )
    if dimension == TIME_DIM:
        stored = bloom_filter_join(
            prune_date_dimension(events, stored),
            referenced.select(key),
            key,
            "left_semi",
        )
    elif dimension == USER_DIM:
        stored = lookup_join(
            stored, referenced.select(key).distinct(), key, "left_semi"
        )
    members = materialize(
        referenced.unionByName(stored.select(*key, "id"), allowMissingColumns=True)
        .groupBy(key)
        .agg(F.min("first_seen").alias("first_seen"), F.min("id").alias("id"))
        .filter("first_seen IS NOT NULL")
        .withColumn("is_new", F.isnull("id"))
    )
    columns = *key, F.col("id").alias(dimension.fact_key), "is_new"
    if members.filter("is_new").isEmpty():
        return DimensionExtension(dimension, members.select(*columns))

    first_id = warehouse.last_key_used(dimension) + 1
    new_members = number_rows(
        members.filter("is_new"), ["first_seen", *key], start=first_id
    )
    index = members.filter("NOT is_new").unionByName(new_members).select(*columns)
    return DimensionExtension(
        dimension, index, with_dimension_attributes(new_members, dimension, countries)
    )


def extend_dimension(
    events: DataFrame,
    dimension: Dimension,
    warehouse: Warehouse,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Validate and append a dimension's new members; return :attr:`DimensionExtension.index`."""
    referenced = events.groupBy(*dimension.natural_key).agg(
        F.min("time").alias("first_seen")
    )
    first_events = materialize(referenced.withColumn("time", F.col("first_seen")))
    extension = plan_extension(first_events, dimension, warehouse, countries)
    enforce_constraints(extension.rules())
    extension.store(warehouse)
    return extension.index
