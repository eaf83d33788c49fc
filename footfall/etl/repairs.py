"""Data repairs for an existing warehouse.

Each repair is idempotent and rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.concurrency import map_concurrently
from footfall.operators.constraints import enforce_constraints
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.schemas import (
    DEVICE_DIM,
    FACT_KEY,
    TIME_DIM,
    USER_DIM,
    VISITOR,
    Dimension,
)
from footfall.storage.warehouse import StarSchema, Warehouse


def _first_users(star: StarSchema) -> DataFrame:
    """Return each visitor's earliest user, from facts with matching user and time members."""
    identified_facts = star.facts.filter("ha_user_key IS NOT NULL")
    for dimension in (USER_DIM, TIME_DIM):
        identified_facts = star.attach(
            identified_facts, star.members(dimension), "inner"
        )
    first_user = F.min(F.struct("time", "ha_user_id", "ha_user_key")).alias("first")
    by_visitor = identified_facts.groupBy(VISITOR).agg(first_user)
    return by_visitor.select(VISITOR, "first.ha_user_key", "first.ha_user_id")


def fill_anonymous_facts(warehouse: Warehouse) -> DataFrame:
    """Backfill anonymous facts with the visitor's first user, not yet known at daily cleaning.

    Returns the key of each updated fact, with its new ``ha_user_id``.
    """
    star = warehouse.read()
    anonymous = star.facts.filter("ha_user_key IS NULL").drop("ha_user_key")
    filled = materialize(
        lookup_join(anonymous, materialize(_first_users(star)), [VISITOR], "inner")
    )
    warehouse.facts.replace(filled, FACT_KEY)
    return filled.select(*FACT_KEY, "ha_user_id")


def _duplicate_ids(star: StarSchema, dimension: Dimension) -> DataFrame:
    """Map every id of a duplicated natural key to that key's smallest id, the ``survivor``."""
    members = star.members(dimension)
    groups = members.groupBy(*dimension.natural_key).agg(
        F.min(dimension.fact_key).alias("survivor"), F.count("*").alias("n_ids")
    )
    duplicate_keys = materialize(groups.filter("n_ids > 1"))
    duplicates = lookup_join(
        members, duplicate_keys, dimension.natural_key, "inner", weight="n_ids"
    )
    return materialize(duplicates.select(dimension.fact_key, "survivor"))


def _remap_fact_keys(
    warehouse: Warehouse,
    star: StarSchema,
    device_id_map: DataFrame,
    time_id_map: DataFrame,
) -> None:
    """Remap facts to surviving ids. Only those with a retired device or duplicated time change."""
    facts = star.attach(
        star.facts, device_id_map.withColumnRenamed("survivor", "device_survivor")
    )
    facts = materialize(
        star.attach(facts, time_id_map)
        .filter("device_survivor != device_key OR survivor IS NOT NULL")
        .withColumn("device_key", F.coalesce("device_survivor", "device_key"))
        .withColumn("survivor", F.coalesce("survivor", "event_date_key"))
    )
    oldest = F.min_by(
        F.struct("ha_user_key", "location_key", "device_key"), "event_date_key"
    )
    merged = materialize(
        facts.groupBy("event", "survivor", VISITOR)
        .agg(oldest.alias("oldest"))
        .select("event", F.col("survivor").alias("event_date_key"), VISITOR, "oldest.*")
    )
    warehouse.facts.replace(merged, FACT_KEY, deleted=facts)


def merge_members(warehouse: Warehouse) -> None:
    """Deduplicate after a repeated import: one id per device and per time, and one fact per event.

    Facts are remapped before any member is deleted, preserving referential integrity throughout.
    """
    spark, star = warehouse.spark, warehouse.read()
    duplicates = map_concurrently(
        spark, (DEVICE_DIM, TIME_DIM), lambda dim: _duplicate_ids(star, dim)
    )
    retired_ids = {
        dimension: ids.filter(F.col(dimension.fact_key) != F.col("survivor")).drop(
            "survivor"
        )
        for dimension, ids in duplicates.items()
        if not ids.isEmpty()
    }
    if not retired_ids:
        return
    _remap_fact_keys(warehouse, star, duplicates[DEVICE_DIM], duplicates[TIME_DIM])

    def delete_retired_members(dimension: Dimension) -> None:
        ids = retired_ids[dimension]
        referencing_facts = lookup_join(
            warehouse.facts.read(), ids, [dimension.fact_key], "left_semi"
        )
        enforce_constraints(
            {
                (dimension.table, "retired_id_in_use"): referencing_facts.selectExpr(
                    "1 AS violations"
                )
            }
        )
        table = warehouse.dimension(dimension)
        ids = ids.toDF("id")
        partitions = table.parts_of(lookup_join(table.read(), ids, ["id"], "left_semi"))
        table.rewrite(
            lookup_join(table.read(partitions), ids, ["id"], "left_anti"), partitions
        )

    map_concurrently(spark, list(retired_ids), delete_retired_members)
