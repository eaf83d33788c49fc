"""Approximate aggregations that merge bounded-size sketches instead of shuffling visitor ids."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from footfall.analytics.facts import facts_with_date
from footfall.functions.text import null_to_blank
from footfall.functions.users import user_id
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.numbering import number_rows
from footfall.operators.skew import get_shuffle_partitions
from footfall.schemas import DATE, LONG, VISITOR, build_schema
from footfall.storage.warehouse import StarSchema

# Sketches have 2^14 buckets, giving a standard error of 0.8%, so a 5% error is about six sigma.
SKETCH_BITS = 14

# Two blocks of this many sketches take at most 16 MB.
NAMES_PER_BLOCK = 32

DAILY_SUMMARY_SCHEMA = build_schema(date=DATE, nevents=LONG, visitors=BinaryType())
ROLLUP_GRAINS = ("week", "month", "quarter", "year")

HEAVY_HITTER_COLUMNS = (VISITOR, "ha_user_id", "country_code")
HEAVY_HITTER_DENOMINATOR = 1_000


def _sketch_input(col_name: str) -> Column:
    """Hash non-null values, because sketches would otherwise skip empty strings like nulls."""
    return F.when(F.isnotnull(col_name), F.xxhash64(col_name))


def _theta_sketch(col_name: str) -> Column:
    """Aggregate a column into a theta sketch, which is unaffected by row order or duplicates."""
    return F.theta_sketch_agg(_sketch_input(col_name), SKETCH_BITS)


def daily_event_audiences(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct visitors and users per day and event name."""
    return (
        raw_df.withColumn("user_id", user_id())
        .groupBy(F.col("time").cast("date").alias("date"), "event")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_estimate(_theta_sketch(VISITOR)).alias("approx_visitors"),
            F.theta_sketch_estimate(_theta_sketch("user_id")).alias("approx_users"),
        )
    )


def summarize_days(star: StarSchema) -> DataFrame:
    """Return one row per day with a HyperLogLog visitor sketch to store and merge later."""
    visitor_sketch = F.hll_sketch_agg(_sketch_input(VISITOR), SKETCH_BITS)
    by_day = facts_with_date(star).groupBy("date")
    return by_day.agg(F.count("*").alias("nevents"), visitor_sketch.alias("visitors"))


def roll_up_days(summaries: DataFrame) -> DataFrame:
    """Roll up daily event counts and visitor estimates by day, week, month, quarter and year."""
    starts = {"day": F.col("date")} | {
        grain: F.trunc("date", grain) for grain in ROLLUP_GRAINS
    }
    periods = F.explode(
        F.map_from_arrays(F.lit(list(starts)), F.array(*starts.values()))
    )
    return (
        summaries.select(periods.alias("grain", "period_start"), "nevents", "visitors")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("nevents").alias("nevents"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_visitors"),
        )
    )


def audience_overlaps(
    raw_df: DataFrame, block_size: int = NAMES_PER_BLOCK
) -> DataFrame:
    """Estimate the size of the visitor union and intersection for each pair of event names.

    Events are aggregated to one sketch per name rather than self-joined. The names are split into
    blocks and each pair of blocks is joined in its own task, so a sketch is shuffled once per
    block rather than once per name.
    """
    audiences = materialize(
        raw_df.groupBy("event").agg(_theta_sketch(VISITOR).alias("audience"))
    )
    last_block = F.lit((audiences.count() - 1) // block_size)
    ranked = number_rows(audiences, ["event"], "rank", start=0)
    block_id = F.floor(F.col("rank") / block_size)
    left_blocks = ranked.select(
        "event", "audience", block_id, F.explode(F.sequence(block_id, last_block))
    )
    right_blocks = ranked.select(
        "event", "audience", F.explode(F.sequence(F.lit(0), block_id)), block_id
    )

    join_keys = ["block_a", "block_b"]
    left_df, right_df = (
        df.toDF(f"event_{suffix}", f"audience_{suffix}", *join_keys).repartition(
            get_shuffle_partitions(raw_df.sparkSession), *join_keys
        )
        for df, suffix in ((left_blocks, "a"), (right_blocks, "b"))
    )
    estimate = F.theta_sketch_estimate
    pairs = left_df.join(right_df.hint("merge"), join_keys).filter("event_a < event_b")
    pairs = pairs.select(
        "event_a",
        "event_b",
        estimate(F.theta_union("audience_a", "audience_b", SKETCH_BITS)).alias(
            "approx_either"
        ),
        estimate(F.theta_intersection("audience_a", "audience_b")).alias("approx_both"),
    )
    return pairs.withColumn("approx_both", F.least("approx_both", "approx_either"))


def find_heavy_hitters(raw_df: DataFrame) -> DataFrame:
    """Find the visitor ids, user ids and raw country codes that occur in at least 0.1% of rows.

    A Misra-Gries summary yields at most 2,000 candidates per column, with no false negatives. Only
    those candidates are counted, so the long tail of values is never shuffled.
    """
    values = raw_df.select(
        *(null_to_blank(name).alias(name) for name in HEAVY_HITTER_COLUMNS)
    )
    summary = materialize(
        values.freqItems(
            list(HEAVY_HITTER_COLUMNS), support=0.5 / HEAVY_HITTER_DENOMINATOR
        )
    )
    candidate_dfs = (
        summary.select(
            F.lit(name).alias("column_name"), F.explode(items_col).alias("key_value")
        )
        for name, items_col in zip(HEAVY_HITTER_COLUMNS, summary.columns, strict=True)
    )
    key_cols = ["column_name", "key_value"]
    unpivoted = values.unpivot([], list(HEAVY_HITTER_COLUMNS), *key_cols)
    return (
        lookup_join(
            unpivoted,
            reduce(DataFrame.unionByName, candidate_dfs),
            key_cols,
            "left_semi",
        )
        .groupBy(key_cols)
        .agg(F.count("*").alias("approx_rows"))
        .filter(F.col("approx_rows") * HEAVY_HITTER_DENOMINATOR >= raw_df.count())
    )
