"""Validate table constraints that Parquet does not enforce.

Each rule returns a ``violations`` column that sums to the number of invalid rows, so any number of
rules can be evaluated in a single query.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import ConstraintError
from footfall.operators.skew import aggregate

Rules = Mapping[tuple[str, str], DataFrame]


def find_null_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return one violation per row with a null in any required column."""
    return df.filter(reduce(or_, map(F.isnull, required_cols))).select(
        F.lit(1).alias("violations")
    )


def find_overlong_rows(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return one violation per row with a string that exceeds its column's maximum length."""
    too_long = (F.length(name) > max_length for name, max_length in max_lengths.items())
    return df.filter(reduce(or_, too_long)).select(F.lit(1).alias("violations"))


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Count each key's duplicate rows, excluding the first. If given, ``n_rows`` sizes tasks."""
    duplicate_counts = aggregate(
        df, key_cols, n_rows, (F.count("*") - 1).alias("violations")
    )
    return duplicate_counts.filter("violations > 0").select("violations")


def find_orphan_rows(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, n_parent_rows: int = 0
) -> DataFrame:
    """Count rows whose non-null foreign key matches no ``id`` in ``parent_df``.

    If given, ``n_parent_rows`` is used to size tasks.
    """
    child_keys = df.select(
        F.col(foreign_key).alias("id"), F.lit(False).alias("known")
    ).dropna()
    all_keys = child_keys.union(parent_df.select("id", F.lit(True)))
    agg_exprs = F.count("*").alias("violations"), F.bool_or("known").alias("known")
    return (
        aggregate(all_keys, ["id"], n_parent_rows, *agg_exprs)
        .filter("NOT known")
        .select("violations")
    )


def _build_id_bitmaps(df: DataFrame, column: str) -> DataFrame:
    """Encode an integer column as a bitmap, with 64 values and a row count per ``word``."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(F.shiftright(column, 6).alias("word"))
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS bits"),
            F.count("*").alias("n"),
        )
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Like :func:`find_duplicate_keys` on ``id``, but shuffles one row per 64 consecutive ids."""
    return _build_id_bitmaps(df, "id").selectExpr("n - bit_count(bits) AS violations")


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Count distinct foreign keys that match no ``id`` in ``parent_df``.

    Unlike :func:`find_orphan_rows`, this counts each key once. Bitmaps make it as cheap as
    :func:`find_duplicate_ids`.
    """
    parent_bitmaps = _build_id_bitmaps(parent_df, "id").selectExpr(
        "word", "bits AS known"
    )
    joined_bitmaps = _build_id_bitmaps(df, foreign_key).join(
        parent_bitmaps, "word", "left"
    )
    return joined_bitmaps.selectExpr(
        "bit_count(bits & ~ifnull(known, 0L)) AS violations"
    )


def count_violations(rules: Rules) -> DataFrame:
    """Return ``(table_name, rule, violations)`` per ``(table, rule)`` key, including zeros."""
    spark = next(iter(rules.values())).sparkSession
    labels = {
        (table, rule): (F.lit(table).alias("table_name"), F.lit(rule).alias("rule"))
        for table, rule in rules
    }
    zero_structs = (
        F.struct(*label, F.lit(0).alias("violations")) for label in labels.values()
    )
    violation_dfs = (
        rules[rule_key].select(*label, "violations")
        for rule_key, label in labels.items()
    )
    zero_counts = spark.range(0, 1, numPartitions=1).select(
        F.inline(F.array(*zero_structs))
    )
    return (
        reduce(DataFrame.unionByName, violation_dfs, zero_counts)
        .groupBy("table_name", "rule")
        .agg(F.sum("violations").alias("violations"))
    )


def enforce_constraints(rules: Rules) -> None:
    """Raise :class:`ConstraintError` listing all violated rules, if there are any."""
    failed_rules = rules and sorted(
        count_violations(rules).filter("violations > 0").collect()
    )
    if failed_rules:
        raise ConstraintError(
            "; ".join(f"{table} {rule}: {n} rows" for table, rule, n in failed_rules)
        )
