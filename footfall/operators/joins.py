"""Many-to-one joins that broadcast the lookup table if it is small enough and salt keys otherwise.

Spark's adaptive skew join optimisation skips joins where one side is aggregated on the join key.
That is the common case here, so hot keys are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from footfall.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys

BROADCAST_SETTING = "spark.footfall.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_BYTES = 24
_FIELD_BYTES = 8


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"{_FIELD_BYTES} + ifnull(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, StructType | ArrayType | MapType):
        return f"{_ROW_BYTES} + ifnull(octet_length(string(`{field.name}`)), 0)"
    return str(_FIELD_BYTES)


def _estimate_stored_bytes(df: DataFrame) -> int:
    """Estimate the size of a projected table scan from file statistics, or 0 for other plans."""
    node = plan = df._jdf.queryExecution().analyzed()
    while node.nodeName() == "Project":
        node = node.child()
    return (
        int(str(plan.stats().sizeInBytes()))
        if node.nodeName() == "LogicalRelation"
        else 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the rows and tell whether they stay within ``spark.footfall.broadcastBytes``.

    A stored table whose files alone exceed that is not read.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if _estimate_stored_bytes(df) > max_bytes:
        return False
    row_bytes = " + ".join([f"bigint({_ROW_BYTES})", *map(_field_size_expr, df.schema)])
    [(total_bytes,)] = df.selectExpr(f"sum({row_bytes})").collect()
    return (total_bytes or 0) <= max_bytes


def salted_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str = "left"
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates only their lookup rows."""
    join_keys = list(hot_keys.columns)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)
    return (
        hot_keys.scattered(df)
        .join(hot_keys.repeated(lookup_df), [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which should have few rows per key and be cheap to read twice.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``lookup_df`` is too large to
    broadcast, hot keys are detected by sampling ``df``. If ``df`` is expensive to compute, pass
    ``like``, a stored table with the same keys, or ``weight``, a column of ``lookup_df`` with each
    key's row count. Streaming DataFrames cannot be sampled and fall back to an unsalted join.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[name] != right_types[name] for name in on):
        raise TypeError(
            f"the columns {list(on)} must have the same types on both sides"
        )
    right_df = lookup_df.drop(weight) if weight else lookup_df
    if fits_broadcast(right_df):
        return df.join(F.broadcast(right_df), list(on), how)
    if df.isStreaming:
        return df.join(right_df, list(on), how)
    if weight:
        return salted_join(df, right_df, find_hot_keys(lookup_df, on, weight), how)
    return salted_join(
        df, right_df, find_hot_keys(df if like is None else like, on), how
    )
