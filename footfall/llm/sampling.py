"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key`` hashes, regardless of partitioning.

    ``row_count`` is the number of input rows, if known. Rows very unlikely to be selected are
    filtered out first, so tasks emit a small multiple of ``max_rows`` in total instead of
    ``max_rows`` each.
    """
    row_count = df.count() if row_count is None else row_count
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_HASH_RANGE))
    hash_threshold = min(
        _HASH_RANGE, _HASH_RANGE * (2 * max_rows + 100) // max(row_count, 1)
    )
    return (
        df.filter(key_hash < hash_threshold)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )
