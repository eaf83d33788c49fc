import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from footfall.llm import queries
from footfall.llm.multi_index import MultiIndex, RotatedCodes
from footfall.llm.neighbours import nearest_neighbours
from tests.helpers import make_df, rows
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_df, vectors, query_ids, k=20):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    matches_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in rows(result_df):
        assert rank == len(matches_by_query[query_id]) + 1
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        matches_by_query[query_id].append((-score, vec_id))
    assert list(matches_by_query) == list(query_ids)

    n_hits = 0
    for query_id, matches in matches_by_query.items():
        assert len(matches) == k and matches == sorted(set(matches))
        ranking = np.argsort(-vectors @ vectors[query_id], kind="stable")
        exact_neighbours = ranking[ranking != query_id]
        n_hits += len(
            {vec_id for _, vec_id in matches}.intersection(exact_neighbours[:k])
        )
    return n_hits / k / len(matches_by_query)


@pytest.mark.parametrize(("n_codes", "n_words"), [(1, 1), (300, 1), (5_000, 2)])
def test_hamming_radius_search_matches_brute_force(n_codes, n_words):
    rng = np.random.default_rng(0)
    bits = rng.random((n_codes, 64 * n_words)) < rng.random((n_codes, 1)) / 2
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = MultiIndex(codes)
    for code, keys, query_bits in zip(
        codes[:10], index.substrings(codes[:10]), bits[:10], strict=True
    ):
        for radius in (0, 1, 7, 12, 13, 30, 200):
            expected = np.flatnonzero((bits != query_bits).sum(axis=1) <= radius)
            assert np.array_equal(index.within(code, keys, radius), expected)


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 80))
    sample = centres[rng.integers(12, size=2_000)] + rng.normal(0, 0.3, (2_000, 80))
    quantizer = RotatedCodes.fit(sample, 64)
    assert quantizer.projection.T @ quantizer.projection == pytest.approx(np.eye(64))
    projected = (sample - quantizer.centre) @ quantizer.projection[:-1]
    randomly_rotated = projected @ np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert np.abs(projected).mean() > 1.05 * np.abs(randomly_rotated).mean()


def test_recall_on_embeddings_table(spark, data_root):
    embeddings_pdf = pd.read_parquet(
        f"{data_root}/sf0.1/embeddings.parquet"
    ).sort_values("vec_id")
    vectors = np.stack(embeddings_pdf.embedding).astype(np.float64)
    result_df = queries.embedding_neighbours(spark, f"{data_root}/sf0.1")
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(vectors), 20))
        >= 0.95
    )


def test_recall_with_varying_norms_duplicates_and_uncalibrated_queries(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4_000, 24)) + 0.5) * rng.lognormal(0, 0.7, (4_000, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 10 = 0"),
        calibration_queries=100,
        block_bytes=40_000,
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 4_000, 10)) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        *[(4, [-1.0, 0.0])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors = [*valid_rows, (None, [9.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = with_clashing_columns(make_df(spark, VECTORS_SCHEMA, vectors))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert rows(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


@pytest.mark.parametrize("vectors", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, vectors):
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors)
    result_df = nearest_neighbours(vectors_df, vectors_df)
    assert (result_df.columns, rows(result_df)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
