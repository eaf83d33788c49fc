import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from footfall.llm import pigeonring, queries, simhash
from footfall.llm.pigeonring import Ring
from footfall.operators.lineage import snapshot
from tests.helpers import make_df, measured, rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    EDGE_CASE_TEXT_STRATEGY,
    deterministic_settings,
    with_clashing_columns,
    split_words,
)


def plain_fingerprint(text, size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + size]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def compute_hamming_adjacency(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def compute_reference_components(ids, fingerprints, max_distance=4):
    adjacency = compute_hamming_adjacency(fingerprints, max_distance)
    labels = np.array(ids)
    while (
        (next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return labels.tolist()


def make_clustered_fingerprints():
    """Generate a dense cluster, a chain with Hamming steps of up to five bits, and random outliers."""
    rng = Random(7)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centre, chain = rng.getrandbits(64), [2**64 - 1]
    cluster = [
        flip_bits(centre, rng.randint(1, 7), range(0, 64, 3)) for _ in range(700)
    ]
    for _ in range(150):
        chain.append(flip_bits(chain[-1], rng.choice([4] * 20 + [5])))
    return sorted({0, *cluster, *chain, *(rng.getrandbits(64) for _ in range(200))})


@deterministic_settings
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6), st.integers(1, 5))
def test_fingerprints_match_reference_implementation(batch, size):
    actual = simhash.compute_fingerprints(pa.array(batch, pa.string()), size)
    assert actual.tolist() == [plain_fingerprint(text, size) for text in batch]


def test_bit_counts_do_not_overflow_on_long_repetitive_text():
    [actual] = simhash.compute_fingerprints(pa.array(["a " * 140_000]))
    assert actual == plain_fingerprint("a a a a")


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_chains_from_all_starts_find_exactly_the_pairs_within_hamming_distance(
    distance,
):
    fingerprints = make_clustered_fingerprints()
    ring = Ring(distance)
    actual_pairs = set()
    for start in range(ring.n_segments):
        shift = ring.first_bit(start)
        rotated = np.array(
            [(n << shift | n >> 64 - shift) % 2**64 for n in fingerprints], np.uint64
        )
        order = np.argsort(rotated)
        for left, right in pigeonring.iter_candidate_pairs(
            rotated[order], ring.chains(start)
        ):
            actual_pairs |= set(
                map(frozenset, zip(order[left], order[right], strict=True))
            )
    assert actual_pairs == set(
        map(
            frozenset,
            np.argwhere(np.triu(compute_hamming_adjacency(fingerprints, distance), 1)),
        )
    )


def test_avoids_all_pairs_comparison_when_fingerprints_share_a_segment(monkeypatch):
    original_row_pairs = pigeonring._row_pairs
    pair_counts = []

    def spy_row_pairs(ranges):
        left, right = original_row_pairs(ranges)
        pair_counts.append(len(left))
        return left, right

    monkeypatch.setattr(pigeonring, "_row_pairs", spy_row_pairs)
    fingerprints = np.unique(
        np.random.default_rng(0).integers(1 << 52, size=50_000, dtype=np.uint64)
    )
    pigeonring.find_component_roots(fingerprints, Ring(4), start=0)
    assert sum(pair_counts) < 0.005 * 50_000**2 / 2


def test_tiling_skewed_buckets_preserves_connected_components(spark, no_broadcast):
    fingerprints = make_clustered_fingerprints()
    fingerprints += fingerprints[:1] * 500
    ids = Random(1).sample(range(10_000), len(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "doc_id long, fingerprint long", zip(ids, signed, strict=True)
    )
    actual = rows(
        simhash.group_fingerprints(fingerprints_df, chunk_size=60),
        "doc_id",
        "component_id",
    )
    assert actual == sorted(
        zip(ids, compute_reference_components(ids, fingerprints), strict=True)
    )


def test_corpus_groups_match_brute_force_comparison(spark, corpus_dir, texts):
    fingerprints = list(map(plain_fingerprint, texts.values()))
    components = compute_reference_components(list(texts), fingerprints)
    expected = zip(
        texts,
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        components,
        strict=True,
    )
    assert rows(queries.near_duplicate_groups(spark, corpus_dir)) == sorted(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = [
        (3, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (9, None),
        (8, " "),
        (5, "c"),
        (None, "c"),
    ]
    docs_df = with_clashing_columns(make_df(spark, TEXTS_SCHEMA, docs))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (2, "A  B"),
        (5, "c"),
        (8, " "),
    ]


def test_deduplication_avoids_text_shuffle_when_ids_can_be_broadcast(spark):
    docs_df = snapshot(
        spark.range(300).selectExpr("id AS doc_id", "md5(string(id % 100)) AS text")
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    with measured(spark) as metrics:
        actual = rows(deduplicated_df)
    assert [doc_id for doc_id, _ in actual] == list(range(100))
    assert metrics.rows_shuffled == 0


def test_deduplication_keeps_one_copy_of_a_heavily_duplicated_row(spark, no_broadcast):
    ids_df = spark.range(9_000, numPartitions=4).selectExpr(
        "greatest(id - 8990, 0) AS doc_id"
    )
    docs_df = ids_df.selectExpr(
        "doc_id", "md5(string(doc_id % 5)) AS text", "map('a', doc_id) AS tags"
    )
    deduplicated_df = simhash.drop_near_duplicates(snapshot(docs_df))
    assert rows(deduplicated_df, "doc_id", "tags") == [
        (n, [("a", n)]) for n in range(5)
    ]
