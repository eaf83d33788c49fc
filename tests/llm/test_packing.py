from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from footfall.llm import packing, queries
from footfall.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_sequences,
    pack_stream,
    unpack_pieces,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import compute_crc32, with_clashing_columns

TOKENIZED_SCHEMA = "doc_id long, ids array<int>"


def make_pieces(sizes):
    return [
        Piece(doc_id, 0, size, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def test_each_placement_minimises_the_sum_of_squares_and_prefers_fuller_windows():
    rng, packer, level_counts = Random(0), SumOfSquaresPacker(20), Counter()

    def simulate_placement(level, size):
        updated_counts = level_counts + Counter([level + size]) - Counter([level])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < 20}
        )

    for piece in make_pieces(rng.randint(1, 20) for _ in range(2_000)):
        size = len(piece.ids)
        candidates = [level for level in [0, *level_counts] if level + size <= 20]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best_level
        assert (packer.place(piece) is not None) == (best_level + size == 20)
        level_counts = simulate_placement(best_level, size)


def test_packing_without_splitting_has_low_padding_overhead():
    sizes = np.random.default_rng(0).integers(1, 160, 20_000).tolist()
    windows = list(pack_stream(make_pieces(sizes), 256, max_padding=1))
    assert sum(map(len, windows)) == len(sizes)
    assert 256 * len(windows) < 1.005 * sum(sizes)


@pytest.mark.parametrize("most_open", [1 << 24, 50_000])
def test_splits_pieces_to_meet_padding_limit(monkeypatch, most_open):
    monkeypatch.setattr(packing, "MAX_OPEN_IDS", most_open)
    windows = list(pack_stream(make_pieces([60] * 2_000), 100, max_padding=0.02))
    assert 1.01 < 100 * len(windows) / 120_000 <= 1.02
    assert max(sum(len(piece.ids) for piece in window) for window in windows) == 100
    sorted_pieces = sorted(
        (piece for window in windows for piece in window), key=lambda piece: piece[:2]
    )
    assert (
        np.concatenate([piece.ids for piece in sorted_pieces]).tolist()
        == list(range(60)) * 2_000
    )


def test_packs_every_corpus_token_exactly_once(spark, corpus_dir, texts, plain_ids):
    expected = {doc_id: [*plain_ids(text), 1] for doc_id, text in texts.items()}
    packed_counts = Counter()
    offsets_by_sequence = defaultdict(list)
    for doc_id, start, length, crc, doc_length, sequence_id, offset in rows(
        queries.packed_pieces(spark, corpus_dir)
    ):
        ids = expected[doc_id]
        assert (start, crc, doc_length) == (
            packed_counts[doc_id],
            compute_crc32(ids[start:][:length]),
            len(ids),
        )
        packed_counts[doc_id] += length
        offsets_by_sequence[sequence_id] += range(offset, offset + length)
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert all(
        sorted(offsets) == list(range(len(offsets)))[:2048]
        for offsets in offsets_by_sequence.values()
    )
    assert 2048 * len(offsets_by_sequence) <= 1.01 * packed_counts.total()


def test_streams_are_independent_of_row_order_and_partitioning(spark):
    docs = [(doc_id, [doc_id] * Random(doc_id).randint(1, 90)) for doc_id in range(400)]
    input_dfs = make_df(spark, TOKENIZED_SCHEMA, docs), make_df(
        spark, TOKENIZED_SCHEMA, docs[::-1]
    ).repartition(5)
    baseline_rows, repartitioned_rows = (
        rows(unpack_pieces(pack_sequences(df, 32, docs_per_stream=100)))
        for df in input_dfs
    )
    assert baseline_rows == repartitioned_rows
    assert {sequence_id >> 32 for *_, sequence_id, _ in baseline_rows} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("docs", "expected"),
    [
        ([], []),
        ([(1, None), (2, [])], []),
        ([(None, [7]), (1, [7]), (1, [7])], [(3, [7, 7, 7, 9, 9, 9, 9, 9])]),
        ([(1, [7] * 12)], [(4, [7] * 4), (8, [7] * 8)]),
    ],
)
def test_handles_padding_and_edge_case_rows(spark, docs, expected):
    packed_df = pack_sequences(
        with_clashing_columns(make_df(spark, TOKENIZED_SCHEMA, docs)), 8, pad_id=9
    )
    assert rows(packed_df, "n_tokens", "input_ids") == expected
