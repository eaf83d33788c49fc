import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException

from footfall.errors import IncompleteLoadError
from footfall.llm import queries, range_coder
from footfall.llm.token_store import (
    SYNC_MARKER,
    decode_block,
    read_token_store,
    write_token_store,
)
from footfall.llm.tokenizing import resolve_vocabulary_path
from tests.helpers import make_df, rows, settings
from tests.llm.corpus import TEXTS_SCHEMA, compute_crc32, with_clashing_columns


def bits_per_id(ids, vocab_size):
    compressed = range_coder.compress(ids, vocab_size)
    assert np.array_equal(range_coder.decompress(compressed, len(ids), vocab_size), ids)
    return 8 * len(compressed) / max(len(ids), 1)


@pytest.mark.parametrize("n_ids", [0, 1, 1000, 1001, 50_000])
@pytest.mark.parametrize("vocabulary", [1, 65_536, range_coder.MAX_VOCABULARY])
def test_block_compression_round_trips(n_ids, vocabulary):
    rng = np.random.default_rng(n_ids)
    bits_per_id(np.minimum(rng.zipf(1.1, n_ids), vocabulary) - 1, vocabulary)


@pytest.mark.parametrize("ids", [[-1], [10]])
def test_rejects_out_of_vocabulary_ids(ids):
    with pytest.raises(ValueError):
        range_coder.compress(np.array(ids), 10)


def test_model_learns_each_context_order():
    rng = np.random.default_rng(0)
    noise = rng.integers(64, size=200_000)
    predictable_mask = rng.random(200_000) < 0.9
    assert bits_per_id(noise, 50_000) == pytest.approx(6, abs=0.4)

    for successors in (
        np.tile(rng.permutation(64), (64, 1)),
        rng.integers(64, size=(64, 64)),
    ):
        ids = noise.tolist()
        for i in np.flatnonzero(predictable_mask).tolist():
            ids[i] = successors[ids[i - 2], ids[i - 1]]
        assert bits_per_id(np.array(ids), 50_000) < 1.8


def test_model_adapts_to_new_ids_late_in_a_large_block():
    # Each lane switches to a different set of 64 IDs after 550 steps (1.1 million IDs into the block).
    lanes = np.random.default_rng(0).integers(
        64, size=(2_000, range_coder.IDS_PER_LANE)
    )
    lanes[:, 550:] += 64
    assert bits_per_id(lanes.ravel(), 50_000) < 9


def test_order_1_model_updates_at_every_step_of_a_large_block():
    n_lanes = 1 << 17
    model = range_coder._MixtureModel(64, n_lanes)
    for context_id in range(2, 30, 2):
        for token_id in (context_id, context_id + 1, context_id):
            model.advance(np.full(n_lanes, token_id, np.int32))
        assert set(model._first.ids) == {context_id + 1}


def test_store_round_trips_every_document_in_order(spark, corpus_dir, texts, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*plain_ids(text), 2]
        expected.append((doc_id, start, len(ids), compute_crc32(ids)))
        start += len(ids)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(queries.stored_tokens(spark, corpus_dir)) == expected


@pytest.fixture
def store(spark, tmp_path):
    def write_store(docs, **options):
        store_dir = tmp_path / "store"
        docs_df = with_clashing_columns(make_df(spark, TEXTS_SCHEMA, docs))
        write_token_store(
            docs_df,
            str(store_dir),
            resolve_vocabulary_path(queries.TOKENIZER),
            **options,
        )
        return store_dir

    return write_store


def test_stores_null_and_duplicate_doc_ids_in_deterministic_order(
    spark, store, plain_ids
):
    store_dir = store(
        [(5, "b"), (None, "c"), (5, "a"), (5, "a"), (-(2**63), None), (2**63 - 1, "a")]
    )
    a, b, c = map(plain_ids, "abc")
    expected = [
        (None, 0, c),
        (-(2**63), 1, []),
        (5, 1, a),
        (5, 2, a),
        (5, 3, b),
        (2**63 - 1, 4, a),
    ]
    assert rows(read_token_store(spark, str(store_dir))) == expected


def test_reads_empty_store_and_rejects_overwrite_or_incomplete_store(
    spark, store, tmp_path
):
    assert rows(read_token_store(spark, str(store([])))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        store([(1, "a")])
    with pytest.raises(IncompleteLoadError):
        read_token_store(spark, str(tmp_path))


def test_blocks_decode_independently_and_corruption_is_detected(
    spark, store, prose, plain_ids
):
    docs = sorted((row["doc_id"], row["text"]) for row in prose[:30])
    expected = [(doc_id, plain_ids(text)) for doc_id, text in docs]
    store_dir = store(docs, block_ids=4_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5k"}):
        assert (
            rows(read_token_store(spark, str(store_dir)), "doc_id", "ids") == expected
        )

    [file] = store_dir.glob("*.tokens")
    first_block, *_, last_block, _ = file.read_bytes().split(SYNC_MARKER.encode())
    assert (
        decode_block(last_block).ids[-len(expected[-1][1]) :].tolist()
        == expected[-1][1]
    )

    corrupted = bytearray(file.read_bytes())
    corrupted[len(first_block) // 2] ^= 1
    file.write_bytes(corrupted)
    with pytest.raises(PythonException, match="does not match its checksum"):
        read_token_store(spark, str(store_dir)).collect()
