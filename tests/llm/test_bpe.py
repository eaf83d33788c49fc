import hashlib
import time
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm import batches, bpe, queries, tokenizing
from footfall.llm.tokenizing import SPLIT_PATTERN, resolve_vocabulary_path
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    EDGE_CASE_TEXT_STRATEGY,
    deterministic_settings,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_vocabulary_path(queries.MULTILINGUAL_RANKS)


def make_encoders(ranks, pattern=SPLIT_PATTERN):
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.BacktrackingEncoder(ranks, pattern), reference.encode_ordinary


@pytest.fixture(scope="module")
def encoders(ranks_file):
    return make_encoders(bpe.read_ranks(ranks_file))


def encode_texts(encoder, texts):
    return batches.list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()


def test_documents_match_tiktoken_and_round_trip(spark, corpus_dir, texts, encoders):
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(encoders[1](text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, corpus_dir)) == expected


@deterministic_settings
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=6))
def test_batch_encoding_matches_reference_libraries(encoders, plain_ids, batch):
    assert encode_texts(encoders[0], batch) == list(map(encoders[1], batch))
    tokenizer = tokenizing.load_tokenizer(resolve_vocabulary_path(queries.TOKENIZER))
    assert encode_texts(tokenizer, batch) == list(map(plain_ids, batch))


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_is_exact_for_arbitrary_ranks_and_patterns(seed):
    rng = Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 35)
    encoder, reference_encode = make_encoders(
        {token: rank for rank, token in enumerate(tokens)}, r"(\S)+|\s"
    )
    batch = ["".join(rng.choices("aaabbb ", k=rng.randrange(60))) for _ in range(200)]
    assert encode_texts(encoder, batch) == list(map(reference_encode, batch))


def test_encoding_time_is_linear_for_text_without_whitespace(encoders):
    def time_encoding(length):
        text = "".join(Random(length).choices("abcdeth", k=length))
        start_time = time.process_time()
        [ids] = encode_texts(encoders[0], [text])
        seconds = time.process_time() - start_time
        assert length > 20_000 or ids == encoders[1](text)
        return seconds

    baseline_seconds = time_encoding(20_000)
    assert time_encoding(200_000) < 30 * baseline_seconds


def test_cache_eviction_does_not_change_results(monkeypatch, prose, plain_ids):
    monkeypatch.setattr(tokenizing, "MEMO_SLOTS", 50)
    tokenizer = tokenizing.BatchTokenizer(resolve_vocabulary_path(queries.TOKENIZER))
    for row in prose[:20]:
        assert encode_texts(tokenizer, [row["text"]]) == [plain_ids(row["text"])]


def test_other_pre_tokenizers_fall_back_to_whole_text_encoding():
    vocab_path = resolve_vocabulary_path("word_bpe_49k.json")
    batch = EDGE_CASE_TEXTS[1:8]
    expected = Tokenizer.from_file(vocab_path).encode_batch(
        batch, add_special_tokens=False
    )
    assert encode_texts(tokenizing.BatchTokenizer(vocab_path), batch) == [
        encoding.ids for encoding in expected
    ]


def test_slices_cover_batch_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    batch = pa.array(["skipped", "ab", "", "c", "a long one", "d", ""])[1:]
    chunks = [batch[batch_slice].to_pylist() for batch_slice in batches.slices(batch)]
    assert chunks == [["ab", "", "c", "a long one"], ["d", ""]]


def test_round_trip_handles_duplicates_nulls_extra_columns_and_empty_input(
    spark, ranks_file
):
    docs_df = with_clashing_columns(
        make_df(spark, TEXTS_SCHEMA, [(None, None), (1, "é"), (1, "é")])
    )
    round_trip = bpe.decode(bpe.encode("text", ranks_file), ranks_file)
    assert rows(docs_df.select("doc_id", round_trip)) == [
        (None, b""),
        *[(1, "é".encode())] * 2,
    ]
    assert rows(docs_df.limit(0).select(round_trip)) == []
    invalid_utf8_df = docs_df.limit(1).withColumn(
        "text", F.lit(b"a\xff").cast("string")
    )
    assert rows(invalid_utf8_df.select(round_trip)) == [("a\ufffd".encode(),)]


@pytest.mark.parametrize("ids", [[1, 60_000], [-1], [None]])
def test_decode_rejects_invalid_ids_and_treats_null_array_as_empty(
    spark, ranks_file, ids
):
    decoded = bpe.decode("ids", ranks_file)
    assert rows(make_df(spark, "ids array<int>", [(None,)]).select(decoded)) == [(b"",)]
    with pytest.raises(PythonException, match="an id is null or not in"):
        make_df(spark, "ids array<int>", [(ids,)]).select(decoded).collect()
