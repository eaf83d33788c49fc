"""Tests for Arrow batch sizing and caching in Python workers. All texts are synthetic."""

import pyarrow as pa

from footfall.llm import batches, tokenizing
from footfall.llm.queries import TOKENIZER
from tests.helpers import rows, settings

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 10_000


def long_texts(spark):
    spark.conf.unset(BATCH_BYTES_KEY)
    return spark.range(0, 2000, 1, 1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )


def get_batch_lengths(texts_df):
    def count_batch_rows(input_batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in input_batches)

    return [
        n
        for (n,) in rows(
            batches.map_batches(
                texts_df, count_batch_rows, pa.schema({"n": pa.int64()})
            )
        )
    ]


def test_map_batches_limits_batches_to_about_slice_bytes(spark):
    lengths = get_batch_lengths(long_texts(spark))
    assert sum(lengths) == 2000
    assert max(lengths) * TEXT_BYTES < 1.1 * batches.SLICE_BYTES


def test_map_column_slices_do_not_retain_large_buffers(spark):
    def get_buffer_size(texts):
        return pa.repeat(texts.get_total_buffer_size(), len(texts))

    buffer_sizes = rows(
        long_texts(spark).select(
            batches.map_column("text", get_buffer_size, pa.int64())
        )
    )
    assert len(buffer_sizes) == 2000
    assert max(buffer_sizes)[0] < 1.1 * batches.SLICE_BYTES


def test_respects_batch_size_from_session_config(spark):
    texts_df = long_texts(spark)
    with settings(spark, {BATCH_BYTES_KEY: "32m"}):
        assert get_batch_lengths(texts_df) == [2000]


def test_worker_caches_tokenizer_until_module_changes():
    vocab_path = tokenizing.resolve_vocabulary_path(TOKENIZER)
    batches._clear_caches_on_module_change("tokenizing")
    tokenizer = tokenizing.load_tokenizer(vocab_path)
    batches._clear_caches_on_module_change("tokenizing")
    assert tokenizing.load_tokenizer(vocab_path) is tokenizer
    batches._clear_caches_on_module_change("quality")
    assert tokenizing.load_tokenizer.cache_info().currsize == 0
