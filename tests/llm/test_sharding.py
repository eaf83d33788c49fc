import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.errors import DataError
from footfall.llm import queries
from footfall.llm.sharding import (
    CommunicationMatrix,
    even_split,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import make_df, rows, settings
from tests.llm.corpus import TEXTS_SCHEMA, with_clashing_columns


def test_matrix_distribution_matches_uniform_permutations():
    sent = np.array([3, 0, 1, 2])
    received = np.array([2, 3, 1])
    sources, targets = (
        np.repeat(np.arange(len(sums)), sums) for sums in (sent, received)
    )
    exact_counts = Counter(
        tuple(np.bincount(3 * sources + order, minlength=12))
        for order in permutations(targets)
    )
    matrices = (CommunicationMatrix(sent, received, seed) for seed in range(1_500))
    observed = Counter(
        tuple(np.concatenate([matrix.row(n) for n in range(4)])) for matrix in matrices
    )
    assert observed.keys() == exact_counts.keys()
    expected = {
        matrix: 1_500 * count / exact_counts.total()
        for matrix, count in exact_counts.items()
    }
    chi_squared = sum(
        (observed[matrix] - count) ** 2 / count for matrix, count in expected.items()
    )
    assert chi_squared < 3 * len(exact_counts)


def test_marginal_sums_are_exact_for_a_trillion_rows():
    sent = np.array([10**12 // 3, *[10**12 // 60] * 40])
    matrix = CommunicationMatrix(sent, even_split(sent.sum(), 1_000), seed=1)
    sampled_counts = np.array([matrix.row(source) for source in range(len(sent))])
    assert np.array_equal(sampled_counts.sum(axis=1), sent)
    assert np.array_equal(sampled_counts.sum(axis=0), matrix.received)


def test_assigns_each_document_one_slot_in_balanced_shards(spark, corpus_dir, texts):
    actual = rows(queries.shuffled_shards(spark, corpus_dir))
    encoded = sorted((doc_id, (text or "").encode()) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert [row[:4] for row in actual] == expected
    expected_assignments = [(i % 24, i // 24, None) for i in range(len(texts))]
    assert sorted(row[4:] for row in actual) == sorted(expected_assignments)


def test_shuffle_is_random_reproducible_and_balanced_across_partitions(
    spark, tmp_path, capsys
):
    numbers_df = spark.range(0, 8_000, numPartitions=1).union(
        spark.range(8_000, 24_000, 1, 6)
    )
    numbers_df.write.parquet(str(tmp_path / "numbers"))
    numbers_df = spark.read.parquet(str(tmp_path / "numbers"))
    sharded_df = shuffle_into_shards(numbers_df, 2, stored=True)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1

    actual = np.array(
        rows(sharded_df.select("shard", "slot", "id", F.spark_partition_id()))
    )
    shuffled_ids = actual[:, 2]
    assert abs(np.corrcoef(shuffled_ids, np.arange(24_000))[0, 1]) < 0.03
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.03
    assert np.bincount(actual[:, 3]).tolist() == [3_000] * 8
    assignments = rows(sharded_df)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert rows(shuffle_into_shards(numbers_df, 2, stored=True)) == assignments
    assert rows(shuffle_into_shards(numbers_df, 2, seed=1, stored=True)) != assignments
    with pytest.raises(DataError, match="whole table"):
        shuffle_into_shards(numbers_df.filter("id % 2 = 1"), 2, stored=True)


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(101).distinct(), 2), str(tmp_path / "shards")
    )
    for shard, size in enumerate([51, 50]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


@pytest.mark.parametrize("docs", [[], [(None, None), (1, "copy"), (1, "copy")]])
def test_preserves_columns_of_edge_case_rows(spark, docs):
    docs_df = with_clashing_columns(make_df(spark, TEXTS_SCHEMA, docs)).withColumn(
        "source", F.lit("web")
    )
    sharded_df = shuffle_into_shards(docs_df.withColumn("shard", F.lit("old")), 5)
    assert rows(sharded_df.drop("shard", "slot")) == rows(docs_df)
    assert rows(sharded_df, "shard", "slot") == [
        (shard, 0) for shard in range(len(docs))
    ]
