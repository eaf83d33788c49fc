from random import Random

import numpy as np

import corpus_pipeline
from footfall.llm import queries
from footfall.llm.sampling import bounded_sample
from footfall.operators.lineage import snapshot
from tests.helpers import make_df, rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns


def test_each_stage_drops_expected_documents(spark, corpus_dir, prose, plain_ids):
    labels = dict(
        rows(
            queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id", "quality"
        )
    )
    high_quality_docs = [
        row
        for row in prose
        if labels.get(row["doc_id"]) and len(row["text"].split()) >= 100
    ]
    longest_text = max((row["text"] for row in high_quality_docs), key=len)
    rng = Random(0)
    injected_texts = {
        1_000: "### ".join(longest_text.split()),
        1_001: " ".join("".join(rng.choices("αβγδεζηθ", k=5)) for _ in range(200)),
        1_002: longest_text,
        1_003: longest_text + " appended",
        **dict(enumerate(EDGE_CASE_TEXTS, start=2_000)),
    }
    docs = [tuple(row.values()) for row in [*prose, high_quality_docs[0]]]
    docs += [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, docs))

    def get_dropped_ids(stage):
        filtered_df = snapshot(stage(spark, docs_df, corpus_dir))
        assert filtered_df.columns == docs_df.columns
        return {row[0] for row in docs} - {
            doc_id for (doc_id,) in rows(filtered_df, "doc_id")
        }

    low_quality_ids, unknown_lang_ids, duplicate_ids = (
        get_dropped_ids(f) for _, f in corpus_pipeline.STAGES[:3]
    )
    assert low_quality_ids >= {1_000, 2_000, 2_001} and unknown_lang_ids >= {
        1_001,
        2_000,
        2_001,
    }
    assert duplicate_ids & injected_texts.keys() == {1_002, 1_003, 2_001, 2_002}
    assert (low_quality_ids | unknown_lang_ids).isdisjoint(
        row["doc_id"] for row in high_quality_docs
    )

    packed_df = corpus_pipeline.pack(spark, docs_df, corpus_dir)
    assert sum(n for (n,) in rows(packed_df, "length")) == sum(
        len(plain_ids(r[1])) + 1 for r in docs
    )


def test_pipeline_packs_complete_documents_and_drops_low_quality_and_duplicates(
    spark, corpus_dir, texts, plain_ids
):
    tokens_by_doc = {}
    for doc_id, _, ids in rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "start", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert tokens_by_doc == {
        doc_id: [*plain_ids(texts[doc_id]), 1] for doc_id in tokens_by_doc
    }
    assert len({texts[doc_id] for doc_id in tokens_by_doc}) == len(tokens_by_doc) > 130

    low_quality_df = queries.read_corpus_table(spark, corpus_dir, "labels").filter(
        "quality = 0"
    )
    assert tokens_by_doc.keys().isdisjoint(
        doc_id for (doc_id,) in rows(low_quality_df, "doc_id")
    )


def test_empty_dataset_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_corpus_table(spark, corpus_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (
        corpus_pipeline.run,
        queries.shuffled_shards,
        queries.document_languages,
    ):
        assert rows(query(spark, str(tmp_path))) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sample = rows(bounded_sample(df, "id", 50))
    assert len(sample) == 50
    assert rows(bounded_sample(df.repartition(3), "id", 50)) == sample
    assert bounded_sample(df.filter("id < 7"), "id", 50).count() == 7
