from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import quality, queries
from footfall.llm.quality import (
    QualityModel,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)
from footfall.llm.words import Words
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    EDGE_CASE_TEXT_STRATEGY,
    deterministic_settings,
    with_clashing_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
ZERO_WEIGHT_MODEL = QualityModel(np.zeros(quality.N_FEATURES), 0.0)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_distinct_words(n_words):
    return " ".join(f"w{i}" for i in range(n_words))


@deterministic_settings
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text("ab  \n", max_size=60), max_size=6))
def test_counts_match_reference_implementation(batch):
    actual = ZERO_WEIGHT_MODEL.assess(pa.array(batch, pa.string())).to_pylist()
    assert [tuple(row.values())[:6] for row in actual] == list(map(plain_counts, batch))


def test_rule_and_probability_thresholds_are_inclusive():
    batch = [
        make_distinct_words(n) + " x" * n_repeats
        for n, n_repeats in [(49, 0), (25, 25), (25, 26)]
    ]
    assert ZERO_WEIGHT_MODEL.assess(pa.array(batch)).field("kept").to_pylist() == [
        False,
        True,
        False,
    ]


def test_computes_quality_metrics_for_every_corpus_document(spark, corpus_dir, texts):
    actual = rows(queries.document_quality(spark, corpus_dir))
    assert [row[:7] for row in actual] == [
        (doc_id, *plain_counts(texts[doc_id])) for doc_id in sorted(texts)
    ]
    assert all(
        kept == (not failed and probability >= 0.5)
        for *_, failed, kept, probability in actual
    )


def test_predicts_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_training_rows=400
    )
    held_out_df = docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    scored_df = held_out_df.select(
        "quality", assess_quality("text", model).alias("verdict")
    )
    confusion_matrix = Counter(
        rows(scored_df.filter("NOT verdict.base_failed"), "quality", "verdict.kept")
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_probabilities_are_calibrated_on_noisy_labels(spark):
    rng = Random(0)
    positive_rates = {"abcde": 0.85, "vwxyz": 0.3}

    def generate_text(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(60))

    doc_alphabets = list(enumerate(rng.choices(list(positive_rates), k=1_000)))
    docs_df = make_df(
        spark,
        TEXTS_SCHEMA,
        [(n, generate_text(alphabet)) for n, alphabet in doc_alphabets],
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [
            (n, int(rng.random() < positive_rates[alphabet]))
            for n, alphabet in doc_alphabets
        ],
    )
    model = fit_quality_model(docs_df, labels_df)
    for alphabet, rate in positive_rates.items():
        probabilities = model.probabilities(
            Words(pa.array([generate_text(alphabet) for _ in range(100)]))
        )
        assert probabilities.mean() == pytest.approx(rate, abs=0.05)


@pytest.mark.parametrize(
    ("labels", "chance"),
    [
        ([], 1 / 2),
        ([(1, None), (None, 0), (2, 0), (99, 0)], 1 / 2),
        ([(1, 1), (1, 1)], 2 / 3),
        ([(1, 1), (1, 0)], 1 / 3),
    ],
)
def test_handles_edge_case_labels_and_rows(spark, labels, chance):
    valid_docs = [
        (None, make_distinct_words(50)),
        (1, make_distinct_words(60)),
        (1, make_distinct_words(60)),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, TEXTS_SCHEMA, [*valid_docs, (2, None), (3, "")])
    )
    model = fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert model.probabilities(Words(pa.array(["any"]))) == pytest.approx([chance])
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == (valid_docs if chance >= 0.5 else [])
