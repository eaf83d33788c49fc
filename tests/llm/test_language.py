import zlib
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.language import (
    fit_language_filters,
    filter_known_languages,
    predict_language,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import with_clashing_columns

LABELLED_SCHEMA = "text string, lang string"


def make_random_text(alphabet, n_words, seed=0):
    rng = Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(n_words))


def identify_languages(filters, *texts):
    return [
        tuple(prediction.values())
        for prediction in filters.identify(pa.array(texts)).to_pylist()
    ]


def test_language_accuracy_on_held_out_documents(spark, data_root):
    predictions = queries.document_languages(spark, f"{data_root}/sf0.01").toPandas()
    predictions = predictions.merge(
        pd.read_parquet(f"{data_root}/sf0.01/documents.parquet")
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.99


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir, texts):
    predictions = rows(queries.document_languages(spark, corpus_dir))
    assert [row[0] for row in predictions] == sorted(texts)
    for doc_id, _, language, score in predictions:
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert language in (("de", "en", "es", "fr") if has_letter else ("und",))
        assert 0 <= score <= has_letter


def test_supports_multibyte_masks_and_scores_entire_text(spark):
    alphabets = {
        f"l{n:02}": [chr(0x4E00 + 3 * n + k) for k in range(3)] for n in range(20)
    }
    labelled = [
        (make_random_text(alphabet, 500), name) for name, alphabet in alphabets.items()
    ]
    filters = fit_language_filters(make_df(spark, LABELLED_SCHEMA, labelled))
    unseen_texts = (
        make_random_text(alphabet, 5, seed=1) for alphabet in alphabets.values()
    )
    assert [
        language for language, _ in identify_languages(filters, *unseen_texts)
    ] == list(alphabets)

    mixed_text = f"{make_random_text(alphabets['l00'], 10_000)} {make_random_text(alphabets['l19'], 30_000)}"
    assert identify_languages(filters, mixed_text) == [
        ("l19", pytest.approx(0.75, abs=0.01))
    ]


def test_scores_correct_for_false_positives_in_saturated_bloom_filter(spark):
    labelled = [
        (make_random_text("abcdefghijklm", 250), "crowded"),
        (make_random_text("yz", 200), "sparse"),
    ]
    filters = fit_language_filters(
        make_df(spark, LABELLED_SCHEMA, labelled), cell_bits=12
    )
    assert filters.false_positive_rates[0] > 0.5

    unknown_lang_text = make_random_text("αβγδεζηθικλμνξοπ", 3_000)
    assert filters.shares(pa.array([unknown_lang_text])) == pytest.approx(
        np.zeros((1, 2)), abs=0.06
    )
    mixed_text = f"{unknown_lang_text} {make_random_text('yz', 1_000, seed=1)}"
    assert identify_languages(filters, mixed_text) == [
        ("sparse", pytest.approx(0.25, abs=0.03))
    ]


@pytest.mark.parametrize("n_docs", [100, 1_200])
def test_large_alphabet_language_is_retained_regardless_of_corpus_size(spark, n_docs):
    # Synthetic texts without spaces, 1,500 n-grams each: 150,000 or 1.8 million n-grams in total.
    rng = Random(0)
    alphabet = [chr(0x4E00 + n) for n in range(3_000)]
    words = ["".join(rng.choices(alphabet, k=2)) for _ in range(20_000)]
    zipf_cum_weights = np.cumsum(1 / np.arange(1, len(words) + 1)).tolist()
    texts = [
        "".join(rng.choices(words, cum_weights=zipf_cum_weights, k=250))
        for _ in range(n_docs)
    ]
    unknown_lang_text = make_random_text("αβγδεζηθικλμνξοπ", 300)
    docs_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [*((text, "zh") for text in texts), (unknown_lang_text, None)],
    )

    filters = fit_language_filters(docs_df)
    counts_df = filter_known_languages(docs_df, filters).groupBy("lang").count()
    assert rows(counts_df) == [("zh", n_docs)]
    assert filters.shares(pa.array(texts)).min() == pytest.approx(1)
    assert filters.false_positive_rates.max() < 0.035


def test_edge_case_rows_tie_breaking_and_filtering(spark):
    labelled = [
        ("abc abd", "b"),
        ("abc abd", "b"),
        ("abc abd", "a"),
        (None, "c"),
        ("12", "d"),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, LABELLED_SCHEMA, [*labelled, ("ABC!", None), ("xyz", None)])
    )
    filters = fit_language_filters(docs_df)
    assert filters.languages == ("b", "a")
    assert identify_languages(filters, "abc", "xyz", "") == [
        ("b", 1.0),
        ("b", 0.0),
        ("und", 0.0),
    ]

    filtered_df = filter_known_languages(docs_df, filters)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "text") == [("ABC!",), *[("abc abd",)] * 3]


def test_empty_training_set_predicts_undetermined_and_only_drops_texts_without_letters(
    spark,
):
    docs_df = make_df(
        spark, LABELLED_SCHEMA, [("abc", None), ("12", None), (None, None)]
    )
    filters = fit_language_filters(docs_df.limit(0))
    assert (
        rows(docs_df.select(predict_language("text", filters).lang)) == [("und",)] * 3
    )
    assert rows(filter_known_languages(docs_df, filters)) == [("abc", None)]
