"""Quality filtering with rule-based checks and a calibrated classifier on hashed n-grams.

The classifier's features are the relative frequencies of word unigrams, word bigrams and character
n-grams. Its margin is therefore a mean of weights, computed once per distinct word in a batch.
Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Batches,
    flatten_lists,
    list_array,
    map_batches,
    map_column,
    lengths_to_offsets,
    slices,
    segment_sum,
    text_or_empty,
)
from footfall.llm.logistic import SparseRows, fit_calibrated, sigmoid
from footfall.llm.sampling import bounded_sample
from footfall.llm.words import WordCodePoints, Words, chain_hashes, factorize_keys

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
SYMBOLS = "[#*$%&|<>]"

N_FEATURES = 1 << 18
CHARACTER_ORDERS = (1, 2, 3)
MAX_TRAINING_ROWS = 3_000

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ASSESSMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(COUNT_FIELDS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "probability": pa.float64(),
    }
)
_EXAMPLE_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "good": pa.bool_(),
        "base_failed": pa.bool_(),
        "features": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
    }
)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    codes = lines.flatten().filter(is_nonblank).dictionary_encode().indices.to_numpy()
    row_indices = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy())
    keys = np.sort(
        row_indices[is_nonblank.to_numpy(zero_copy_only=False)] << 32 | codes
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    N-grams are extended one word at a time and pruned once they are unique within their text.
    """
    starts = np.arange(len(words.codes))
    ngram_ids = words.owners
    for offset in range(3):
        in_bounds = starts + offset < words.offsets[words.owners[starts] + 1]
        starts = starts[in_bounds]
        next_words = words.codes[starts + offset]
        ngram_ids = factorize_keys(
            ngram_ids[in_bounds] * len(words.vocabulary) + next_words
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return segment_sum(covered, words.offsets)


def _evaluate_base_rules(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sum(vocab_values.to_numpy().take(words.codes), words.offsets)

    n_words = np.diff(words.offsets)
    n_repeated = _count_repeated_words(words)
    return {
        "n_words": n_words,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeated,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
    }


class _FeatureGroup(NamedTuple):
    """Hashed features of one type. Word i of the batch has ``features[offsets[u]:offsets[u + 1]]``,
    where u is ``units[i]``."""

    features: np.ndarray
    offsets: np.ndarray
    units: np.ndarray


def _extract_feature_groups(words: Words) -> Iterator[_FeatureGroup]:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes & N_FEATURES - 1).view(np.int64)

    code_points = WordCodePoints(words.vocabulary)
    for ngrams, offsets in code_points.ngrams(CHARACTER_ORDERS):
        yield _FeatureGroup(to_buckets(ngrams), offsets, words.codes)

    vocab_hashes = code_points.hashes()
    yield _FeatureGroup(
        to_buckets(vocab_hashes), np.arange(len(vocab_hashes) + 1), words.codes
    )

    hashes = vocab_hashes.take(words.codes)
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    prev_hashes[words.offsets] = 0
    indices = np.arange(len(prev_hashes))
    yield _FeatureGroup(
        to_buckets(chain_hashes(prev_hashes[:-1], hashes + 1)), indices, indices[:-1]
    )


def _build_sparse_vector(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's feature indices and values, normalized to sum to one per feature group."""
    features, values = [], []
    for group in _extract_feature_groups(words):
        counts = np.bincount(group.units).repeat(np.diff(group.offsets))
        features.append(group.features)
        values.append(counts / max(counts.sum(), 1))
    unique_features, inverse = np.unique(np.concatenate(features), return_inverse=True)
    return unique_features.astype(np.int32), np.bincount(
        inverse, np.concatenate(values)
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression that predicts the calibrated probability that a text is high quality."""

    weights: np.ndarray
    bias: float
    min_probability: float = MIN_PROBABILITY

    def probabilities(self, words: Words) -> np.ndarray:
        margins = np.full(len(words.offsets) - 1, self.bias)
        for features, offsets, units in _extract_feature_groups(words):
            weight_sums = segment_sum(
                self.weights.take(features).astype(np.float64), offsets
            )
            n_features = segment_sum(np.diff(offsets).take(units), words.offsets)
            margins += segment_sum(weight_sums.take(units), words.offsets) / np.maximum(
                n_features, 1
            )
        return sigmoid(margins)

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return an ``ASSESSMENT_TYPE`` struct for each text; see :func:`assess_quality`."""
        words = Words(texts)
        rule_results = _evaluate_base_rules(texts, words)
        probabilities = self.probabilities(words)
        passed = ~rule_results["base_failed"] & (probabilities >= self.min_probability)
        return pa.StructArray.from_arrays(
            [*rule_results.values(), passed, probabilities], type=ASSESSMENT_TYPE
        )


def _featurize(batches: Batches) -> Batches:
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in slices(input_batch["text"])
    ):
        texts = batch["text"]
        vectors = [
            _build_sparse_vector(Words(texts[row : row + 1]))
            for row in range(len(texts))
        ]
        offsets = lengths_to_offsets([len(features) for features, _ in vectors])
        sparse_columns = (
            list_array(np.concatenate(arrays), offsets)
            for arrays in zip(*vectors, strict=True)
        )
        base_failed = _evaluate_base_rules(texts, Words(texts))["base_failed"]
        yield pa.record_batch(
            [batch["lot"], batch["good"], base_failed, *sparse_columns], _EXAMPLE_SCHEMA
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    min_probability: float = MIN_PROBABILITY,
) -> QualityModel:
    """Fit a model on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``, where 1 is good.

    At most ``max_training_rows`` labelled documents are sampled by doc_id hash, and only their
    feature vectors are collected to the driver. Null labels, ids and texts are dropped. Duplicate
    doc_ids resolve to the minimum label and the minimum text. Without labels, every text gets a
    probability of 0.5, so filtering depends only on the base rules.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") > 0).alias("good"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = bounded_sample(matched_labels, "doc_id", max_training_rows)
    training_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .groupBy("doc_id", "good")
        .agg(
            text_or_empty(F.min("text")).alias("text"),
            F.xxhash64("doc_id").alias("lot"),
        )
    )
    examples = (
        map_batches(training_docs, _featurize, _EXAMPLE_SCHEMA).toArrow().sort_by("lot")
    )
    features, offsets = flatten_lists(examples["features"].combine_chunks())
    values, _ = flatten_lists(examples["values"].combine_chunks())
    is_good, base_failed = (
        examples[name].to_numpy().astype(bool) for name in ("good", "base_failed")
    )
    model_params = fit_calibrated(
        SparseRows(features, values, offsets), is_good, ~base_failed, N_FEATURES
    )
    return QualityModel(*model_params, min_probability)


def assess_quality(text: Column | str, model: QualityModel) -> Column:
    """Return a struct of quality metrics and flags for the full text.

    ``word_chars`` counts code points in words, ``n_symbols`` counts matches of ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated trigram. A null or empty text has no words.

    ``base_failed`` flags texts with fewer than 50 words or with over half of their words repeated.
    Any other text is ``kept`` if its ``probability`` is at least the model's threshold.
    """
    return map_column(text_or_empty(text), model.assess, ASSESSMENT_TYPE)


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows flagged ``kept``, with all columns. Duplicate rows get the same result."""
    return docs.filter(assess_quality("text", model).kept)
