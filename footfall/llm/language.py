"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
bit-sliced: a cell holds one bit per language, so the AND of an n-gram's cells is the bitmask of all
languages that contain it. The predicted language is the one with the most hits, after correcting
for its filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.errors import DataError
from footfall.llm.batches import (
    Batches,
    map_batches,
    map_column,
    slices,
    segment_sum,
    text_or_empty,
)
from footfall.llm.words import WordCodePoints, Words
from footfall.operators.lineage import snapshot

UNDETERMINED = "und"
ORDERS = (3, 4, 5)
N_HASHES = 3

# The filters use one byte per cell for every eight languages.
MAX_LANGUAGES = 256

# Filters are sized for the language with the most n-grams, capping false positives at about 3%.
CELLS_PER_NGRAM = 8
MIN_CELL_BITS = 21

# A text is rejected if its top language matches less than this fraction of its n-grams.
MIN_SCORE = 0.3

PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})

_NGRAM_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "ngram": pa.int64(), "n": pa.int64()}
)
_LOW_32_BITS_MASK = (1 << 32) - 1
_MAX_BUFFERED_COUNTS = 1 << 20


def _ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the lowercased vocabulary's n-grams, treating all but letters and marks as spaces."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{M}]+", " "
    )
    return WordCodePoints(pc.ascii_trim_whitespace(letters)).ngrams(ORDERS)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit i of a cell belongs to language i, most frequent first."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bitmask of matching languages for each hashed n-gram."""
        low = (ngrams & _LOW_32_BITS_MASK).view(np.int64)
        high = (ngrams >> 32).view(np.int64)
        cell_indices = ((low + i * high) & len(self.cells) - 1 for i in range(N_HASHES))
        return np.bitwise_and.reduce(
            [self.cells.take(indices, axis=0) for indices in cell_indices]
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that occur in each language."""
        words = Words(texts)
        counts = np.zeros((len(self.languages) + 1, len(words.vocabulary)), np.int64)
        for ngrams, offsets in _ngrams(words):
            masks = self.masks(ngrams)
            counts[-1] += np.diff(offsets)
            for index in range(len(self.languages)):
                counts[index] += segment_sum(
                    masks[:, index // 8] >> index % 8 & 1, offsets
                )
        *hits, n_ngrams = (
            segment_sum(row.take(words.codes), words.offsets) for row in counts
        )
        fp_rates = self.false_positive_rates
        hit_rates = np.transpose(hits / np.maximum(n_ngrams, 1))
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a ``PREDICTION_TYPE`` struct for each text; see :func:`predict_language`."""
        best = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            shares = self.shares(texts)[has_letter]
            best[has_letter], scores[has_letter] = shares.argmax(axis=1), shares.max(
                axis=1
            )
        names = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], type=PREDICTION_TYPE
        )


def _merge_ngram_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by("ngram", use_threads=False)
    return grouped.aggregate([("n", "sum")]).rename_columns(["ngram", "n"])


def _count_ngrams(batches: Batches) -> Batches:
    """Count n-grams by language, flushing partial counts whenever the task's buffer is full."""
    buffer: dict[str, pa.Table] = {}

    def flush() -> Batches:
        while buffer:
            language, counts = buffer.popitem()
            yield from counts.add_column(
                0, "lang", pa.repeat(language, len(counts))
            ).to_batches()

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slices(texts):
                words = Words(texts[chunk])
                freqs = np.bincount(words.codes)
                counts = [
                    pa.table(
                        {
                            "ngram": ngrams.view(np.int64),
                            "n": freqs.repeat(np.diff(offsets)),
                        }
                    )
                    for ngrams, offsets in _ngrams(words)
                ]
                buffer[language] = _merge_ngram_counts(
                    [*counts, buffer.get(language, counts[0][:0])]
                )
                if sum(map(len, buffer.values())) > _MAX_BUFFERED_COUNTS:
                    yield from flush()
    yield from flush()


def fit_language_filters(
    docs: DataFrame, cell_bits: int | None = None, min_relative_share: float = 0.2
) -> LanguageFilters:
    """Build the filters from every row of ``docs (text, lang)`` that has a lang and a letter.

    An n-gram, however rare, is added to a language's filter if its relative frequency there is at
    least ``min_relative_share`` times that in any other language. This excludes quotations and
    mislabelled text. Only the ``2 ** cell_bits`` cells are collected to the driver; by default they
    are sized from the distinct n-gram count. Input rows are not deduplicated.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    partial_counts = map_batches(labelled, _count_ngrams, _NGRAM_COUNTS_SCHEMA)
    counts = snapshot(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    lang_counts = (
        counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang")
    )
    totals = dict(lang_counts.take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise DataError(f"there are more than {MAX_LANGUAGES} languages")
    if not totals:
        return LanguageFilters((), np.zeros((1, 0), np.uint8), np.zeros(0))

    lang_index = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    share = F.col("n") / F.get(
        F.lit([float(total) for total in totals.values()]), lang_index
    )
    threshold = min_relative_share * F.max("share").over(Window.partitionBy("ngram"))
    members = snapshot(
        counts.select("ngram", lang_index.alias("language"), share.alias("share"))
        .withColumn("floor", threshold)
        .filter("share >= floor")
        .select("language", "ngram")
    )
    if cell_bits is None:
        [(max_ngrams,)] = (
            members.groupBy("language").count().agg(F.max("count")).collect()
        )
        cell_bits = max(
            (CELLS_PER_NGRAM * (max_ngrams or 0)).bit_length(), MIN_CELL_BITS
        )

    low = F.col("ngram").bitwiseAND(_LOW_32_BITS_MASK)
    high = F.shiftrightunsigned("ngram", 32)
    cell_indices = [(low + i * high) % (1 << cell_bits) for i in range(N_HASHES)]
    set_bits = (
        members.select("language", F.explode(F.array(*cell_indices)).alias("cell"))
        .groupBy("language", F.shiftright("cell", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(cell % 64)))"))
        .toArrow()
    )
    language, word, bits = (column.to_numpy() for column in set_bits.columns)
    filters = np.zeros((len(totals), 1 << cell_bits - 6), "<i8")
    filters[language, word] = bits

    cells = np.zeros((1 << cell_bits, -(-len(totals) // 8)), np.uint8)
    for position, bloom_filter in enumerate(filters.view(np.uint8)):
        cells[:, position // 8] |= (
            np.unpackbits(bloom_filter, bitorder="little") << position % 8
        )
    fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / len(cells)
    return LanguageFilters(tuple(totals), cells, fill_ratios**N_HASHES)


def predict_language(text: Column | str, filters: LanguageFilters) -> Column:
    """Predict ``(lang, score)`` for a whole text; the score is the fraction of matching n-grams.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the filters contain no
    languages. Ties are broken in favour of the language with the most training text.
    """
    return map_column(text_or_empty(text), filters.identify, PREDICTION_TYPE)


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text is in one of the fitted languages, preserving all columns.

    If the filters contain no languages, only rows whose text has no letters are dropped.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(predict_language("text", filters).score >= min_score)
