"""Main-text extraction from HTML pages by sequence labelling of their text blocks.

A bidirectional LSTM runs over all leaves of a page, so each is classified using the context
before and after it (based on Leonhardt et al., WWW 2020). Extraction is a column function and
requires no shuffle.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import bilstm
from footfall.llm.batches import map_column, lengths_to_offsets, text_or_empty
from footfall.llm.html_blocks import Element, Leaf, Page, read_page
from footfall.llm.logistic import SparseRows
from footfall.llm.page_examples import (
    SELECTOR_GROUPS,
    BOILERPLATE_PHRASES,
    Example,
    generate_example,
    labelled_by_markup,
    telling_paths,
)
from footfall.llm.sampling import bounded_sample
from footfall.llm.words import WordCodePoints, Words

# Limits on the training sample: number of pages and size per page.
MAX_TRAINING_PAGES = 300
MAX_TRAINING_PAGE_BYTES = 256 << 10

_N_MEASURES = 11

# Pseudo-count added when averaging a leaf's words, so that a single word cannot dominate.
_BLANK_WORDS = 3


def _tree_steps_between(source: Element, target: Element) -> tuple[int, int]:
    """Count the steps up and down the DOM tree from ``source`` to ``target``."""
    up = down = 0
    while source is not target:
        if source.depth >= target.depth:
            source, up = source.parent, up + 1
        else:
            target, down = target.parent, down + 1
    return up, down


def _structural_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield dense features for each leaf, such as its size and position in the DOM tree."""
    total_chars = (
        sum(len(leaf.text) * (1 - leaf.link_share) for leaf in page.leaves) + 1
    )
    for prev_leaf, leaf in pairwise(page.leaves[:1] + page.leaves):
        parent = leaf.block.parent or leaf.block
        up, down = _tree_steps_between(prev_leaf.block, leaf.block)
        yield (
            math.log1p(len(leaf.text)) / 2 - 2,
            leaf.link_share,
            leaf.text.endswith((".", "!", "?", "。")),
            len(leaf.text) > 8 and (page.title or "").startswith(leaf.text),
            leaf.block.n_chars / total_chars,
            parent.n_chars / total_chars,
            (parent.parent or parent).n_chars / total_chars,
            parent.depth == 0,
            max(up, down) <= 1,
            min(up, 6) / 3,
            min(down, 6) / 3,
        )


@lru_cache(maxsize=4096)
def _path_buckets(path: frozenset[str], block_tag: str) -> list[int]:
    groups = [
        name for name, group in SELECTOR_GROUPS.items() if not path.isdisjoint(group)
    ]
    features = (*path, f"<{block_tag}>", *(f"({name})" for name in groups), str(groups))
    return sorted(
        zlib.crc32(feature.encode()) % bilstm.PATH_BUCKETS for feature in features
    )


def leaf_sequences(pages: Sequence[Page]) -> bilstm.Sequences:
    """Encode pages as sequences of leaf features for the BiLSTM."""
    leaves: list[Leaf] = [leaf for page in pages for leaf in page.leaves]
    block_tags = (leaf.block.tag for leaf in leaves)
    paths = list(
        map(_path_buckets, chain.from_iterable(map(telling_paths, pages)), block_tags)
    )
    path_ids = np.fromiter(chain.from_iterable(paths), np.int32)

    words = Words(
        pc.utf8_lower(pa.array([leaf.text for leaf in leaves], pa.large_string()))
    )
    buckets = (WordCodePoints(words.vocabulary).hashes() % bilstm.WORD_BUCKETS).astype(
        np.int32
    )
    word_weights = (1 / (np.diff(words.offsets) + _BLANK_WORDS)[words.owners]).astype(
        np.float32
    )

    structural = np.array(
        list(chain.from_iterable(map(_structural_features, pages))), np.float32
    )
    return bilstm.Sequences(
        SparseRows(
            path_ids,
            np.ones(len(path_ids), np.float32),
            lengths_to_offsets(list(map(len, paths))),
        ),
        SparseRows(buckets.take(words.codes), word_weights, words.offsets),
        structural.reshape(-1, _N_MEASURES),
        lengths_to_offsets([len(page.leaves) for page in pages]),
    )


@dataclass(frozen=True)
class BlockLabeller:
    """A trained BiLSTM that classifies text blocks as article content or boilerplate."""

    weights: bilstm.Weights

    @classmethod
    def train(cls, examples: Sequence[Example], n_steps: int = 600) -> "BlockLabeller":
        """Train on pages with one label per leaf."""
        pages, labels = zip(*examples, strict=True)
        targets = np.fromiter(chain.from_iterable(labels), np.float32)
        return cls(bilstm.train(leaf_sequences(pages), targets, n_steps))

    def label(self, pages: Sequence[Page]) -> list[list[bool]]:
        """Predict which leaves of each page belong to the article."""
        sequences = leaf_sequences(pages)
        predictions = (bilstm.forward(self.weights, sequences)[0] > 0).tolist()
        return [predictions[start:end] for start, end in pairwise(sequences.offsets)]

    def extract(self, sources: pa.Array) -> pa.Array:
        """Extract the main text of each page; see :func:`main_text`."""
        pages = [read_page(source) for source in sources.to_pylist()]
        texts = [
            "\n".join(leaf.text for leaf in compress(page.leaves, labels))
            for page, labels in zip(pages, self.label(pages), strict=True)
        ]
        return pa.array(texts, pa.string())


def training_examples(sources: Sequence[str], n_layouts: int) -> list[Example]:
    """Return markup-labelled pages plus ``n_layouts`` synthetic ones built from all pages' text."""
    pages = list(map(read_page, sources))
    texts = [
        leaf.text for page in pages for leaf in page.leaves if leaf.link_share < 0.5
    ]
    texts += [phrases.replace("|", " ") for phrases in BOILERPLATE_PHRASES.values()]
    synthetic = (generate_example(texts, seed) for seed in range(n_layouts))
    return [*filter(None, map(labelled_by_markup, pages)), *synthetic]


def fit_block_labeller(
    pages: DataFrame,
    max_training_pages: int = MAX_TRAINING_PAGES,
    n_layouts: int = 2000,
) -> BlockLabeller:
    """Train on a hash-based sample of at most ``max_training_pages`` rows of ``pages (html)``.

    See :mod:`footfall.llm.page_examples` for how the labels are derived. If there are no pages,
    training uses only the synthetic layouts.
    """
    sources = pages.select(text_or_empty("html").alias("html"))
    eligible = sources.filter(
        F.octet_length("html").between(1, MAX_TRAINING_PAGE_BYTES)
    )
    sample = bounded_sample(
        eligible, "html", max_training_pages, pages.count()
    ).collect()
    return BlockLabeller.train(
        training_examples(sorted({row.html for row in sample}), n_layouts)
    )


def main_text(html: Column | str, labeller: BlockLabeller) -> Column:
    """Extract the article from a whole page of any size, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. A null or empty
    page, or one without an article, yields an empty string; a block with probability exactly 0.5 is
    excluded. Rows are processed independently, so duplicate rows, extra columns and empty tables
    need no special handling.
    """
    return map_column(text_or_empty(html), labeller.extract, pa.string())
