"""Turn raw documents into packed training sequences, persisting the output of each stage.

This module belongs to :mod:`footfall.llm`. The three filters preserve their input columns, and
every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import language, packing, quality, simhash
from footfall.llm.queries import pack_documents, read_corpus_table
from footfall.operators.lineage import snapshot


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by a classifier fit on the labels."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs, labels))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the corpus languages.

    The languages are learned from the documents' own labels. A document with a null or incorrect
    label is kept if its text is recognised.
    """
    return language.filter_known_languages(docs, language.fit_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each group of near-duplicates to a single row with the lowest doc_id.

    Null texts and texts with no words form one group. All rows with a null doc_id are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each document chunk with its position and token ids.

    Token ids are little-endian 32-bit integers. A null or empty text becomes a single end token,
    and a long text is split into several chunks.
    """
    return packing.unpack_pieces(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a dataset's documents, snapshotting each to Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs
