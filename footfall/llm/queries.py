"""Queries that run each corpus operator on a full dataset, replacing large outputs with digests.

A dataset is a folder with ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    bpe,
    derivatives,
    language,
    main_text,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    token_store,
    warc,
)
from footfall.llm.tokenizing import count_token_ids, token_ids, resolve_vocabulary_path
from footfall.operators.lineage import new_scratch_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 1
STORED_END_ID = 2
N_SHARDS = 24
N_NEIGHBOURS = 20
QUERY_STRIDE = 20

# Per-document overhead in a shard, excluding the text.
RECORD_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one Parquet table from a dataset."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document. Return token counts and digests of ids and decoded bytes."""
    ranks_path = resolve_vocabulary_path(MULTILINGUAL_RANKS)
    docs = read_corpus_table(spark, data_dir, "documents")
    round_trips = docs.select(
        "doc_id", bpe.round_trip("text", ranks_path).alias("both")
    )
    round_trips = round_trips.select("doc_id", "both.*")
    return round_trips.select(
        "doc_id",
        count_token_ids(round_trips, "ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(vectors, query_vectors, N_NEIGHBOURS)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents, append the end token to each, and pack them into training sequences."""
    ids = token_ids(
        "text", resolve_vocabulary_path(TOKENIZER), PACKED_END_ID, as_bytes=True
    )
    return packing.pack_sequences(
        docs.select("doc_id", ids.alias("ids")), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed sequences."""
    pieces = packing.unpack_pieces(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    )
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shard files with equal row counts and summarize each written row."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = sharding.shuffle_into_shards(docs, N_SHARDS, stored=True)
    folder = new_scratch_folder(spark, "shards")
    sharding.write_shards(sharded, folder)

    text = F.coalesce("text", F.lit("")).cast("binary")
    written_docs = spark.read.schema(sharded.schema).parquet(folder)
    return written_docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on a sample of the pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = main_text.main_text("html", main_text.fit_block_labeller(pages))
    articles = pages.select("page_id", "url", text.alias("text"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a range-coded token store, then read back and summarize each row."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = new_scratch_folder(spark, "tokens")
    token_store.write_token_store(
        docs, folder, resolve_vocabulary_path(TOKENIZER), STORED_END_ID
    )
    stored_docs = token_store.read_token_store(spark, folder, as_bytes=True)
    n_tokens = count_token_ids(stored_docs, "ids").alias("n_tokens")
    return stored_docs.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum doc_id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    filters = language.fit_language_filters(docs.filter(~held_out))
    best_match = language.predict_language("text", filters).alias("best")
    predictions = docs.select("doc_id", held_out.alias("held_out"), best_match)
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def archived_derivatives(records: DataFrame) -> DataFrame:
    """Write records derived from a crawl to WARC files and read them back."""
    spark = records.sparkSession
    paths = warc.write_warc(
        derivatives.derive_records(records), new_scratch_folder(spark, "derived")
    )
    return warc.read_warc(spark, paths, described=True).select(
        *warc.HEADER_COLUMNS,
        "digest_matches",
        F.col("block").cast("string").alias("content"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the classifier."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    assessments = docs.select(
        "doc_id", quality.assess_quality("text", model).alias("quality")
    )
    return assessments.select("doc_id", "quality.*")
