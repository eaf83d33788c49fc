"""Store a corpus as compressed token ids, in blocks that are verified and decoded independently.

A store is a folder of ``*.tokens`` files plus ``_manifest.json``. The manifest is written last and
lists the files and the token offset of each *part*, the output of one task. A file is a sequence of
blocks, each followed by ``SYNC_MARKER``, which makes it splittable across any number of tasks. A
block holds whole documents; all numbers are little-endian:

====================  =========================================================================
header                ``FTK2``, part (u32), token offset in the part (u64), token count (u32),
                      vocabulary size (u32), CRC-32 of the ids (u32), size of the index (u32)
index                 three zlib-compressed arrays with an entry per document: delta from the
                      previous doc_id (i64), token count (i64), 1 if the doc_id is null (i64)
ids                   the output of :mod:`footfall.llm.range_coder`
checksum              CRC-32 of all the above (u32)
====================  =========================================================================

Legacy ``FTK1`` blocks have the same layout but use the coder's earlier model. They remain readable.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import DataError, IncompleteLoadError
from footfall.llm import range_coder
from footfall.llm.batches import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    slices,
    text_or_empty,
)
from footfall.llm.record_files import read_records, write_records
from footfall.llm.tokenizing import TOKEN_IDS_TYPE, load_tokenizer, packed_ids
from footfall.storage import files

SYNC_MARKER = "\0e4b7a1c95d02f8361f7c\n"
MANIFEST = "_manifest.json"
BLOCK_IDS = 1 << 22

_MAGIC, _LEGACY_MAGIC = b"FTK2", b"FTK1"
_HEADER = struct.Struct("<4sIQIIII")
_BLOCK_SCHEMA = pa.schema({"block": pa.binary()})
_SIZE_SCHEMA = pa.schema({"part": pa.int64(), "n_ids": pa.int64()})


class Block(NamedTuple):
    """A block of consecutive documents. ``start`` is its token offset within the part."""

    part: int
    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")


def encode_block(block: Block) -> bytes:
    """Serialize a block to its on-disk format."""
    deltas = np.diff(block.doc_ids.fill_null(0).to_numpy(), prepend=0)
    is_null = block.doc_ids.is_null().to_numpy(zero_copy_only=False)
    index = zlib.compress(np.array([deltas, block.lengths, is_null], "<i8"))
    ids = np.ascontiguousarray(block.ids, "<i4")
    vocab_size = int(ids.max(initial=0)) + 1
    header = _HEADER.pack(
        _MAGIC,
        block.part,
        block.start,
        len(ids),
        vocab_size,
        zlib.crc32(ids),
        len(index),
    )
    content = header + index + range_coder.compress(ids, vocab_size)
    return content + _checksum(content)


def decode_block(data: bytes) -> Block:
    """Deserialize the output of :func:`encode_block`. Raise :class:`DataError` if it is corrupt."""
    content = data[:-4]
    if (
        not content.startswith((_MAGIC, _LEGACY_MAGIC))
        or _checksum(content) != data[-4:]
    ):
        raise DataError("a token block does not match its checksum")
    magic, part, start, n_ids, vocab_size, ids_crc, index_size = _HEADER.unpack_from(
        content
    )
    index_end = _HEADER.size + index_size
    index = np.frombuffer(zlib.decompress(content[_HEADER.size : index_end]), "<i8")
    deltas, lengths, is_null = index.reshape(3, -1)
    ids = range_coder.decompress(
        content[index_end:], n_ids, vocab_size, magic == _LEGACY_MAGIC
    )
    if zlib.crc32(np.ascontiguousarray(ids, "<i4")) != ids_crc:
        raise DataError("the ids of a token block do not match their checksum")
    return Block(
        part, start, pa.array(np.cumsum(deltas), mask=is_null == 1), lengths, ids
    )


def _tokenize_into_blocks(
    batches: Batches, tokenizer_file: str, end_id: int | None, block_ids: int
) -> Iterator[Block]:
    """Tokenize a sorted partition, flushing each block after the document that fills it."""
    tokenizer = load_tokenizer(tokenizer_file)
    part, start, n_buffered = TaskContext.get().partitionId(), 0, 0
    doc_ids, documents = [], []

    def build_block() -> Block:
        lengths = np.array(list(map(len, documents)))
        return Block(
            part,
            start,
            pa.array(doc_ids, pa.int64()),
            lengths,
            np.concatenate(documents),
        )

    for batch in batches:
        for row_slice in slices(batch["text"]):
            ids, offsets = tokenizer.encode(batch["text"][row_slice], end_id)
            for i, doc_id in enumerate(batch["doc_id"][row_slice].to_pylist()):
                doc_ids.append(doc_id)
                documents.append(ids[offsets[i] : offsets[i + 1]])
                n_buffered += len(documents[-1])
                if max(n_buffered, 16 * len(documents)) >= block_ids:
                    yield build_block()
                    start, n_buffered, doc_ids, documents = (
                        start + n_buffered,
                        0,
                        [],
                        [],
                    )
    if documents:
        yield build_block()


def _read_blocks(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    return read_records(
        spark, [f"{folder}/{name}" for name in names], SYNC_MARKER
    ).select("record")


def _read_headers(batches: Batches) -> Batches:
    for batch in batches:
        headers = map(_HEADER.unpack, batch[0].to_pylist())
        sizes = [{"part": part, "n_ids": n_ids} for _, part, _, n_ids, *_ in headers]
        yield pa.RecordBatch.from_pylist(sizes, _SIZE_SCHEMA)


def _compute_part_sizes(blocks_df: DataFrame) -> list[int]:
    """Return the token count of each part, read from the headers of the committed blocks."""
    raw_headers_df = blocks_df.select(F.substring("record", 1, _HEADER.size))
    headers_df = map_batches(raw_headers_df, _read_headers, _SIZE_SCHEMA)
    sizes = dict(headers_df.groupBy("part").sum("n_ids").collect())
    return [sizes.get(part, 0) for part in range(max(sizes, default=-1) + 1)]


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize ``docs_df (doc_id, text)`` and write the ids to a new folder, by ascending doc_id.

    Texts are range-partitioned by doc_id in one shuffle. A null or empty text yields only
    ``end_id``. A document is never split across blocks. Null doc_ids sort first, and rows that
    share a doc_id are all stored, ordered by text. Other columns are ignored, and empty input
    produces an empty store.
    """

    def encode_partition(batches: Batches) -> Batches:
        for block in _tokenize_into_blocks(batches, tokenizer_file, end_id, block_ids):
            yield pa.record_batch([[encode_block(block)]], _BLOCK_SCHEMA)

    sorted_df = (
        docs_df.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", text_or_empty("text"))
    )
    blocks_df = map_batches(sorted_df, encode_partition, _BLOCK_SCHEMA)
    names = write_records(blocks_df, folder, SYNC_MARKER, ".tokens")
    spark = docs_df.sparkSession
    *starts, n_ids = accumulate(
        _compute_part_sizes(_read_blocks(spark, folder, names)), initial=0
    )
    manifest = {"files": names, "part_starts": starts, "n_ids": n_ids, "end_id": end_id}
    files.write_text(spark, f"{folder}/{MANIFEST}", json.dumps(manifest))


def read_token_store(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a store as ``(doc_id, start, ids)``, where ``start`` is the global token offset.

    ``ids`` is an array or, with ``as_bytes``, packed little-endian 32-bit integers, which are
    cheaper to transfer. An incomplete store, a missing file or a corrupt block fails the job.
    """
    manifest_json = files.read_text(spark, f"{folder}/{MANIFEST}")
    if not manifest_json:
        raise IncompleteLoadError(f"{folder} holds no finished token store")
    manifest = json.loads(manifest_json)
    part_starts = manifest["part_starts"]
    to_array, ids_type = (
        (packed_ids, pa.binary()) if as_bytes else (list_array, TOKEN_IDS_TYPE)
    )
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": ids_type})

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for record in batch["record"]:
                block = decode_block(record.as_py())
                offsets = lengths_to_offsets(block.lengths)
                starts = part_starts[block.part] + block.start + offsets[:-1]
                ids = to_array(block.ids, offsets).cast(ids_type)
                documents = pa.record_batch([block.doc_ids, starts, ids], schema)
                yield from (documents[row_slice] for row_slice in slices(ids))

    blocks_df = _read_blocks(spark, folder, manifest["files"])
    return map_batches(blocks_df, decode_partition, schema)
