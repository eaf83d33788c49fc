"""Parse WARC (ISO 28500) records into rows, and stream WARC files in and out of Spark."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import DataError
from footfall.llm.batches import SLICE_BYTES, Batches, map_batches, map_column
from footfall.llm.record_files import read_records, write_records

_BLANK_LINE = b"\r\n\r\n"
_VERSION_START = b"WARC/1."
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.I)
_HEADER_FOLD_PATTERN = re.compile(r"\n[ \t]+")

# A record that declares a larger size is treated as corrupt, without scanning for its end.
_MAX_RECORD_BYTES = 1 << 30

# A gzip member ends with its 4-byte uncompressed size, whose last byte is zero up to this limit.
_MAX_MEMBER_BYTES = (1 << 24) - 1

# Maps each column of a parsed record to its source header.
HEADER_COLUMNS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "content_type": "Content-Type",
    "block_digest": "WARC-Block-Digest",
}
_RECORD_SCHEMA = pa.schema({"file": pa.string(), "record": pa.binary()})
_PARSED_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["file", *HEADER_COLUMNS], pa.string()),
        "digest_matches": pa.bool_(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


class Headers:
    """Ordered header fields, including duplicates, with case-insensitive lookup."""

    def __init__(self, fields: Sequence[tuple[str, str]]):
        self.fields = list(fields)
        self._first = {name.lower(): value for name, value in reversed(self.fields)}

    @classmethod
    def parse(cls, header: bytes) -> tuple[str, "Headers"]:
        """Parse a WARC or HTTP header section into its start line and fields."""
        text = header.decode(errors="replace").replace("\r", "")
        first, *lines = _HEADER_FOLD_PATTERN.sub(" ", text).split("\n")
        parts = [line.partition(":") for line in lines]
        return first.strip(), cls(
            [(name.strip(), value.strip()) for name, _, value in parts if _]
        )

    def get(self, name: str) -> str | None:
        return self._first.get(name.lower())


@dataclass(frozen=True)
class Record:
    """A WARC record's headers and content block."""

    headers: Headers
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse one record. Raise :class:`DataError` if it is malformed or truncated."""
        header, blank_line, body = data.partition(_BLANK_LINE)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not blank_line or not length_match:
            raise DataError("not a WARC record")
        if len(body) < int(length_match[1]):
            raise DataError("shorter than its Content-Length")
        return cls(Headers.parse(header)[1], body[: int(length_match[1])])

    @classmethod
    def build(cls, fields: dict[str, str | None], block: bytes) -> "Record":
        """Build a record from the non-empty fields, adding the block digest and content length."""
        fields = {
            **fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": str(len(block)),
        }
        return cls(
            Headers([(name, value) for name, value in fields.items() if value]), block
        )

    def serialize(self) -> bytes:
        lines = "".join(f"\r\n{name}: {value}" for name, value in self.headers.fields)
        return b"".join(
            [b"WARC/1.1", lines.encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )


def digest(data: bytes) -> str:
    """Return a labelled digest in the conventional WARC format: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def _record_to_row(data: bytes | None) -> dict:
    try:
        record = Record.parse(data or b"")
    except DataError as error:
        return {"problem": str(error)}
    row = {column: record.headers.get(name) for column, name in HEADER_COLUMNS.items()}
    matches = digest_matches(row["block_digest"], record.block)
    return {**row, "digest_matches": matches, "block": record.block}


def _compress_gzip_members(data: bytes) -> bytes:
    chunks = (
        data[i : i + _MAX_MEMBER_BYTES] for i in range(0, len(data), _MAX_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(chunk, level=1, wbits=31) for chunk in chunks)


def write_warc(records_df: DataFrame, folder: str) -> list[str]:
    """Write ``records_df (record)`` to ``.warc.gz`` files in a new folder, and return their paths.

    Each record starts a new gzip member, as WARC tools expect. Null and empty records are skipped.
    """

    # The writer appends a delimiter to each row, so use the member's trailing zero byte for it.
    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_gzip_members(record)[:-1] for record in batch.to_pylist()],
            pa.binary(),
        )

    non_empty_df = records_df.filter(F.length("record") > 0)
    gzip_df = non_empty_df.select(
        map_column(F.col("record"), compress, pa.binary()).alias("member")
    )
    return [
        f"{folder}/{name}" for name in write_records(gzip_df, folder, "\0", ".warc.gz")
    ]


def _parse_declared_size(data: bytes) -> int:
    header_size = data.find(_BLANK_LINE)
    length_match = _CONTENT_LENGTH_PATTERN.search(data, 0, header_size)
    return (
        header_size + int(length_match[1]) + 2 * len(_BLANK_LINE)
        if length_match
        else len(data)
    )


def _merge_record_fragments(raw_fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Reassemble records that were split on a delimiter occurring inside their content block.

    Fragments are merged only if they add up to the declared size, so a truncated record never
    consumes the next one. The last fragment of a file retains its terminator and is longer by that
    many bytes.
    """
    fragments = (
        _VERSION_START + raw.removeprefix(_VERSION_START) + _BLANK_LINE
        for raw in raw_fragments
    )
    pending: deque[bytes] = deque()

    def next_fragment() -> bytes | None:
        return pending.popleft() if pending else next(fragments, None)

    while first := next_fragment():
        size = _parse_declared_size(first)
        buffered, remaining = [first], size - len(first)
        while 0 < remaining <= _MAX_RECORD_BYTES and (fragment := next_fragment()):
            buffered.append(fragment)
            remaining -= len(fragment)
        if remaining in (0, -len(_BLANK_LINE)):
            yield b"".join(buffered)[:size]
        else:
            pending.extendleft(reversed(buffered[1:]))
            yield first.removesuffix(_BLANK_LINE)


def _reassemble(batches: Batches, described: bool) -> Batches:
    fragments = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    rows = []
    n_bytes = 0
    schema = _PARSED_RECORD_SCHEMA if described else _RECORD_SCHEMA
    for file, file_fragments in groupby(fragments, itemgetter(0)):
        for record in _merge_record_fragments(map(itemgetter(1), file_fragments)):
            rows.append(
                {
                    "file": file,
                    **(_record_to_row(record) if described else {"record": record}),
                }
            )
            n_bytes += len(record)
            if n_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(
    spark: SparkSession, paths: Sequence[str], described: bool = False
) -> DataFrame:
    """Read ``.warc`` or ``.warc.gz`` files or folders as one ``(file, record)`` row per record.

    With ``described``, the raw record is replaced by its main headers, its ``block`` and the result
    of the digest check. Parse errors are reported in the ``problem`` column.

    Files are streamed, never fully loaded into memory. Corrupt records are passed through
    unchanged. Spark splits large uncompressed files across tasks, and a record that embeds another
    archive appears corrupt if a split falls there.
    """

    def reassemble_partition(batches: Batches) -> Batches:
        return _reassemble(batches, described)

    fragments_df = read_records(spark, paths, (_BLANK_LINE + _VERSION_START).decode())
    return map_batches(
        fragments_df,
        reassemble_partition,
        _PARSED_RECORD_SCHEMA if described else _RECORD_SCHEMA,
    )
