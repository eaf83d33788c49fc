"""Derive WARC metadata records and plain-text conversion records from crawl responses.

Both reference their response in ``WARC-Refers-To`` and keep its target URI and date. The metadata
record also references the conversion record. Its JSON body holds all WARC and HTTP headers of the
response, its digests and whether they match, and the page's title, meta tags and links.
"""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.errors import DataError
from footfall.llm.batches import Batches, map_batches, slices
from footfall.llm.html_blocks import Page, parse_attributes, skim_page
from footfall.llm.warc import Headers, Record, digest, digest_matches

DERIVED_RECORD_SCHEMA = pa.schema(
    dict(
        refers_to=pa.string(),
        warc_type=pa.string(),
        record=pa.binary(),
        problem=pa.string(),
    )
)

# A body that decompresses to more than this is reported as a problem and not converted.
MAX_DECOMPRESSED_BYTES = 256 << 20

HTML_TYPES = ("text/html", "application/xhtml+xml")

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\r\n]*\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)

# Number of leading bytes that browsers scan for a charset declaration.
_PRESCAN_BYTES = 1024


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the body dechunked but keep the header; such a body is returned unchanged.
    """
    chunks, pos = [], 0
    while (size_line := _CHUNK_SIZE.match(body, pos)) and (
        size := int(size_line[1], 16)
    ):
        pos = size_line.end() + size
        chunks.append(body[size_line.end() : pos])
    return b"".join(chunks) if chunks or size_line else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise DataError(f"unsupported Content-Encoding {encoding}")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_DECOMPRESSED_BYTES:
            raise DataError("the body inflates beyond the limit")
        return decompressed
    raise DataError(f"the body is not in {encoding}")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body. Charset precedence: BOM, HTTP header, in-page declaration, then UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        for source in (content_type.encode(), body[:_PRESCAN_BYTES]):
            if charset_match := _CHARSET.search(source):
                try:
                    return body.decode(charset_match[1].decode(), "replace")
                except (LookupError, UnicodeError):
                    continue
    return body.decode("utf-8-sig", "replace")


def _extract_page_metadata(page: Page) -> dict:
    metas, links = [], []
    for tag, raw_attributes in page.references:
        attributes = parse_attributes(raw_attributes)
        if tag == "meta":
            metas.append(attributes)
        elif (url := attributes.get("href", attributes.get("src"))) is not None:
            links.append({"tag": tag, "url": url})
    return {"title": page.title, "metas": metas, "links": links}


def _parse_response(response: Record) -> tuple[dict, str | None]:
    """Return a response's metadata and text. The text is ``None`` if it cannot be extracted."""
    raw_headers, payload = b"", response.block
    if payload.startswith(b"HTTP/"):
        raw_headers, payload = [*_HEADER_TERMINATOR.split(payload, 1), b""][:2]
    status_line, http_headers = Headers.parse(raw_headers)
    is_chunked = "chunked" in (http_headers.get("Transfer-Encoding") or "").lower()
    body = _dechunk_body(payload) if is_chunked else payload

    block_digest = response.headers.get("WARC-Block-Digest")
    payload_digest = response.headers.get("WARC-Payload-Digest")
    metadata = {
        "warc_headers": response.headers.fields,
        "block_digest": block_digest,
        "block_digest_matches": digest_matches(block_digest, response.block),
        "payload_digest": payload_digest or digest(body),
        # Crawlers differ on whether the payload digest is computed before or after dechunking.
        "payload_digest_matches": digest_matches(payload_digest, body)
        or digest_matches(payload_digest, payload),
        "payload_length": len(body),
        "status_line": status_line,
        "http_headers": http_headers.fields,
    }

    content_type = (http_headers if raw_headers else response.headers).get(
        "Content-Type"
    ) or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/plain", *HTML_TYPES):
        return metadata, None
    try:
        body = _decompress_body(
            body, (http_headers.get("Content-Encoding") or "").lower()
        )
    except DataError as error:
        return {**metadata, "problem": str(error)}, None
    text = _decode_body(body, content_type)
    if media_type == "text/plain":
        return metadata, text
    if not media_type and not text.lstrip().startswith("<"):
        return metadata, None
    page, text = skim_page(text)
    return {**metadata, **_extract_page_metadata(page)}, text


def _record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def _derive_from_record(data: bytes) -> Iterator[dict]:
    try:
        response = Record.parse(data)
    except DataError as error:
        yield {"problem": str(error)}
        return
    if (response.headers.get("WARC-Type") or "").lower() != "response":
        return
    source_id = response.headers.get("WARC-Record-ID") or _record_id(digest(data))
    metadata, text = _parse_response(response)

    def build_row(warc_type: str, fields: dict, block: bytes) -> dict:
        common_fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": _record_id(warc_type, source_id),
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": response.headers.get("WARC-Target-URI"),
            "WARC-Date": response.headers.get("WARC-Date"),
        }
        record = Record.build(common_fields | fields, block).serialize()
        return {"refers_to": source_id, "warc_type": warc_type, "record": record}

    conversion_id = None if text is None else _record_id("conversion", source_id)
    fields = {"WARC-Concurrent-To": conversion_id, "Content-Type": "application/json"}
    metadata_row = build_row("metadata", fields, json.dumps(metadata).encode())
    yield {**metadata_row, "problem": metadata.get("problem")}
    if text is not None:
        fields = {
            "WARC-Refers-To-Payload-Digest": metadata["payload_digest"],
            "Content-Type": "text/plain; charset=utf-8",
        }
        yield build_row("conversion", fields, text.encode(errors="replace"))


def _derive_batches(batches: Batches) -> Batches:
    for records in (
        batch[0][row_slice] for batch in batches for row_slice in slices(batch[0])
    ):
        rows = [
            row
            for data in records.to_pylist()
            for row in _derive_from_record(data or b"")
        ]
        yield pa.RecordBatch.from_pylist(rows, DERIVED_RECORD_SCHEMA)


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive ``(refers_to, warc_type, record, problem)`` rows from the ``record`` column.

    Every response yields a metadata record. HTML and plain-text responses of any length also yield
    a conversion record with all their visible text, which may be empty. Other record types are
    skipped. A null or malformed record yields one row with only ``problem`` set.

    Derived ids are hashes of the response's id, so a retried task writes identical bytes and
    duplicate responses yield duplicate records. Other columns are ignored, empty input yields empty
    output, and there is no shuffle.
    """
    return map_batches(
        records_df.select("record"), _derive_batches, DERIVED_RECORD_SCHEMA
    )
