"""Tests for WARC I/O and derived records. All records, including malformed ones, are synthetic."""

import gzip
import hashlib
import json
import zlib

import pytest

from footfall.llm import queries, warc
from footfall.llm.derivatives import derive_records
from footfall.llm.warc import Record
from tests.helpers import make_df, rows, settings
from tests.llm.corpus import with_clashing_columns

PAGE_HTML = (
    '<title>Caf&eacute;</title><meta name=author content="A. Nonymous"><script>x</script>'
    '<nav><a href="/?a=1&amp;b=2">Home</a></nav><p>Crème  brûlée<img src=pic.png>'
)
EXPECTED_TEXT = "Home\nCrème brûlée"


def make_warc_record(record_number, block, warc_type="response", extra=""):
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_number}>\r\n"
        f"WARC-Date: 2020-10-22T00:00:00Z\r\nWARC-Target-URI: http://site.invalid/{record_number}\r\n"
        f"{extra}content-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def make_response_record(record_number, body, *headers, extra=""):
    http_header = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""])
    return make_warc_record(record_number, http_header.encode() + body, extra=extra)


def table(spark, *records):
    return make_df(spark, "record binary", [(record,) for record in records])


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    payload_digest = f"sha256:{hashlib.sha256(PAGE_HTML.encode()).hexdigest()}"
    extra = (
        f"WARC-Payload-Digest: {payload_digest}\r\nWARC-Block-Digest: sha1:WRONG\r\n"
    )
    headers = "Content-Type: text/html", "Via: a,\r\n b", "Via: c"
    source_df = table(
        spark, make_response_record(1, PAGE_HTML.encode(), *headers, extra=extra)
    )
    conversion, metadata = (
        queries.archived_derivatives(source_df).orderBy("warc_type").collect()
    )

    for derived in (conversion, metadata):
        assert (derived.refers_to, derived.target_uri) == (
            "<urn:test:1>",
            "http://site.invalid/1",
        )
        assert (derived.warc_date, derived.digest_matches) == (
            "2020-10-22T00:00:00Z",
            True,
        )
    assert metadata.concurrent_to == conversion.record_id != metadata.record_id
    assert conversion.content == EXPECTED_TEXT

    metadata_fields = json.loads(metadata.content)
    assert len(metadata_fields.pop("warc_headers")) == 7
    assert metadata_fields == {
        "block_digest": "sha1:WRONG",
        "block_digest_matches": False,
        "payload_digest": payload_digest,
        "payload_digest_matches": True,
        "payload_length": len(PAGE_HTML.encode()),
        "status_line": "HTTP/1.1 200 OK",
        "http_headers": [["Content-Type", "text/html"], ["Via", "a, b"], ["Via", "c"]],
        "title": "Café",
        "metas": [{"name": "author", "content": "A. Nonymous"}],
        "links": [{"tag": "a", "url": "/?a=1&b=2"}, {"tag": "img", "url": "pic.png"}],
    }


def test_bodies_are_dechunked_decompressed_and_decoded(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    html_header = "Content-Type: text/html"
    chunked = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    responses = [
        (chunked, html_header, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
        (PAGE_HTML.encode(), html_header, "Transfer-Encoding: chunked"),
        (
            zlib.compress(PAGE_HTML.encode(), wbits=-15),
            html_header,
            "Content-Encoding: deflate",
        ),
        (PAGE_HTML.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"),
        (
            f"<meta charset='cp1252'>{PAGE_HTML}".encode("cp1252"),
            f"{html_header}; charset=nonsense",
        ),
        (PAGE_HTML.encode("utf-16"), f"{html_header}; charset=utf-8"),
        (PAGE_HTML.encode(),),
        (EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    ]
    derived_df = derive_records(
        table(
            spark,
            *(
                make_response_record(n, *response)
                for n, response in enumerate(responses)
            ),
        )
    )
    conversions = rows(derived_df.filter("warc_type = 'conversion'"), "record")
    assert [Record.parse(data).block.decode() for (data,) in conversions] == [
        EXPECTED_TEXT
    ] * len(responses)


def test_handles_edge_case_and_malformed_records(spark):
    empty_page = make_response_record(1, b"", "Content-Type: text/html")
    records = [
        empty_page,
        empty_page,
        make_response_record(2, b"\x89PNG", "Content-Type: image/png"),
        make_response_record(3, b"\xff not gzip", "Content-Encoding: gzip"),
        make_warc_record(4, b"GET /", "request"),
        make_response_record(5, PAGE_HTML.encode())[:-20],
        b"",
        None,
    ]
    derived_df = derive_records(with_clashing_columns(table(spark, *records)))
    assert rows(derived_df.groupBy(derived_df.columns).count().drop("record")) == [
        (None, None, "not a WARC record", 2),
        (None, None, "shorter than its Content-Length", 1),
        ("<urn:test:1>", "conversion", None, 2),
        ("<urn:test:1>", "metadata", None, 2),
        ("<urn:test:2>", "metadata", None, 1),
        ("<urn:test:3>", "metadata", "the body is not in gzip", 1),
    ]
    assert rows(queries.archived_derivatives(table(spark))) == []


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record(1, bytes(range(256))),
        make_warc_record(2, b"long " * 4_000_000),
        make_warc_record(3, b""),
    ]
    [path] = warc.write_warc(
        table(spark, *records, None).coalesce(1), str(tmp_path / "out")
    )
    with open(path, "rb") as file:
        data = file.read()
    assert path.endswith(".warc.gz")
    assert gzip.decompress(data) == b"".join(records)
    assert zlib.decompressobj(31).decompress(data) == records[0]
    assert rows(warc.read_warc(spark, [path]), "record") == [
        (record,) for record in records
    ]


@pytest.mark.parametrize("name", ["crawl.warc", "crawl.warc.gz"])
def test_reader_handles_embedded_and_truncated_records(spark, tmp_path, name):
    outer_record = make_warc_record(
        1,
        b"an archive:\r\n\r\n"
        + make_warc_record(8, b"inner")
        + make_warc_record(9, b"inner"),
    )
    truncated = make_warc_record(2, b"x" * 200)[:-100] + b"\r\n\r\n"
    data = outer_record + truncated + make_warc_record(3, b"after") + outer_record
    (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    records_df = warc.read_warc(spark, [str(tmp_path)], described=True)
    assert rows(records_df, "record_id", "block", "problem") == [
        (None, None, "shorter than its Content-Length"),
        *[("<urn:test:1>", Record.parse(outer_record).block, None)] * 2,
        ("<urn:test:3>", b"after", None),
    ]


def test_splits_uncompressed_file_across_partitions(spark, tmp_path):
    records = sorted(make_response_record(n, PAGE_HTML.encode()) for n in range(60))
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        records_df = warc.read_warc(spark, [str(tmp_path)])
        assert records_df.rdd.getNumPartitions() > 4
        assert rows(records_df, "record") == [(record,) for record in records]
