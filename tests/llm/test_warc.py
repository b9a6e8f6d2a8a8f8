"""Tests for WARC processing. All records, pages and URLs are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import lit

from formcast.llm.archives import read_warc, split_records
from formcast.llm.pages import decode_payload, extract_page, parse_html
from formcast.llm.queries import read_corpus_table
from formcast.llm.warc import derive_records, write_derived_records
from formcast.session import setting

SAMPLE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute; menu</title><meta name=robots content='none'>
<script>var end = "</p>";</script><style>p {margin: 0}</style></head><body><!-- <p>hidden</p> -->
<h1>Crème <b>brû</b>lée</h1><p title="a > b">1 < 2 &amp;
so on<br><a href="../order?a=1&amp;b=2">Order</a></p></body></html>"""
EXPECTED_TEXT = "Crème brûlée\n1 < 2 & so on\nOrder"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    record_id: int,
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\nVia: one\r\nVia: two,\r\n three\r\n{http_headers}\r\n\r\n".encode()
        + payload
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: https://example.org/menu/{record_id}\r\nWARC-Payload-Digest: {digest(payload)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict, bytes]:
    warc_header, remainder = bytes(record).split(b"\r\n\r\n", 1)
    headers = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    block = remainder.removesuffix(b"\r\n\r\n")
    assert int(headers["Content-Length"]) == len(block) == len(remainder) - 4
    assert headers["WARC-Block-Digest"] == digest(block)
    return headers, block


def run_derive_records(spark, records: list[bytes | None]):
    records_df = spark.createDataFrame(
        list(enumerate(records)), "number long, record binary"
    )
    return derive_records(
        records_df.withColumn("fault", lit("clashes")), keep=["number"]
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    rows_by_type = {
        row.warc_type: row
        for row in run_derive_records(
            spark, [make_response_record(1, SAMPLE_HTML.encode())]
        ).collect()
    }
    (metadata_headers, metadata), (conversion_headers, text) = parse_record(
        rows_by_type["metadata"].record
    ), parse_record(rows_by_type["conversion"].record)
    assert text.decode() == EXPECTED_TEXT
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    for headers in (metadata_headers, conversion_headers):
        assert (headers["WARC-Refers-To"], headers["WARC-Date"]) == (
            "<urn:test:1>",
            "2024-05-06T07:08:09Z",
        )
        assert headers["WARC-Target-URI"] == "https://example.org/menu/1"
        assert headers["WARC-Source-Payload-Digest"] == digest(SAMPLE_HTML.encode())
    metadata = json.loads(metadata)
    assert metadata["HTTP-Headers"] == [
        ["Via", "one"],
        ["Via", "two, three"],
        ["Content-Type", "text/html"],
    ]
    assert len(metadata["WARC-Headers"]) == 6 and metadata["Payload-Digest"] == digest(
        SAMPLE_HTML.encode()
    )
    assert metadata["Page"] == {
        "Title": "Café menu",
        "Metas": [{"name": "robots", "content": "none"}],
        "Links": [{"path": "A@/href", "url": "https://example.org/order?a=1&b=2"}],
    }


def test_decodes_chunked_encoding_gzip_and_charsets():
    compressed = gzip.compress("Grüße".encode("latin-1"))
    chunked = (
        b"5;x=y\r\n"
        + compressed[:5]
        + b"\r\n%x\r\n" % len(compressed[5:])
        + compressed[5:]
        + b"\r\n0\r\n\r\n"
    )
    headers = {
        "transfer-encoding": "chunked",
        "content-encoding": "gzip",
        "content-type": "text/html; charset=latin-1",
    }
    assert decode_payload(chunked, headers) == "Grüße"
    assert decode_payload(
        b"<meta charset=cp1252>\x80", {"content-type": "text/html; charset=nonsense"}
    ).endswith("€")
    with pytest.raises(ValueError, match="chunked"):
        decode_payload(chunked[:-9], headers)


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a href='", "<p ", "<title", "<a " + "=" * 9]
)
def test_parses_unclosed_markup_in_single_pass(opening):
    assert parse_html("kept" + opening * 50_000, "http://[").text == "kept"


def test_edge_case_records_are_flagged_or_yield_fewer_rows(spark):
    valid_record = make_response_record(5, b"<p>twice</p>")
    records = [
        None,
        b"",
        make_response_record(2, b"cut off")[:-9],
        make_response_record(3, b"", kind="request"),
        make_response_record(4, b"\x89PNG", "Content-Type: image/png"),
        valid_record,
        valid_record,
        valid_record.replace(b"twice", b"other"),
        make_response_record(
            8, b"not gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"
        ),
        make_response_record(9, b""),
        make_response_record(10, b"<p>long line</p>" * 300_000),
    ]
    rows = run_derive_records(spark, records).collect()
    outcomes = [
        [(row.warc_type, bool(row.fault)) for row in rows if row.number == n]
        for n in range(len(records))
    ]
    success = [("metadata", False), ("conversion", False)]
    assert outcomes[:5] == [[(None, True)]] * 3 + [[], [("metadata", False)]]
    assert outcomes[5:] == [
        success,
        success,
        [("metadata", True), ("conversion", True)],
        [("metadata", True)],
        success,
        success,
    ]
    conversions = {
        row.number: row.record for row in rows if row.warc_type == "conversion"
    }
    assert (
        conversions[5] == conversions[6]
        and parse_record(conversions[9])[1] == b""
        and parse_record(conversions[10])[1].count(b"long line") == 300_000
    )
    assert run_derive_records(spark, []).count() == 0


def test_read_derive_write_round_trip(spark, tmp_path):
    records = [
        make_response_record(n, f"<p>page {n}\r\n\r\nWARC/1.0 é</p>".encode())
        for n in range(150)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:100]))
    )
    (tmp_path / "in/damaged.warc").write_bytes(
        b"".join(records[100:]) + records[0][:-20]
    )
    records_df = read_warc(spark, str(tmp_path / "in"))
    assert sorted(row.record or b"" for row in records_df.collect()) == sorted(
        [b"", *records]
    )

    derived_df = derive_records(records_df)
    write_derived_records(derived_df, str(tmp_path / "out"))
    written_records = sorted(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    )
    assert len(written_records) == 300 and written_records == sorted(
        row.record for row in derived_df.collect() if row.record
    )


def test_decompresses_all_gzip_members_unless_size_limit_is_exceeded():
    headers = {"content-type": "text/plain", "content-encoding": "gzip"}
    payload = gzip.compress(b"x" * (1 << 20)) * 257 + gzip.compress(b" end")
    text = extract_page(payload, headers, "").text
    assert len(text) == (257 << 20) + 4 and text.endswith("x end")
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        extract_page(payload, headers, "", max_inflated_bytes=1000)


def test_self_closing_tags_apply_only_to_xhtml():
    body = b'<title/><script src="a.js"/><p>one</p><script>hidden()</script><p>two</p>'
    assert (
        extract_page(body, {"content-type": "application/xhtml+xml"}, "").text
        == "one\ntwo"
    )
    assert (
        extract_page(
            b'<?xml version="1.0"?>' + body, {"content-type": "text/html"}, ""
        ).text
        == "one\ntwo"
    )
    assert extract_page(body[8:], {"content-type": "text/html"}, "").text == "two"


def test_sniffs_media_type_when_content_type_is_missing():
    assert (
        extract_page(SAMPLE_HTML.encode(), {}, "").text == EXPECTED_TEXT
        and extract_page(b"1 < 2\n\n", {}, "").text == "1 < 2\n\n"
    )
    with pytest.raises(ValueError, match="not text"):
        extract_page(b"\x89PNG\r\n\x1a\n\0", {}, "")


CORRUPTIONS = [
    lambda record: record[:60],
    lambda record: record[:-30],
    lambda record: b"\xff" + record[1:],
    lambda record: record.replace(b"Content-Length: ", b"Content-Length: x"),
    lambda record: record.replace(b"Content-Length: ", b"Content-Length: 9999"),
]


@pytest.mark.parametrize("damage", CORRUPTIONS)
@pytest.mark.parametrize("piece_bytes", [7, 1 << 20])
def test_corrupt_record_does_not_affect_other_records(damage, piece_bytes):
    records = [make_response_record(n, b"<p>page %d</p>" % n) for n in range(100)]
    archive = b"".join([*records[:3], damage(records[3]), *records[4:]])
    chunks = (
        archive[start : start + piece_bytes]
        for start in range(0, len(archive), piece_bytes)
    )
    assert list(split_records(chunks)) == [*records[:3], None, *records[4:]]


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    records = [make_response_record(n, b"<p>page %d</p>" % n) for n in range(100)]
    members = list(map(gzip.compress, records))
    members[3] = members[3][:50] + b"\xff" * 9 + members[3][70:]
    (tmp_path / "broken.warc.gz").write_bytes(b"".join(members))
    rows = read_warc(spark, str(tmp_path)).orderBy("number").collect()
    assert [row.record for row in rows] == [*records[:3], None, *records[4:]]


def test_streams_large_archives_with_nested_records(spark, tmp_path):
    records = [
        make_response_record(n, b"\xff\n" + make_response_record(n, b"inner") * (n % 3))
        for n in range(200)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        rows = (
            read_warc(spark, str(tmp_path), stream_above=0)
            .orderBy("file", "number")
            .collect()
        )
    assert [row.record for row in rows] == 2 * records


class VisibleTextParser(HTMLParser):
    """Standard library reference parser that collects text outside title, script and style tags, with whitespace removed."""

    def __init__(self, source: str):
        super().__init__()
        self.text, self._hidden = "", False
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, _):
        self._hidden |= tag in ("title", "script", "style")

    def handle_endtag(self, tag):
        self._hidden &= tag not in ("title", "script", "style")

    def handle_data(self, data):
        self.text += "" if self._hidden else "".join(data.split())


def test_extracted_text_matches_reference_parser(spark, sample_dir):
    pages = [
        row.html or ""
        for row in read_corpus_table(spark, sample_dir, "pages").collect()
    ]
    derived_df = run_derive_records(
        spark, [make_response_record(n, page.encode()) for n, page in enumerate(pages)]
    )
    conversion_rows = (
        derived_df.filter("warc_type = 'conversion'").orderBy("number").collect()
    )
    texts = [
        "".join(parse_record(row.record)[1].decode().split()) for row in conversion_rows
    ]
    assert texts == [VisibleTextParser(page).text for page in pages]
