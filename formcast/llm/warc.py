"""Derive WARC 1.1 metadata and plain-text records from archived responses, and write them as archives."""

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from formcast.llm.archives import BLANK_LINE, RECORD_END
from formcast.llm.batches import to_object_array, map_slices
from formcast.llm.pages import extract_page

DERIVED_COLUMNS = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "concurrent_to": "string",
    "target_uri": "string",
    "block_digest": "string",
    "source_payload_digest": "string",
    "fault": "string",
    "record": "binary",
}

_HEADER_CONTINUATION_RE = re.compile(r"\r?\n[ \t]+")


def derive_records(
    records: DataFrame,
    column: str = "record",
    keep: Sequence[str] = (),
    max_inflated_bytes: int | None = None,
) -> DataFrame:
    """Derive a ``metadata`` record from each raw response record, plus a ``conversion`` record if it contains text.

    Both reference the response by id, URI and date and include its payload digest. The metadata record also
    links to the conversion via ``WARC-Concurrent-To``. Its JSON body contains all of the response's WARC and HTTP
    headers in order, its digests, and the page's title, meta tags and links. Record ids are deterministic, so
    reruns produce the same ids. Returns the ``keep`` columns and ``DERIVED_COLUMNS``, with one row per derived
    ``record``. No shuffle is required.

    Non-response records are skipped. A null or malformed record produces one row with a ``fault`` and no
    ``record``. Digest mismatches and payload decoding errors are reported in the ``fault`` column of the records
    that could still be derived. Empty pages produce an empty conversion, and long pages are not truncated.
    Duplicates are preserved, empty input produces empty output, and columns not in ``keep`` are ignored. If a
    response declares no media type, it is sniffed from the leading bytes. Set ``max_inflated_bytes`` to guard
    against decompression bombs; payloads that exceed it are reported as faults.
    """
    if conflicting_columns := DERIVED_COLUMNS.keys() & set(keep):
        raise ValueError(
            f"Rename {sorted(conflicting_columns)} to keep them: the result has columns of those names."
        )

    def derive_slice(batch: pa.RecordBatch) -> dict:
        indexed_records = enumerate(to_object_array(batch["record"]))
        derived = [
            (i, row)
            for i, record in indexed_records
            for row in _derive_from_record(record or b"", max_inflated_bytes)
        ]
        source_indices = pa.array([i for i, _ in derived], pa.int64())
        passthrough_columns = {name: batch[name].take(source_indices) for name in keep}
        return passthrough_columns | {
            name: [row.get(name) for _, row in derived] for name in DERIVED_COLUMNS
        }

    input_df = records.select(*keep, col(column).cast("binary").alias("record"))
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in [*input_df.dtypes[:-1], *DERIVED_COLUMNS.items()]
    )
    return map_slices(input_df, derive_slice, schema, by="record")


def write_derived_records(derived: DataFrame, path: str) -> None:
    """Write derived records as gzipped archives partitioned by ``warc_type``. ``path`` must not already exist."""
    content = substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    output_df = derived.filter(col("record").isNotNull()).select("warc_type", content)
    output_df.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def _parse_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Parse a WARC record or HTTP response into its start line, headers and body."""
    head, *body = BLANK_LINE.split(message, maxsplit=1)
    try:
        text = head.decode()
    except UnicodeDecodeError:
        text = head.decode("latin-1")
    start_line, *header_lines = (
        _HEADER_CONTINUATION_RE.sub(" ", text).replace("\r", "").split("\n")
    )
    fields = (line.partition(":") for line in header_lines if line)
    return (
        start_line,
        [(name.strip(), value.strip()) for name, _, value in fields],
        b"".join(body),
    )


def _headers_to_dict(headers: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in headers}


def _parse_content_length(fields: dict[str, str]) -> int:
    if not re.fullmatch(r"[0-9]{1,10}", length := fields.get("content-length", "")):
        raise ValueError("no valid Content-Length")
    return int(length)


def _read_content_block(body: bytes, length: int) -> bytes:
    if len(body) < length:
        raise ValueError("the block is cut off")
    return body[:length]


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a base32 or hex digest fails to match ``content``. Unknown algorithms are assumed to match."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual_digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") not in (
        actual_digest.hex(),
        base64.b32encode(actual_digest).decode().lower().rstrip("="),
    )


def _derive_from_record(record: bytes, max_inflated_bytes: int | None) -> list[dict]:
    version, headers, body = _parse_message(record)
    fields = _headers_to_dict(headers)
    if not version.startswith("WARC/") or "warc-record-id" not in fields:
        return [{"fault": "not a WARC record"}]
    if fields.get("warc-type") != "response":
        return []
    try:
        block = _read_content_block(body, _parse_content_length(fields))
    except ValueError as error:
        return [{"refers_to": fields["warc-record-id"], "fault": str(error)}]

    status, http_headers, payload = (
        _parse_message(block) if block.startswith(b"HTTP/") else (None, [], block)
    )
    faults = []
    for name, content in (
        ("warc-block-digest", block),
        ("warc-payload-digest", payload),
    ):
        if name not in fields:
            fields[name] = _compute_digest(content)
        elif _is_digest_mismatch(fields[name], content):
            faults.append(f"{name} does not match")
    try:
        page = extract_page(
            payload,
            _headers_to_dict(http_headers),
            fields.get("warc-target-uri", ""),
            max_inflated_bytes,
        )
    except ValueError as error:
        page = None
        faults.append(str(error))

    metadata = {
        "WARC-Version": version,
        "WARC-Headers": headers,
        "Block-Digest": fields["warc-block-digest"],
        "Payload-Digest": fields["warc-payload-digest"],
        "Payload-Length": len(payload),
        "HTTP-Status-Line": status,
        "HTTP-Headers": http_headers,
        "Page": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
    }
    conversions = (
        [_build_record("conversion", "text/plain; charset=utf-8", page.text, fields)]
        if page
        else []
    )
    concurrent_to = conversions[0]["record_id"] if conversions else None
    metadata_json = json.dumps(metadata, ensure_ascii=False)
    rows = [
        _build_record(
            "metadata", "application/json", metadata_json, fields, concurrent_to
        ),
        *conversions,
    ]
    return [row | {"fault": "; ".join(faults) or None} for row in rows]


def _build_record(
    warc_type: str,
    media_type: str,
    text: str,
    source_fields: dict[str, str],
    concurrent_to: str | None = None,
) -> dict:
    block = text.encode(errors="replace")
    uuid_name = f"{source_fields['warc-record-id']} {source_fields['warc-block-digest']} {warc_type}"
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "WARC-Date": source_fields.get("warc-date"),
        "WARC-Target-URI": source_fields.get("warc-target-uri"),
        "WARC-Refers-To": source_fields["warc-record-id"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": _compute_digest(block),
        "WARC-Source-Block-Digest": source_fields["warc-block-digest"],
        "WARC-Source-Payload-Digest": source_fields["warc-payload-digest"],
        "Content-Type": media_type,
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return {
        "warc_type": warc_type,
        "record_id": headers["WARC-Record-ID"],
        "refers_to": headers["WARC-Refers-To"],
        "concurrent_to": concurrent_to,
        "target_uri": headers["WARC-Target-URI"],
        "block_digest": headers["WARC-Block-Digest"],
        "source_payload_digest": source_fields["warc-payload-digest"],
        "record": f"WARC/1.1\r\n{header_text}\r\n".encode() + block + RECORD_END,
    }
