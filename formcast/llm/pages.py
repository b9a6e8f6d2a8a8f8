"""Extraction of text, title and links from an HTTP response."""

import codecs
import html
import math
import re
import zlib
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import urljoin

# Matches comments, raw text elements and other tags. Any of them may be truncated at the end of the page.
_MARKUP_PATTERN = (
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|title)(?=[\s/>])[^>]*+{unless}>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<tag>/?[a-z][^\s/>]*+|[!?])(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
)
_HTML_MARKUP = re.compile(_MARKUP_PATTERN.format(unless=""), re.IGNORECASE | re.DOTALL)
# In XHTML, a tag that ends in a slash is self-closing.
_XHTML_MARKUP = re.compile(
    _MARKUP_PATTERN.format(unless="(?<!/)"), re.IGNORECASE | re.DOTALL
)
_XHTML_SIGNATURE = re.compile(
    r"<\?xml|<!doctype[^>]*xhtml|<html[^>]*xmlns", re.IGNORECASE
)
_HTML_SIGNATURE = re.compile(
    r"<(?:!--|!doctype|\?xml|[a-z][a-z0-9]*[\s/>])", re.IGNORECASE
)
_BINARY_SIGNATURE = re.compile(r"[\x00-\x08\x0e-\x1a]|\A%PDF-")
_SNIFF_LENGTH = 1024
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")

# HTML elements whose opening and closing tags start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section table td th tr ul".split()
)
# Maps each linking HTML element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
}

_HTML = "text/html"
_XHTML = "application/xhtml+xml"
_PLAIN = "text/plain"
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def extract_page(
    payload: bytes,
    headers: dict[str, str],
    uri: str,
    max_inflated_bytes: int | None = None,
) -> Page | None:
    """Parse a response with lowercased ``headers``, returning None if it is neither HTML nor plain text."""
    media_type = headers.get("content-type", "").partition(";")[0].strip().lower()
    if media_type not in (_HTML, _XHTML, _PLAIN, ""):
        return None
    source = decode_payload(payload, headers, max_inflated_bytes)
    if not media_type and _BINARY_SIGNATURE.search(source, 0, _SNIFF_LENGTH):
        raise ValueError("no media type, and the payload is not text")
    if media_type == _PLAIN or not (
        media_type or _HTML_SIGNATURE.search(source, 0, _SNIFF_LENGTH)
    ):
        return Page(source, None, [], [])
    is_xhtml = media_type == _XHTML or bool(
        _XHTML_SIGNATURE.search(source, 0, _SNIFF_LENGTH)
    )
    return parse_html(source, uri.strip("<>"), is_xhtml)


def decode_payload(
    payload: bytes, headers: dict[str, str], max_inflated_bytes: int | None = None
) -> str:
    """De-chunk and decompress the payload, then decode it with the declared charset, falling back to UTF-8.

    Raises ``ValueError`` if the payload does not match the encodings in its lowercased ``headers``.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    content_encoding = headers.get("content-encoding", "").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        payload = _inflate(payload, max_inflated_bytes or math.inf)
    elif content_encoding not in ("", "identity"):
        raise ValueError(f"unsupported content encoding {content_encoding}")
    if payload.startswith(codecs.BOM_UTF8):
        return payload.decode("utf-8-sig", "replace")
    for declaration in (
        headers.get("content-type", "").encode(),
        payload[:_SNIFF_LENGTH],
    ):
        if charset := _CHARSET_PATTERN.search(declaration):
            with suppress(LookupError, UnicodeError):
                return payload.decode(charset[1].decode(), "replace")
    return payload.decode("utf-8", "replace")


def parse_html(source: str, url: str, is_xhtml: bool = False) -> Page:
    """Extract an HTML page's visible text (one line per block), title, meta tags and absolute links."""
    blocks = [[]]
    title = None
    metas = []
    links = []
    position = 0
    for markup in (_XHTML_MARKUP if is_xhtml else _HTML_MARKUP).finditer(source):
        blocks[-1].append(source[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or markup["raw"] or "").lower()
        if tag.removeprefix("/") in _BLOCK_TAGS:
            blocks.append([])
        elif tag == "title" and title is None:
            title = _normalize_text(markup["content"] or "")
        elif tag == "meta":
            metas.append(_parse_attributes(markup["attributes"]))
        elif tag == "base":
            url = _resolve_url(
                url, _parse_attributes(markup["attributes"]).get("href", "")
            )
        elif tag in _LINK_ATTRIBUTES and (
            target := _parse_attributes(markup["attributes"]).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append(
                {
                    "path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}",
                    "url": _resolve_url(url, target),
                }
            )
    blocks[-1].append(source[position:])
    lines = (_normalize_text("".join(block)) for block in blocks)
    return Page("\n".join(filter(None, lines)), title, metas, links)


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(text)
    }


def _resolve_url(base_url: str, target: str) -> str:
    try:
        return urljoin(base_url, target.strip())
    except ValueError:
        return target


def _decode_chunked(payload: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(payload, position):
        position = min(chunk_header.end() + int(chunk_header[1], 16), len(payload) + 1)
        if position == chunk_header.end():
            return b"".join(chunks)
        chunks.append(payload[chunk_header.end() : position])
    raise ValueError("broken chunked encoding")


def _inflate(payload: bytes, max_bytes: float) -> bytearray:
    """Decompress a gzip (including multi-member), zlib or raw deflate stream, as browsers do."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            inflated, decompressor, position = bytearray(), zlib.decompressobj(wbits), 0
            while not decompressor.eof and (
                compressed := payload[position : position + _DECOMPRESS_CHUNK_BYTES]
            ):
                inflated += decompressor.decompress(compressed)
                position += len(compressed) - len(decompressor.unused_data)
                if len(inflated) > max_bytes:
                    raise ValueError(
                        f"the payload inflates to more than {max_bytes} bytes"
                    )
                if decompressor.eof and payload.startswith(b"\x1f\x8b", position):
                    decompressor = zlib.decompressobj(wbits)
            if decompressor.eof:
                return inflated
    raise ValueError("broken compressed payload")
