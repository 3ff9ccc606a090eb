"""Derive metadata and plain-text records from WARC responses.

For each response record two records are built: one of type `metadata` with what
the page says about itself and where it links to, as JSON, and one of type
`conversion` with its text.  Both refer to the response by its record id, name the
same target and date, and carry digests of their own blocks; the metadata also keeps
the source's digests, its WARC headers and all its HTTP headers.  Bodies that were sent in chunks or
compressed are read as a browser would.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
PIECE_BYTES = 1 << 14
CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
HEAD_END = re.compile(rb"\r?\n\r?\n")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BLOCK_TAG = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"<[!/?A-Za-z][^>]*>?")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<(a|area|link|img|script|iframe)\b[^>]*?\b(href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
META = re.compile(r"""<meta\b[^>]*?\b(?:name|property)\s*=\s*["']?([^"'\s>]+)["']?[^>]*?\bcontent\s*=\s*(?:"([^"]*)"|'([^']*)')""", re.I)


def digest(block: bytes) -> str:
    """A block's digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks; a body that isn't in chunks, though its headers say so, stays as it is."""
    parts, at = [], 0
    while m := CHUNK_SIZE.match(body, at):
        size = int(m[1], 16)
        if not size:
            break
        parts.append(body[m.end() : m.end() + size])
        at = m.end() + size
    return b"".join(parts) if parts or m else body


def _unpacked(body: bytes, bits: int) -> bytes:
    """The content of a compressed body, all its members; of a damaged one, what comes before the damage."""
    parts, rest = [], body
    while rest:
        reader = zlib.decompressobj(bits)
        try:
            # Piece by piece, so that damage costs only what follows it.
            for k in range(0, len(rest), PIECE_BYTES):
                parts.append(reader.decompress(rest[k : k + PIECE_BYTES]))
                if reader.eof:
                    rest = reader.unused_data + rest[k + PIECE_BYTES :]
                    break
            else:
                break
        except zlib.error:
            break
    return b"".join(parts) if parts else body


def decoded_body(headers: dict[str, str], body: bytes) -> bytes:
    """The body without the encodings that the headers name; those that aren't known here are left."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for coding in reversed(re.split(r"[,\s]+", headers.get("content-encoding", "").lower())):
        if coding in ("gzip", "x-gzip"):
            body = _unpacked(body, 16 + zlib.MAX_WBITS)
        elif coding == "deflate":
            # Some servers leave out the two bytes in front, which make a multiple of 31.
            body = _unpacked(body, zlib.MAX_WBITS if int.from_bytes(body[:2], "big") % 31 == 0 else -zlib.MAX_WBITS)
    return body


def parse_response(block: bytes) -> tuple[str, dict[str, str], str]:
    """(status line, headers with names in lower case, body as text) of an HTTP response.

    A block without an HTTP status line is all body.  A header that is there several times has a line
    for each value.  The character set is the
    header's, else the page's own, else UTF-8.
    """
    status, headers, body = "", {}, block
    if block[:5] == b"HTTP/":
        m = HEAD_END.search(block)
        head, body = (block[: m.start()], block[m.end() :]) if m else (block, b"")
        status, *lines = head.decode("latin-1").splitlines()
        for name, _, value in (x.partition(":") for x in lines):
            name = name.strip().lower()
            headers[name] = f"{headers[name]}\n{value.strip()}" if name in headers else value.strip()
        body = decoded_body(headers, body)
    m = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return status, headers, body.decode(m[1] if m else "utf-8", "replace")
    except LookupError:
        return status, headers, body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """All visible text of a page, a line for each block."""
    text = TAG.sub("", BLOCK_TAG.sub("\n", HIDDEN.sub(" ", page).replace("\n", " ")))
    return "\n".join(x for x in (" ".join(line.split()) for line in html.unescape(text).split("\n")) if x)


def page_metadata(page: str) -> dict:
    title = TITLE.search(page)
    return {
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "metas": [{"name": n, "content": html.unescape(a or b)} for n, a, b in META.findall(page)],
        "links": [{"path": f"{tag.lower()}@{attribute.lower()}", "url": html.unescape(a or b or c)} for tag, attribute, a, b, c in LINK.findall(page)],
    }


def _derived(record_id: str, kind: str) -> str:
    """The same id on each run, so that a task that runs again writes the same records.

    A source without an id is known by its target, date and digest.
    """
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id}')}>"


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """Two records for each row of `responses`: (key, record_id, type, refers_to, target_uri, date, content_type, block_digest, block).

    `responses` has, beside `key`, the columns record_id, target_uri, date (as in the
    header) and block, the HTTP response as it was captured.  It may have a column warc_headers, a map with
    the other headers of the source record, such as its payload digest.  A null block counts as
    empty; null headers stay null.
    """
    kept = F.to_json("warc_headers") if "warc_headers" in responses.columns else F.lit(None).cast("string")

    @F.arrow_udf("array<struct<record_id: string, type: string, content_type: string, block_digest: string, block: string>>")
    def derive(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for *texts, blocks in batches:
            rows = []
            for record_id, target, date, source, raw in zip(*(t.to_pylist() for t in texts), blocks, strict=True):
                raw = raw.as_py() or b""
                status, headers, page = parse_response(raw)
                identity = record_id or f"{target} {date} {digest(raw)}"
                about = {"source": {"block_digest": digest(raw), "length": len(raw), "headers": json.loads(source or "{}")}, "http": {"status": status, "headers": headers}, "html": page_metadata(page)}
                row = []
                for kind, content_type, block in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)), ("conversion", "text/plain", plain_text(page))):
                    row.append({"record_id": _derived(identity, kind), "type": kind, "content_type": content_type, "block_digest": digest(block.encode("utf-8", "replace")), "block": block})
                rows.append(row)
            yield pa.array(rows, pa.list_(pa.struct([(n, pa.string()) for n in ("record_id", "type", "content_type", "block_digest", "block")])))

    found = responses.select(key, F.col("record_id").alias("refers_to"), "target_uri", "date", F.explode(derive("record_id", "target_uri", "date", kept, "block")).alias("r"))
    return found.select(key, "r.record_id", "r.type", "refers_to", "target_uri", "date", "r.content_type", "r.block_digest", "r.block")


def as_warc(records: DataFrame) -> DataFrame:
    """(value): each derived record with its headers as it stands in a WARC file, ready for Spark's text writer with `lineSep` CR LF CR LF."""
    headers = [("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    return records.select(F.concat(F.concat_ws("\r\n", F.lit(VERSION), *lines, length), F.lit("\r\n\r\n"), F.col("block")).alias("value"))
