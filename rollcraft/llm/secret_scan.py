"""Find secrets in texts, also under layers of encoding.

A text is scanned for assignments of credentials, access keys and long
hexadecimal strings.  Then its encoded stretches are unwrapped - percent signs of
URLs, Unicode escapes, base64, and gzip or zlib inside base64 - and each layer is
scanned and unwrapped in turn, until no layer holds another.  A layer that was
seen before at the same place is not opened again.  What a layer hides is reported at the place in
the original text that it was decoded from.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

RUN = re.compile(r"\S+")
URL_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64_STRETCH = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 over several lines, which may be indented or quoted.
BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+(?:\r\n?|\n)[ \t>]*+[A-Za-z0-9+/_-]++)+={0,2}")
BASE64_DIGITS = re.compile(r"[A-Za-z0-9+/_-]+")
#: Text inside bytes that are otherwise none: UTF-8 without control characters, long enough not to stand there by chance.
TEXT_IN_BYTES = re.compile(rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}){12,}")
#: How the digits of gzip and zlib data begin, behind the end of a name or path.
PACKED_BEHIND_NAME = re.compile(r"(?<=[/_-])(?:H4sI|e[A-P])")
#: A compressed layer is read up to this many characters; what follows is reported as an `unread` span.
MOST_EXPANDED = 1 << 26


class Span(NamedTuple):
    """A finding: `kind`, and from where to where it stands in the original text (in characters, end exclusive)."""

    kind: str
    start: int
    end: int
    depth: int


@dataclass
class Layer:
    """Decoded text; character k stands for the characters from starts[k] to ends[k] of the original text."""

    text: str
    starts: Sequence[int]
    ends: Sequence[int]
    depth: int


class Same(Sequence):
    """One number, many times."""

    def __init__(self, value: int, size: int):
        self.value, self.size = value, size

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at):
        return Same(self.value, len(range(self.size)[at])) if isinstance(at, slice) else self.value


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in a text as it is."""
    if ASSIGN_HINT.search(text):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def _unescaped(layer: Layer, start: int, end: int, escape: re.Pattern, decode) -> Layer | None:
    """The stretch with its escapes decoded; the characters of a decoded piece share its place evenly.

    Escapes that stand for no text stay as they are; None if there are no others.
    """
    text, starts, ends, at = [], array("q"), array("q"), start
    for m in escape.finditer(layer.text, start, end):
        here = m.start()
        for size, plain in decode(m[0]):
            if plain is not None:
                text += layer.text[at:here], plain
                for a, b, n in ((at, here, here - at), (here, here + size, len(plain))):
                    starts.extend(layer.starts[a + k * (b - a) // n] for k in range(n))
                    ends.extend(layer.ends[a + max((k + 1) * (b - a) // n, 1) - 1] for k in range(n))
                at = here + size
            here += size
    if not text:
        return None
    starts.extend(layer.starts[at:end])
    ends.extend(layer.ends[at:end])
    return Layer("".join([*text, layer.text[at:end]]), starts, ends, layer.depth + 1)


def _percent(run: str) -> Iterator[tuple[int, str | None]]:
    """(length in the run, text) of its pieces; bytes that aren't UTF-8 have no text."""
    for m in re.finditer("[\udc80-\udcff]+|[^\udc80-\udcff]+", bytes.fromhex(run.replace("%", "")).decode(errors="surrogateescape")):
        yield 3 * len(m[0].encode(errors="surrogateescape")), None if "\udc80" <= m[0][0] <= "\udcff" else m[0]


def _unicode(run: str) -> Iterator[tuple[int, str | None]]:
    yield len(run), bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _readable(data: bytes) -> str | None:
    """The bytes as text if they are UTF-8 without control characters."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if not re.search(r"[\x00-\x08\x0e-\x1f\x7f]", text) else None


def _expanded(data: bytes) -> tuple[bytes, bool] | None:
    """(content of all gzip members or of zlib data, whether more follows)."""
    if data[:2] != b"\x1f\x8b" and not (data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0):
        return None
    out, total = [], 0
    while data and total < MOST_EXPANDED:
        reader = zlib.decompressobj(47)
        try:
            out.append(reader.decompress(data, MOST_EXPANDED - total))
        except zlib.error:
            break
        total += len(out[-1])
        data = reader.unconsumed_tail or reader.unused_data
    return (b"".join(out), total >= MOST_EXPANDED and bool(data)) if out else None


def _unpacked(data: bytes, where: tuple[int, int], depth: int, spans: set[Span]) -> Layer | None:
    """What compressed data holds, through all its layers; None if it isn't compressed.

    Data that unpacks to what was there before is a cycle and ends the way down.
    """
    known: set[bytes] = set()
    while (digest := hashlib.sha256(data).digest()) not in known and (inner := _expanded(data)):
        known.add(digest)
        data, more = inner
        if more:
            spans.add(Span("unread", *where, depth))
            break
    if not known:
        return None
    text = data.decode(errors="replace")
    return Layer(text, Same(where[0], len(text)), Same(where[1], len(text)), depth)


def _placed(layer: Layer, text: str, digits: Sequence[int], at: int = 0) -> Layer:
    """A layer of text that starts with byte `at` of what the digits stand for; byte k comes from the digits at 4 k / 3."""
    starts, ends = array("q"), array("q")
    for c in text:
        n = len(c.encode())
        starts.append(layer.starts[digits[at * 4 // 3]])
        ends.append(layer.ends[digits[min(((at + n) * 4 + 2) // 3, len(digits)) - 1]])
        at += n
    return Layer(text, starts, ends, layer.depth + 1)


def _decoded(code: str) -> bytes | None:
    code = code.rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(code + "=" * (-len(code) % 4), validate=True)
    except binascii.Error:
        return None


def _from_base64(layer: Layer, lines: list[tuple[int, int]], spans: set[Span]) -> Layer | None:
    """What the digits of one or more lines, given by start and end, stand for together."""
    data = _decoded("".join(layer.text[a:b] for a, b in lines))
    if data is None:
        return None
    packed = _unpacked(data, (layer.starts[lines[0][0]], layer.ends[lines[-1][1] - 1]), layer.depth + 1, spans)
    if packed or (text := _readable(data)) is None:
        return packed
    return _placed(layer, text, range(*lines[0]) if len(lines) == 1 else [k for a, b in lines for k in range(a, b)])


def _base64_in(layer: Layer, start: int, end: int, spans: set[Span]) -> Iterator[Layer]:
    """What a stretch of digits stands for, or texts and compressed data in it if it begins with a name or path."""
    if whole := _from_base64(layer, [(start, end)], spans):
        yield whole
        return
    code = layer.text[start:end].rstrip("=")
    for skipped in range(4):
        # One digit alone can't end a code.
        own = code[skipped : len(code) - ((len(code) - skipped) % 4 == 1)]
        for m in TEXT_IN_BYTES.finditer(_decoded(own) or b""):
            yield _placed(layer, m[0].decode(), range(start + skipped, start + skipped + len(own)), m.start())
    for m in PACKED_BEHIND_NAME.finditer(code):
        # The first digits tell most names from data.
        if _expanded(_decoded(code[m.start() : m.start() + 64]) or b"") and (data := _decoded(code[m.start() :])) and (
                packed := _unpacked(data, (layer.starts[start + m.start()], layer.ends[end - 1]), layer.depth + 1, spans)):
            yield packed


def _wrapped_base64(layer: Layer, spans: set[Span]) -> Iterator[Layer]:
    """Base64 that is broken into lines of one width and a shorter last one.

    The line before may start the code behind a name, or be no part of it, and so may the shorter one end it.
    """
    for m in BASE64_LINES.finditer(layer.text):
        lines = [d.span() for d in BASE64_DIGITS.finditer(layer.text, *m.span())]
        widths = [b - a for a, b in lines]
        first = 0
        while first < len(lines) - 1:
            last = first + 1
            while last + 1 < len(lines) and widths[last + 1] == widths[last]:
                last += 1
            tail = last + (last + 1 < len(lines) and widths[last + 1] < widths[last])
            tries = dict.fromkeys((a, b) for a in (first, first + 1) for b in (tail, last) if a < b)
            found = next(((b, x) for a, b in tries if (x := _from_base64(layer, lines[a : b + 1], spans))), None)
            if found:
                yield found[1]
            first = found[0] + 1 if found else last


def _layers_in(layer: Layer, spans: set[Span]) -> Iterator[Layer | None]:
    for mark, escape, decode in (("%", URL_ESCAPE, _percent), ("\\u", UNICODE_ESCAPE, _unicode)):
        if mark in layer.text:
            # Everything between white space around an escape belongs to it.
            yield from (_unescaped(layer, *m.span(), escape, decode) for m in RUN.finditer(layer.text) if escape.search(layer.text, *m.span()))
    for m in BASE64_STRETCH.finditer(layer.text):
        yield from _base64_in(layer, *m.span(), spans)
    yield from _wrapped_base64(layer, spans)


def secret_spans(text: str) -> list[Span]:
    """All findings in a text, by start, then in the order of KINDS; one found in several layers counts once."""
    spans: set[Span] = set()
    places: set[tuple[str, int, int]] = set()
    seen = {(text, 0, len(text))}
    work = deque([Layer(text, range(len(text)), range(1, len(text) + 1), 0)])
    while work:
        layer = work.popleft()
        for kind, start, end in scan(layer.text):
            place = kind, layer.starts[start], layer.ends[end - 1]
            if place not in places:
                places.add(place)
                spans.add(Span(*place, layer.depth))
        for inner in _layers_in(layer, spans):
            if inner and inner.text and (known := (inner.text, inner.starts[0], inner.ends[-1])) not in seen:
                seen.add(known)
                work.append(inner)
    order = {k: n for n, k in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s.start, order.get(s.kind, len(KINDS)), s.end, s.depth))


def redacted(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """The text with each stretch of overlapping findings replaced by `mark`."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += text[at : s.start], mark
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `secrets`, an array of (kind, start, end, depth), and `redacted_text`.

    `depth` is the number of layers around a finding, 0 for what stands in the
    text itself.  A null text has no findings and stays null.
    """

    @F.arrow_udf("secrets array<struct<kind: string, start: int, end: int, depth: int>>, redacted string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())]))
        for texts in batches:
            found, clean = [], []
            for x in texts:
                plain = x.as_py()
                spans = secret_spans(plain) if plain else []
                found.append([s._asdict() for s in spans])
                clean.append(redacted(plain, spans) if spans else None)
            yield pa.StructArray.from_arrays([pa.array(found, kind), pa.array(clean, pa.string())], ["secrets", "redacted"])

    # Only texts with findings come back from Python.
    return docs.withColumn("_found", find(F.col(text))).withColumns(
        {"secrets": F.col("_found.secrets"), "redacted_text": F.coalesce("_found.redacted", text)}).drop("_found")


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts of each kind that stands in the text as it is, their digest, and all spans as kind:start:end."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    plain = F.filter("secrets", lambda s: s["depth"] == 0)

    def count(kind: str):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs.select(doc_id, text), text).withColumn("plain", plain).select(
        doc_id, *map(count, KINDS), F.sha2(listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
