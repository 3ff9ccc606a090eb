"""Secrets under layers of encoding, web pages, WARC records and token files.  All credentials here are made up."""

from __future__ import annotations

import base64
import gzip
import json
import random
import re
import urllib.parse
import zlib

import numpy as np
import pytest

from rollcraft.llm import html_text, secret_scan, token_files, warc

# Invented for the tests; it opens nothing.
SECRET = "password=Tr0ub4dor-and-3"


def _spans(text):
    return [(s.kind, text[s.start : s.end], s.depth) for s in secret_scan.secret_spans(text)]


def test_plain_secrets():
    hexed, key = "0123456789abcdef" * 2, "AKIA" + "Z9" * 8
    text = f"ü {SECRET}, token: short; {key} {hexed}"
    assert _spans(text) == [("assign", SECRET, 0), ("access", key, 0), ("hex", hexed, 0)]
    # A match that is too short still uses up its characters.
    assert _spans("password=token:12345678") == []


@pytest.mark.parametrize("wrap", [
    lambda s: "".join(f"%{b:02X}" for b in s.encode()),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: urllib.parse.quote(base64.b64encode(base64.b64encode(s.encode())).decode()),
])
def test_wrapped_secrets_map_to_their_place(wrap):
    text = f"é before {wrap(SECRET)} after"
    (span,) = (s for s in secret_scan.secret_spans(text) if s.kind == "assign")
    assert span.depth > 0
    assert text[span.start : span.end] in wrap(SECRET)
    assert len(text[span.start : span.end]) >= len(wrap(SECRET)) - 4
    assert secret_scan.redacted(text, secret_scan.secret_spans(text)).startswith("é before [SECRET]")


def test_each_copy_of_a_wrapped_secret_is_found():
    code = base64.b64encode(SECRET.encode()).decode()
    text = f"first {code} then {code}\nlast {code}"
    spans = secret_scan.secret_spans(text)
    assert [s.start for s in spans] == [k for k in range(len(text)) if text.startswith(code, k)]
    assert secret_scan.redacted(text, spans) == "first [SECRET] then [SECRET]\nlast [SECRET]"


def test_escapes_that_stand_for_no_text_hide_nothing():
    # Made up: Latin-1 escapes beside UTF-8 ones.
    for before in ("?q=caf%E9&", "?q=caf%E9%26", "%FF%FE%26"):
        text = f"{before}password%3DTr0ub4dor-and-3 x"
        (span,) = secret_scan.secret_spans(text)
        assert text[span.start : span.end] == "password%3DTr0ub4dor-and-3"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("between", ["\n", "\r\n", "\n> ", "\n    "])
@pytest.mark.parametrize("after", ["", "\nThanks", "\nThanks for all"])
def test_base64_over_several_lines(pack, between, after):
    # The secret crosses the end of the first line; the words around it are made up and don't repeat.
    inside = "the words before it are many and long " + "so " * 4 + SECRET + " " + " ".join(str(k * k) for k in range(90))
    code = base64.b64encode(pack(inside.encode())).decode()
    lines = [code[k : k + 76] for k in range(0, len(code), 76)]
    text = f"Mail:{between}{between.join(lines)}{after}"
    spans = secret_scan.secret_spans(text)
    whole = max(spans, key=lambda s: s.end - s.start)
    at = 0 if pack is gzip.compress else inside.index(SECRET) * 4 // 3
    assert text[whole.start :].startswith(code[at : at + 8])
    assert secret_scan.redacted(text, spans).count("[SECRET]") == 1
    if pack is gzip.compress:
        assert whole.end >= text.index(lines[-1])


@pytest.mark.parametrize("text", ["x" * 1_000_000 + "%", "文" * 300_000 + "%41", "\\" * 300_000 + "\\u0041" + "%" * 300_000, "/H4sI" * 20_000])
def test_long_runs_without_white_space_end(text):
    # Made up; each would take hours if time grew with the square of the length.
    assert secret_scan.secret_spans(text) == []


def test_data_that_unpacks_to_itself_ends(monkeypatch):
    # Made up: "unpacking" only turns the data round, so the second step is the data again.
    monkeypatch.setattr(secret_scan, "_expanded", lambda data: (data[::-1], False))
    assert secret_scan.secret_spans(base64.b64encode(b"some data in a circle").decode()) == []


def test_all_members_of_packed_data_are_read():
    code = base64.b64encode(gzip.compress(b"nothing") + gzip.compress(SECRET.encode())).decode()
    assert _spans(f"see {code}") == [("assign", code, 1)]


@pytest.mark.parametrize("before", ["/api/v1/", "tok-", "a_b_", "https://x.org/q/"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
def test_base64_behind_a_name_or_path(before, pack):
    code = base64.b64encode(pack(SECRET.encode())).decode().rstrip("=")
    (span,) = (s for s in secret_scan.secret_spans(f"go {before}{code} on") if s.kind == "assign")
    assert span.start in range(3 + len(before) - 1, 3 + len(before) + 2) and span.end in range(3 + len(before + code) - 1, 4 + len(before + code))


def test_plain_secrets_equal_brute_force():
    pick = random.Random(2)
    parts = ["password", "TOKEN", "api_key", "apikey", "=", ": ", '"', "'", " ", "AKIA", "Z9Z9Z9Z9Z9Z9", "0123456789abcdef", "ſecret", "-", "abc", "\n", "é", "x.y/z"]
    for _ in range(2000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(1, 14)))
        want = [("assign", *m.span()) for m in re.finditer(r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted((s.kind, s.start, s.end) for s in secret_scan.secret_spans(text) if not s.depth) == sorted(want)


def test_findings_as_columns(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, f"x {SECRET}"), (3, "plain")], "doc_id long, text string")
    got = {(r.doc_id, r.text): (len(r.secrets), r.redacted_text) for r in secret_scan.find_secrets(docs).collect()}
    assert got == {(1, None): (0, None), (2, ""): (0, ""), (3, f"x {SECRET}"): (1, "x [SECRET]"), (3, "plain"): (0, "plain")}
    report = {r.text if "text" in r else r.spans for r in secret_scan.secret_report(docs).collect()}
    assert report == {"", f"assign:2:{2 + len(SECRET)}"}


PAGE = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><a href=/x>Home, sweet home.</a></nav>
<div class="cookie-notice">We use cookies, as all do.</div><article><h1>A &amp; B</h1><p>First   part,
with <b>bold</b> text.<p>Short<br>line</p></article><div id=comments><p>Nice text, thanks. Really.</p></div>
<form><label>Mail</label></form><footer>&copy; Me</footer></body></html>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "A & B\n\nFirst part, with bold text.\n\nShort line"
    plain = PAGE.replace("article>", "section>")
    assert html_text.main_text(plain) == html_text.main_text(PAGE)
    assert html_text.main_text("") == html_text.main_text("<nav>Menu</nav>") == ""
    assert html_text.main_text("<p>Cut off &lt;here&gt; <a hre") == "Cut off <here>"


LONG = "This is a sentence of the story, and it goes on for a while; then it ends. " * 4


@pytest.mark.parametrize("tag", ["article", "div"])
def test_lists_tables_and_headings_belong_to_the_article(tag):
    page = f"""<body><div><a href="/">Home</a></div><{tag}><header><h1>Short title</h1></header><p>{LONG}<p>{LONG}
<ul><li>Two eggs<li>Some flour</ul><table><tr><th>Size<td>10</table><div><p>{LONG}</div></{tag}></body>"""
    title = ["Short title"] if tag == "article" else []
    assert html_text.main_text(page).split("\n\n") == [*title, LONG.strip(), LONG.strip(), "Two eggs", "Some flour", "Size", "10", LONG.strip()]


@pytest.mark.parametrize("tag", ["main", "article", "section"])
@pytest.mark.parametrize("wrapper", ["site-content has-sidebar", "content-sidebar-wrap"])
def test_layout_names_around_the_article(wrapper, tag):
    page = f"""<body><div class="{wrapper}"><{tag}><p>{LONG}<p>{LONG}</{tag}><div class="sidebar"><p>Other news, in short.</div></div>
<div id="comments"><p>Nice text, thanks.</div></body>"""
    assert html_text.main_text(page).split("\n\n") == [LONG.strip()] * 2


def test_long_comments_are_no_article():
    for comment in ("<p>{}", '<article class="comment-body"><p>{}</article>'):
        page = f"""<body><article><p>{LONG}</article><div id="comments">{comment.format(LONG) * 5}</div></body>"""
        assert html_text.main_text(page) == html_text.main_text(page.replace("article>", "section>")) == LONG.strip()


@pytest.mark.parametrize("part", [
    '<header class="entry-header"><h1>{}</h1></header>', '<h2 class="section-header">{}</h2>', '<div class="related-data"><table><tr><td>{}</table></div>',
    '<a href="x"">{}</a>', '<ul><li><a href="/a">{}</a></ul>'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_parts_of_an_article_stay(part, tag):
    # Outside an article element, names count for what surrounds a text.
    if tag == "div" and "class" in part:
        pytest.skip("named as a surrounding")
    page = f"<body><nav><a href=/>Home</a></nav><{tag}><p>{LONG}{part.format('Eggs and flour')}<p>{LONG}</{tag}><footer>Me</footer></body>"
    assert " ".join(html_text.main_text(page).split()) == " ".join(f"{LONG} Eggs and flour {LONG}".split())


@pytest.mark.parametrize("name", ["ad", "ad-slot", "related-posts", "cookie-notice", "comments", "comment-list", "social share-buttons"])
def test_surroundings_inside_an_article_go(name):
    page = f'<body><article><p>{LONG}<div class="{name}"><p>Other words, in short.</div><p>{LONG}</article></body>'
    assert html_text.main_text(page).split("\n\n") == [LONG.strip()] * 2


def test_null_pages(spark):
    got = html_text.extract(spark.createDataFrame([(1, None), (2, PAGE)], "page_id long, html string")).orderBy("page_id").collect()
    assert [bool(r.text) for r in got] == [False, True]


def test_warc_records_refer_to_their_response(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + "<title>Caf\xe9</title><p>Au <b>lait</b><p><a href='/m'>Menu</a>".encode("latin-1")
    rows = spark.createDataFrame([(1, "<urn:uuid:1>", "http://a/", "2026-01-15T00:00:00Z", block), (2, None, None, None, None)], "k int, record_id string, target_uri string, date string, block binary")
    records = warc.derivatives(rows, "k")
    got = {(r.k, r.type): r for r in records.collect()}
    assert len(got) == 4
    text, about = got[1, "conversion"], json.loads(got[1, "metadata"].block)
    assert text.block == "Au lait\nMenu" and text.refers_to == "<urn:uuid:1>" and text.block_digest == warc.digest(text.block.encode())
    assert about["html"]["title"] == "Café" and about["html"]["links"] == [{"path": "a@href", "url": "/m"}]
    assert about["source"]["block_digest"] == warc.digest(block) and about["http"]["headers"]["content-type"].startswith("text/html")
    lines = warc.as_warc(records.filter("k = 1 AND type = 'conversion'")).first().value.split("\r\n")
    assert lines[0] == "WARC/1.1" and "WARC-Refers-To: <urn:uuid:1>" in lines and lines[-1] == text.block


def test_encoded_bodies_and_repeated_headers():
    page = "<p>" + "Grüße aus Köln. " * 3000
    packed = gzip.compress(page[:9000].encode()) + gzip.compress(page[9000:].encode())
    chunks = b"".join(f"{len(c):X};x=y\r\n".encode() + c + b"\r\n" for c in (packed[:100], packed[100:])) + b"0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n"
    _, headers, body = warc.parse_response(head + b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n" + chunks)
    assert body == page and headers["set-cookie"] == "a=1\nb=2"
    for packed in (zlib.compress(page.encode()), zlib.compress(page.encode())[2:-4]):
        assert warc.parse_response(head + b"Content-Encoding: deflate\r\n\r\n" + packed)[2] == page
    # Headers that promise an encoding which isn't there.
    for header in (b"Transfer-Encoding: chunked", b"Content-Encoding: gzip", b"Content-Encoding: br"):
        assert warc.parse_response(head + header + b"\r\n\r\n<p>plain")[2] == "<p>plain"
    broken = random.Random(1).randbytes(200_000)
    assert warc.decoded_body({"content-encoding": "gzip"}, gzip.compress(broken)[:-90_000]) in (broken[:n] for n in range(50_000, 150_000))


def test_headers_of_the_source_record_are_kept(spark):
    rows = spark.createDataFrame([(1, None, "http://a/", None, b"x", {"WARC-Payload-Digest": "sha1:A"}), (2, None, "http://b/", None, b"x", None)],
                                 "k int, record_id string, target_uri string, date string, block binary, warc_headers map<string,string>")
    records = warc.derivatives(rows, "k").collect()
    assert len({r.record_id for r in records}) == 4
    assert [json.loads(r.block)["source"]["headers"] for r in records if r.type == "metadata"] == [{"WARC-Payload-Digest": "sha1:A"}, {}]
    assert warc.derivatives(rows.limit(0), "k").count() == 0


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 7)
    sizes = [3, 0, 40, 1, 6, 7, 8, 0]
    # Ids whose bytes look like the end id when read one byte off.
    docs = [np.full(n, 0x50C4, "<u2").tobytes() for n in sizes]
    frame = spark.createDataFrame([(bytearray(d),) for d in docs] + [(None,)], "ids binary").coalesce(1)
    token_files.write_token_files(frame, "ids", 50256, f"{tmp_path}/tokens", docs_per_file=100)
    got = token_files.token_counts(spark, f"{tmp_path}/tokens", 50256).orderBy("place").collect()
    assert [r.n_tokens for r in got] == [*sizes, 0]
    assert [r.first for r in got] == [sum(sizes[:k]) + k for k in range(len(sizes) + 1)]


def test_token_file_over_2_gb(spark, tmp_path):
    # A sparse file: nearly all of it takes no room on the disk.
    ends = [5, (1 << 20) - 1, 1 << 20, 1_100_000_000]
    with open(tmp_path / "large.bin", "wb") as file:
        for k in ends:
            file.seek(2 * k)
            file.write((50256).to_bytes(2, "little"))
        file.write(bytes(6))
    got = token_files.token_counts(spark, str(tmp_path), 50256).orderBy("place").collect()
    assert [(r.first, r.n_tokens) for r in got] == [(a, b - a) for a, b in zip([0, *(k + 1 for k in ends)], [*ends, ends[-1] + 4], strict=True)]
