"""Main text of web pages by the ratio of text to tags along tag paths.

A page is read into text nodes with the path of tags and classes from the root.
All nodes of one path are judged together: article text comes in long, punctuated
pieces under few paths, while menus, notices and adverts come in short ones.
The best paths show where the article is; all that stands in there belongs to it.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>|<(/?)([A-Za-z][^\s/>]*)[^<]*\Z""", re.S)
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"}
#: Tags that an opening tag of the key closes, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "aside", "nav", "header", "footer", "form", "blockquote"}
NOT_CONTENT = {"nav", "footer", "aside", "form", "head", "button", "menu", "dialog", *RAW_TEXT}
#: Words in classes, ids and roles of what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscri\w*|sidebar|side|nav\w*|menu|breadcrumbs?|header|footer|masthead|"
    r"comments?|commentlist|replies|reply|disqus|respond|share|sharing|social|related|recommend\w*|widget|pagination|pager|login|search|copyright|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
#: Those of them that name what stands beside an article also when it is longer than the article.
OTHER_TEXTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|replies|reply|disqus|respond|related|recommend\w*)(?:$|[\s_-])", re.I)
#: Inside an article, a name says so with all its parts: `related-posts`, but not `related-data` or `entry-header`.
WITHIN_ARTICLE = re.compile(
    r"(?:^|\s)(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscri\w*|sidebar|nav\w*|menu|breadcrumbs?|footer|comments?|commentlist|replies|reply|disqus|respond|"
    r"share|sharing|social|related|recommend\w*|widget|pagination|pager|login|search|copyright|complementary|contentinfo|list|items?|box|wrap|wrapper|container|area|section|block|posts?|articles?|links?|slot|bar|form|unit|inner|buttons?)(?:[_-]+|(?=\s|$)))+(?=\s|$)", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")


class Block(NamedTuple):
    """Text of a block in page order, its tag path, and how many of its characters are in links."""

    path: tuple[str, ...]
    text: str
    linked: int


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page: character references decoded, runs of white space one space.

    Unclosed tags end where browsers end them for paragraphs, list items and table
    cells; a tag cut off by the end of the page is dropped.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []  # tag, its name in paths
    pieces: list[tuple[str, bool]] = []
    owner: tuple[str, ...] = ()

    def end_block() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in pieces)).split())
        if text:
            blocks.append(Block(owner, text, sum(len(p) for p, in_link in pieces if in_link)))
        pieces.clear()

    def pop_to(k: int) -> None:
        del stack[k:]

    at, size = 0, len(page)
    while at < size:
        m = MARKUP.search(page, at)
        upto = m.start() if m else size
        if upto > at:
            if not pieces:
                owner = tuple(name for tag, name in stack if tag not in INLINE)
            pieces.append((page[at:upto], any(tag == "a" for tag, _ in stack)))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag == "br":
            pieces.append((" ", False)) if pieces else None
            continue
        if tag not in INLINE:
            end_block()
        if m[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    pop_to(k)
                    break
                if tag in INLINE and stack[k][0] not in INLINE:
                    break
        elif tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            if tag == "title" and end:
                blocks.append(Block(("title",), " ".join(html.unescape(page[at : end.start()]).split()), 0))
            at = end.end() if end else size
        elif tag not in VOID and not m[3].endswith("/"):
            closed = CLOSES.get(tag, set())
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in closed or tag not in INLINE and stack[k][0] == "p":
                    pop_to(k)
                    break
                if stack[k][0] in CONTAINERS:
                    break
            marks = " ".join(a or b or c for a, b, c in CLASSES.findall(m[3])) if m[3] else ""
            stack.append((tag, f"{tag} {marks.lower()}" if marks else tag))
    end_block()
    return blocks


def _wrappers(blocks: list[Block]) -> set[tuple[str, ...]]:
    """Paths of elements around the article, whose names tell about the page's layout (`has-sidebar`) and not about what they hold.

    They hold most of the text that is in article and main elements, or most of
    the page's text outside links.
    """
    around: dict[tuple[str, ...], int] = defaultdict(int)
    held: dict[tuple[str, ...], int] = defaultdict(int)
    for b in blocks:
        tags = [name.partition(" ")[::2] for name in b.path]
        if any(tag in NOT_CONTENT for tag, _ in tags):
            continue
        size = max(len(b.text) - b.linked, 0)
        article = max((k for k, (tag, marks) in enumerate(tags) if tag in ("article", "main") and not OTHER_TEXTS.search(marks)), default=-1)
        for k in range(article + 1):
            around[b.path[:k]] += size
        others = False
        for k, (_, marks) in enumerate(tags):
            others = others or bool(OTHER_TEXTS.search(marks))
            if not others:
                held[b.path[: k + 1]] += size
        held[()] += size
    return {p for found in (around, held) for p, n in found.items() if 2 * n > found[()]}


def _surrounding(path: tuple[str, ...], wrappers: set[tuple[str, ...]]) -> bool:
    """Whether a path runs through markup that names itself as something else than the article."""
    inside = False
    for k, name in enumerate(path):
        tag, _, marks = name.partition(" ")
        if tag in NOT_CONTENT or tag == "header" and not inside:
            return True
        named = SURROUNDINGS.search(marks) and (not inside or any(SURROUNDINGS.search(m[0]) for m in WITHIN_ARTICLE.finditer(marks)))
        if named and tag not in ("html", "body", "article", "main") and path[: k + 1] not in wrappers:
            return True
        inside |= tag in ("article", "main")
    return False


def path_ratios(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Per tag path: text per node times punctuation per node, each as a logarithm, less what is in links."""
    chars: dict[tuple[str, ...], float] = defaultdict(float)
    marks: dict[tuple[str, ...], int] = defaultdict(int)
    nodes: dict[tuple[str, ...], int] = defaultdict(int)
    for b in blocks:
        chars[b.path] += max(len(b.text) - b.linked, 0)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        nodes[b.path] += 1
    return {p: math.log1p(chars[p] / nodes[p]) * math.log1p(1 + marks[p] / nodes[p]) for p in nodes}


def _content_root(blocks: list[Block]) -> tuple[str, ...]:
    """The path of the article or main element that holds most of the text, or else of the smallest element that does."""
    held: dict[tuple[str, ...], int] = defaultdict(int)
    for b in blocks:
        for k in range(len(b.path)):
            held[b.path[:k]] += len(b.text)
    half = held[()] / 2
    root = max((p for p, n in held.items() if n > half), key=len, default=())
    for wanted in ("article", "main"):
        for k, name in enumerate(root):
            if name.split(" ")[0] == wanted:
                return root[: k + 1]
    return root


def main_text(page: str, share: float = 0.25) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none.

    A path's ratio is smoothed with those of the paths under the same parent, by
    the text they hold, so that headings and short paragraphs stay with the
    article they belong to.  Paths with at least `share` of the best smoothed ratio are
    content, and so is everything else in the element that holds most of their text:
    lists, tables and headings.  A page with an article or main element has its content in
    there.  On other pages, blocks that are mostly links are left out before its first text and after its last.
    """
    blocks = [b for b in blocks_of(page) if b.path[:1] != ("title",)]
    wrappers = _wrappers(blocks)
    blocks = [b for b in blocks if not _surrounding(b.path, wrappers)]
    within = [b for b in blocks if any(n.split(" ")[0] in ("article", "main") for n in b.path)]
    blocks = within or blocks
    ratios = path_ratios(blocks)
    held: dict[tuple[str, ...], float] = defaultdict(float)
    weighted: dict[tuple[str, ...], float] = defaultdict(float)
    for b in blocks:
        held[b.path[:-1]] += len(b.text)
        weighted[b.path[:-1]] += len(b.text) * ratios[b.path]
    smooth = {p: max(r, weighted[p[:-1]] / held[p[:-1]]) for p, r in ratios.items()}
    least = share * max(smooth.values(), default=0)
    root = _content_root([b for b in blocks if smooth[b.path] >= least])
    chosen = [b for b in blocks if smooth[b.path] >= least or b.path[: len(root)] == root]
    plain = [k for k, b in enumerate(chosen) if within or b.linked < len(b.text) * 0.6]
    return "\n\n".join(b.text for b in chosen[plain[0] : plain[-1] + 1]) if plain else ""


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """`pages` with `text`, the main text of the whole page (empty for a null page or one without an article)."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py() or "") for x in batch], pa.string())

    return pages.withColumn("text", texts(F.col(page)))
