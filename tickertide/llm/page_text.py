"""The main text of web pages, by importance of their branches across a site.

Pages of one host are merged into a site style tree: a node stands for all
elements with the same path of tags and classes.  A node whose content or
layout is much the same on all pages has low entropy and so low importance,
like a menu; one that differs from page to page is important, like an article.
Elements whose role is declared, such as ``nav`` or ``class="ad"``, need no
statistics.  Branches of low importance are cut out of each page and the rest
is its text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.work import cut

# Elements whose content is code or controls, never text to read.
_SKIPPED = frozenset("head script style noscript template svg math iframe object canvas select textarea button datalist audio video".split())
# Their content runs up to their own end tag, whatever it looks like.
_RAW = frozenset("script style noscript template iframe textarea title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that say themselves that they are not the article.
_ASIDE = frozenset("nav footer aside form menu dialog".split())
_MAIN = frozenset("article main".split())
# Elements inside a line of text; all others separate blocks.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Text blocks whose end tag is often left out; a new block ends them.
_LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th option".split())
# Words that mark a branch as something other than the article wherever they stand in a class or role.
_CLEAR = frozenset(
    """ad ads advert adverts advertisement adbox advertising sponsored promo cookie cookies gdpr sidebar nav navbar navigation breadcrumb
    breadcrumbs footer contentinfo complementary comments disqus newsletter popup modal toolbar pagination pager""".split()
)
# Words that articles use for their subjects too; they count if the rest of the name speaks of layout only.
_VAGUE = frozenset(
    """banner sponsor promotion consent notice notices menu comment reply replies respond share sharing social related recommended
    subscribe subscription signup login overlay widget search skip reader user""".split()
)
_LAYOUT = frozenset(
    """area article articles bar block body bottom box btn button buttons container content copy count desktop entry fixed form group icon
    icons inner item items left link links list main media mobile module outer page panel post posts right row section site slot small
    sticky stories story text thread title top unit wide wrap wrapper""".split()
)
# Names with such words tell what a page is about or has, not what the branch is.
_TOPIC = frozenset("category hoc has is no tag with without".split())
_HEAD_WORDS = frozenset("header masthead topbar".split())
_SITE_WORDS = frozenset("bar container fixed global inner main site sticky top wrap wrapper".split())

_VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)"""
_TAG = re.compile(rf"""<(/?)([a-zA-Z][^\s/>]*)((?:{_VALUE}|[^>])*+)>""")
_ATTRIBUTE = re.compile(rf"""([^\s=/>"']+)\s*({_VALUE})?""")
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

_NODES = "host string, path long, layout long, content long, page long"
_PRIME, _BASE = (1 << 61) - 1, 0x1B873593CC9E2D51


def _digest(*parts: object) -> int:
    data = "\n".join(map(str, parts)).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


def _fold(digest: int, part: int) -> int:
    """The digest of a sequence with one more part."""
    return (digest * _BASE + part + 1) % _PRIME


@dataclass(slots=True)
class _Element:
    tag: str
    path: int
    aside: bool
    main: bool
    #: Digest of the paths of its children.
    layout: int = 0
    #: Its first text among those of the page, and the first after it.
    start: int = 0
    end: int = 0


def _attributes(source: str) -> dict[str, str]:
    """Attribute values by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for match in _ATTRIBUTE.finditer(source):
        value = (match[2] or "")[1:].strip()
        found.setdefault(match[1].lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    return found


def _named_aside(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether class, id or role mark an element as something other than the article."""
    for kind in ("class", "role", "id"):
        for name in attributes.get(kind, "").split():
            if kind == "id" and (tag == "section" or tag in _LINES):
                # Such ids are often made from headings.
                if name.lower() in _CLEAR | _VAGUE:
                    return True
                continue
            parts = {part.lower() for part in _PART.findall(name) if len(part) > 1}
            if parts & _TOPIC:
                continue
            if kind != "id" and parts & _CLEAR:
                return True
            if parts & (_CLEAR | _VAGUE) and parts <= _CLEAR | _VAGUE | _LAYOUT:
                return True
            if not in_article and parts & _HEAD_WORDS and parts <= _HEAD_WORDS | _SITE_WORDS:
                return True
    return False


def _spaced(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _read(page: str, pruned: frozenset[int], by_name: bool, nodes: list[_Element] | None = None) -> tuple[list[str], list[str]]:
    """The texts inside the declared article, and those of the whole page, without aside and pruned branches.

    ``nodes`` collects the containers outside aside branches.  Memory grows with
    the page, not with how deep its elements lie.
    """
    root = _Element("", 0, False, False)
    stack, article, everything, line = [root], [], [], []
    opened: Counter[str] = Counter()
    at, size = 0, len(page)

    def end_line() -> None:
        text = _spaced("".join(line))
        line.clear()
        if text and stack[-1].tag == "head":
            close_from(len(stack) - 1)
        if text and not stack[-1].aside:
            everything.append(text)
            if stack[-1].main:
                article.append(text)

    def close_from(depth: int) -> None:
        for element in stack[depth:]:
            element.end = len(everything)
            opened[element.tag] -= 1
        del stack[depth:]

    while at < size:
        start = page.find("<", at)
        if start < 0:
            line.append(page[at:])
            break
        if start > at:
            line.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        found = _TAG.match(page, start)
        if not found:
            if page[start + 1 : start + 2] in ("!", "?", "/"):
                end = page.find(">", start)
                at = size if end < 0 else end + 1
            elif page[start + 1 : start + 2].isalpha() and page.find(">", start) < 0:
                at = size  # a tag cut off at the end of the page
            else:
                line.append("<")
                at = start + 1
            continue
        at = found.end()
        closing, tag, source = found[1], found[2].lower(), found[3]
        if tag in _INLINE:
            continue
        end_line()
        if closing:
            if opened[tag] > 0:
                close_from(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = size if not end else end.start()
            if end:
                close = page.find(">", at)
                at = size if close < 0 else close + 1
            continue
        # A slash ends an element at once, unless it belongs to a value without quotes.
        if tag in _VOID or source[-2:] in ("/", " /", '"/', "'/"):
            continue
        # All that a head can hold was passed over above, so anything else ends one without an end tag.
        if (tag in _LINES and stack[-1].tag == tag) or stack[-1].tag == "head":
            close_from(len(stack) - 1)
        parent = stack[-1]
        attributes = _attributes(source) if source else {}
        names = [part.lower() for kind in ("class", "id", "role") for part in _PART.findall(attributes.get(kind, ""))]
        path = _digest(parent.path, tag, *names)
        main = tag in _MAIN or attributes.get("role", "").lower() == "main" or attributes.get("id", "").lower() == "main"
        aside = (
            parent.aside
            or tag in _SKIPPED
            or tag in _ASIDE
            or (tag == "header" and not parent.main)
            or path in pruned
            or "hidden" in attributes
            or attributes.get("aria-hidden", "").lower() == "true"
            or "display:none" in attributes.get("style", "").lower().replace(" ", "")
            or (by_name and not main and bool(names) and tag not in ("html", "body") and _named_aside(tag, attributes, parent.main))
        )
        element = _Element(tag, path, aside, parent.main or main, start=len(everything))
        parent.layout = _fold(parent.layout, path)
        stack.append(element)
        opened[tag] += 1
        if nodes is not None and not aside and tag not in _LINES and not main and tag not in ("html", "body"):
            nodes.append(element)
    end_line()
    close_from(0)
    return article, everything


def page_text(page: str | None, pruned: frozenset[int] = frozenset(), by_name: bool = True) -> str:
    """The main text of one page: the declared article if it has text, else all that is left of the page."""
    article, everything = _read(page or "", pruned, by_name)
    return " ".join(article or everything)


def _page_nodes(page: str, by_name: bool) -> tuple[int, dict[int, tuple[int, int]]]:
    """A digest of the page's text, and for each path those of the layout and content of its elements."""
    elements: list[_Element] = []
    _, texts = _read(page, frozenset(), by_name, elements)
    # With the digests of all beginnings of the page, that of any stretch follows at once.
    so_far = list(accumulate((_digest(text) for text in texts), _fold, initial=0))
    merged: dict[int, tuple[int, int]] = {}
    for element in elements:
        # The first power accounts for the stretch's length, so equal stretches are equal wherever they stand.
        content = (so_far[element.end] - so_far[element.start] * pow(_BASE, element.end - element.start, _PRIME)) % _PRIME
        layout, contents = merged.get(element.path, (0, 0))
        merged[element.path] = _fold(layout, element.layout), _fold(contents, content)
    return so_far[-1], merged


def _site_nodes(by_name: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each page's containers by path, with digests of their layout, their content and the page."""
        for batch in batches:
            rows: list[tuple] = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                whole, merged = _page_nodes(page or "", by_name)
                rows += [(host, path, layout, content, whole) for path, (layout, content) in merged.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["host", "path", "layout", "content", "page"])

    return read


def branch_importance(pages: DataFrame, by_name: bool = True) -> DataFrame:
    """Per host and path: how many different pages have the branch, and its importance from 0 to 1.

    ``pages`` has host and html; a path is a digest of tags and names from the
    root down.  Importance is the entropy of the branch's
    layouts or of its contents over the pages, whichever is larger, relative to
    all being different.  Copies of a page count once.  A
    branch of one page has no importance, null.
    """
    nodes = pages.select("host", "html").mapInArrow(_site_nodes(by_name), _NODES).distinct()

    def entropy(feature: str) -> DataFrame:
        counts = nodes.groupBy("host", "path", feature).agg(F.count("*").alias("n"))
        spread = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("same"))
        return spread.select("host", "path", "pages", (1 - F.try_divide("same", F.col("pages") * F.log2("pages"))).alias("importance"))

    both = entropy("layout").unionByName(entropy("content"))
    return both.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("importance").alias("importance"))


def extract_text(pages: DataFrame, least_pages: int = 5, least_importance: float = 0.3, by_name: bool = True) -> DataFrame:
    """The main text of every page: page_id, url and text.

    ``pages`` needs page_id, url and html.  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by one
    space in page order.  Branches below ``least_importance`` are removed where
    their host has ``least_pages`` different pages with them; declared articles
    and single paragraphs are not.  ``by_name`` also removes branches whose class,
    id or role names them, such as ``reader-comments``; without it, only tags and
    the site's statistics decide.  A null page has an empty text.  Pages
    without a host in their url share one tree.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))
    weak = branch_importance(pages, by_name).where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    weak = cut(weak.groupBy("host").agg(F.collect_set("path").alias("pruned")), "weak-branches")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pruned = [frozenset(x or ()) for x in batch.column("pruned").to_pylist()]
            texts = [page_text(page, cuts, by_name) for page, cuts in zip(batch.column("html").to_pylist(), pruned, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return pages.join(weak, "host", "left").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
