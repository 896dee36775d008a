"""Main text of web pages, with each site's template removed.

Two kinds of page furniture go. Elements whose tag, role or class says that
they are a menu, notice, advert, comment thread and so on are skipped on the
page itself. The site's own blocks have no telling names, but they recur: the
subtrees of every page are hashed, Spark counts per host on how many different
pages each hash stands, and subtrees found on a good part of a host's pages are
deleted there. An article that was published many times is one page for this
count, so copies do not make a text a template.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelog.sources.work import stage

MIN_TEMPLATE_PAGES = 5
MIN_TEMPLATE_SHARE = 0.2
#: So many different pages are enough for a block on a host of any size.
SURE_TEMPLATE_PAGES = 20

#: Hashes of word sequences are numbers to this base, modulo this prime.
HASH_BASE = 0x1D8F3A6B5C2E4F71
HASH_PRIME = (1 << 61) - 1

FURNITURE_TAGS = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "select", "iframe", "object"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog"}
#: Words that sites use in class and id attributes.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: An element with such a name, or a form, can also be a wrapper around the
#: page: it is if it holds this share of the text, or the main element or longest
#: article and more text than stands outside such elements.
WRAPPER_SHARE = 0.9
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr", "img",
}
#: Elements that hold the words of an article; inside one they are never
#: taken for a template, since articles may quote the same passage.
PROSE_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "td", "th", "tr", "dt", "dd", "br", "hr"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?:svg|math)\b[^>]*+(?<=/)>
    |<(?P<raw>script|style|noscript|template|svg|math|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-z][^>]*+(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Page:
    """The visible text of a page in pieces, and the subtrees over them."""

    pieces: list[str] = field(default_factory=list)
    subtrees: list[tuple[str, int, int]] = field(default_factory=list)

    def text(self, without: set[int] = frozenset()) -> str:
        pieces = self.pieces
        if without:
            steps = [0] * (len(pieces) + 1)  # where deleted subtrees begin and end
            for _, start, end, key, _ in self._hashed():
                if key in without:
                    steps[start] += 1
                    steps[end] -= 1
            pieces = [" " if depth else piece for piece, depth in zip(pieces, accumulate(steps))]
        return " ".join("".join(pieces).split())

    def keys(self) -> dict[int, tuple[int, bool]]:
        """Hash of each subtree with text, with that of the page's text around it
        and whether it is a block, not a piece of prose."""
        return {key: (around, name not in PROSE_TAGS) for name, _, _, key, around in self._hashed()}

    def _hashed(self) -> Iterator[tuple[str, int, int, int, int]]:
        """Each subtree with text: name, first and last piece, hash of its name
        and words, hash of the words around it.

        Words are hashed once, as digits of one long number for each beginning
        of the page. Those of any stretch follow from two of these numbers, so
        a subtree costs the same whatever its size and that of the page.
        """
        if not self.subtrees:
            return
        words = [(m.start(), _hash(m[0])) for m in re.finditer(r"\S+", "".join(self.pieces))]
        heads = list(accumulate((digit for _, digit in words), lambda head, digit: (head * HASH_BASE + digit) % HASH_PRIME, initial=0))
        offsets, starts = list(accumulate(map(len, self.pieces), initial=0)), [at for at, _ in words]
        for name, start, end in self.subtrees:
            first, last = bisect_left(starts, offsets[start]), bisect_left(starts, offsets[end])
            if first < last:
                inside = (heads[last] - heads[first] * pow(HASH_BASE, last - first, HASH_PRIME)) % HASH_PRIME
                shift = pow(HASH_BASE, len(words) - last, HASH_PRIME)
                around = (heads[-1] - heads[last] * shift + heads[first] * shift) % HASH_PRIME
                yield name, start, end, _hash(f"{name} {inside}"), around


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _is_furniture(tag: str, attrs: str) -> bool:
    if tag in FURNITURE_TAGS:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    for m in _ATTRIBUTE.finditer(attrs):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in FURNITURE_ROLES:
            return True
    return False


def _has_furniture_name(tag: str, attrs: str) -> bool:
    if tag == "form":
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    values = ((m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attrs) if m[1].lower() in ("class", "id"))
    return any(not FURNITURE_NAMES.isdisjoint(_NAME_PARTS.findall(value)) for value in values)


class _Reader:
    """Reads markup into three nested scopes: articles, main element, body.

    Elements with furniture names are left out unless their number is in
    ``wrappers``. Without ``wrappers`` all are read, and ``boxes`` tells where
    they, the articles and the main element lie in the body's pieces.
    """

    def __init__(self, wrappers: set[int] | None) -> None:
        self.wrappers = wrappers
        self.named = 0
        self.boxes: list[tuple[str, int, int, int]] = []  # kind, number, first and last piece
        self.scopes = {"article": Page(), "main": Page(), "body": Page()}
        self.inside = {"article": 0, "main": 0, "body": 1}
        self.hidden = 0
        self.open: list[tuple[str, bool, dict[str, int], int]] = []  # tag, furniture, first piece by scope, number of a named one
        self.open_tags: Counter[str] = Counter()

    def add(self, text: str) -> None:
        if not self.hidden:
            for scope, page in self.scopes.items():
                if self.inside[scope]:
                    page.pieces.append(text)

    def start(self, tag: str, attrs: str) -> None:
        if tag not in INLINE_TAGS and self.open and self.open[-1][0] == "p":
            self.close(len(self.open) - 1)
        furniture, number = _is_furniture(tag, attrs), 0
        if _has_furniture_name(tag, attrs):
            self.named = number = self.named + 1
            furniture = furniture or self.wrappers is not None and number not in self.wrappers
        self.open.append((tag, furniture, {s: len(page.pieces) for s, page in self.scopes.items() if self.inside[s]}, number))
        self.open_tags[tag] += 1
        self.hidden += furniture
        if tag in self.inside and tag != "body":
            self.inside[tag] += 1

    def end(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.close(depth)
                break

    def close(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, furniture, starts, number = self.open.pop()
            self.open_tags[tag] -= 1
            if self.wrappers is None and not self.hidden:
                kinds = ["named"] * (number > 0) + [tag] * (tag in ("article", "main"))
                self.boxes += [(kind, number, starts["body"], len(self.scopes["body"].pieces)) for kind in kinds]
            if tag in self.inside and tag != "body":
                self.inside[tag] -= 1
            if not self.hidden and tag not in INLINE_TAGS and tag not in ("html", "body"):
                for scope, first in starts.items():
                    if scope == "body" or tag not in PROSE_TAGS:
                        self.scopes[scope].subtrees.append((tag, first, len(self.scopes[scope].pieces)))
            self.hidden -= furniture


def _wrappers(reader: _Reader) -> set[int]:
    """Numbers of the named elements that hold the page's own text."""
    sizes = [0]
    for piece in reader.scopes["body"].pieces:
        sizes.append(sizes[-1] + len("".join(piece.split())))
    size = lambda box: sizes[box[3]] - sizes[box[2]]
    cores = [max(own, key=size) for kind in ("article", "main") if (own := [b for b in reader.boxes if b[0] == kind and size(b)])]
    rest, at = sizes[-1], 0  # text outside all named elements
    for _, _, first, last in sorted((b for b in reader.boxes if b[0] == "named"), key=lambda b: b[2]):
        rest, at = rest - max(sizes[last] - sizes[max(first, at)], 0), max(last, at)
    holds = lambda box: size(box) > rest and any(box[2] <= core[2] and core[3] <= box[3] for core in cores)
    return {b[1] for b in reader.boxes if b[0] == "named" and (holds(b) or size(b) and size(b) >= WRAPPER_SHARE * sizes[-1])}


def parse_page(source: str | None) -> Page:
    """The page's articles, or its main element, or else its body, without
    named furniture. Broken markup is read as far as it goes: an end tag
    closes all that is open inside its element, and a stray one is ignored."""
    reader = _read(source or "", None)
    scopes = _read(source or "", _wrappers(reader)).scopes if reader.named else reader.scopes
    return next((page for page in scopes.values() if "".join(page.pieces).strip()), scopes["body"])


def _read(source: str, wrappers: set[int] | None) -> _Reader:
    reader, at = _Reader(wrappers), 0
    for m in _MARKUP.finditer(source):
        if m.start() > at:
            reader.add(html.unescape(source[at : m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            reader.add(" ")
        if m["end"]:
            reader.end(tag)
        elif tag not in VOID_TAGS:
            reader.start(tag, m["attrs"])
    if at < len(source):
        reader.add(html.unescape(source[at:]))
    reader.close(0)
    return reader


def _subtree_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The subtrees of each page, and a row of kind "page" for its whole text."""
    for frame in frames:
        rows = []
        for host, number, source in zip(frame["host"], frame["page"], frame["html"], strict=True):
            page = parse_page(source)
            rows.append((host, number, 0, _hash(page.text()), "page"))
            rows += [(host, number, key, around, "block" if block else "prose") for key, (around, block) in page.keys().items()]
        yield pd.DataFrame(rows, columns=["host", "page", "key", "around", "kind"])


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [parse_page(source).text(set() if keys is None else set(keys)) for source, keys in zip(frame["html"], frame["keys"], strict=True)]
        yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]})


def site_templates(pages: DataFrame) -> DataFrame:
    """``(host, page, keys)``: hashes of the subtrees of each page that its
    host repeats.

    A subtree counts once for each different text around it. At least
    ``MIN_TEMPLATE_PAGES`` of them and ``MIN_TEMPLATE_SHARE`` of the host's
    different pages make it a template. For a block, such as the menu of one
    section, ``SURE_TEMPLATE_PAGES`` are enough; a heading or a short paragraph
    can recur that often in the texts of a large host.
    """
    found = stage(pages.mapInPandas(_subtree_keys, "host string, page long, key long, around long, kind string"), "subtrees")
    sizes = found.filter("kind = 'page'").select("host", "around").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    different = found.filter("kind <> 'page'").select("host", "key", "around", "kind").distinct()
    counts = different.groupBy("host", "key", "kind").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_TEMPLATE_PAGES)
    enough = (F.col("n") >= MIN_TEMPLATE_SHARE * F.col("pages")) | (F.col("kind") == "block") & (F.col("n") >= SURE_TEMPLATE_PAGES)
    templates = stage(counts.join(sizes, "host").filter(enough).select("host", "key"), "templates")
    return found.join(templates, ["host", "key"]).groupBy("host", "page").agg(F.collect_set("key").alias("keys"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    Character references are decoded and white space is one space. A null or
    empty page has an empty text; a page whose url has no host keeps all that
    is not named furniture. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"), F.xxhash64("html").alias("page"))
    templates = stage(site_templates(pages.filter("host is not null")), "page-templates")
    joined = pages.join(templates, ["host", "page"], "left").select("page_id", "url", "html", "keys")
    return joined.mapInPandas(_texts, "page_id long, url string, text string, n_chars long")
