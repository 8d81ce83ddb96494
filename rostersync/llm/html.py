"""Main text of web pages, by deducing the template that a site's pages share.

A page is read as blocks of text inside frames (article, div and the like).  A
block that recurs on at least half of a host's pages was written by the site's
template, not by an author.  Frames whose text varies between pages are the
slots that the template leaves for content; what a page has there is extracted,
without menus, notices and the like, and without the template's own texts.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.materialize import materialize

from .batches import map_batches

SHARE = 0.5  # of a host's pages that have a template's text; of a page's own text that its article elements hold
PAGES = 3  # that must share a text before it counts as a template's: two may be copies of one article

_PART = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_MARKS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Elements whose content is text of another kind than markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr"}
# Elements that may hold the article or its surroundings; the rest is markup of text inside them.
_FRAMES = {"html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "dialog",
           "menu", "button", "select", "svg", "object", "figure"}
_ASIDE = {"head", "nav", "footer", "aside", "dialog", "menu", "button", "select", "svg", "object"} | _RAW
_ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
                "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
_COMMENTS = {"comment", "comments"}


class _Frame(NamedTuple):
    name: str = ""
    path: str = ""  # names and classes from the outermost frame on, without what differs from page to page
    aside: bool = False  # in an element that never holds the article
    article: bool = False  # in an article or main element
    doubtful: tuple[tuple[str, frozenset[str]], ...] = ()  # frames around that may be asides: path and the words that say so


def _opened(name: str, attributes: str, around: _Frame) -> _Frame:
    """The frame that a tag opens inside another."""
    marks = [(kind.lower(), "".join(values)) for kind, *values in _MARKS.findall(attributes)] if attributes else []
    words = {w.lower() for _, value in marks for w in _WORDS.findall(value)}
    shared = sorted(w for kind, value in marks if kind != "id" for w in value.split() if not re.search(r"\d", w))
    path, hints = f"{around.path}/{'.'.join([name, *shared])}", frozenset(words & _ASIDE_WORDS)
    doubtful = name not in ("html", "body", "main", "article") and (hints or name == "form" or name == "header" and not around.article)
    return _Frame(name, path, around.aside or name in _ASIDE, around.article or name in ("article", "main"),
                  (*around.doubtful, (path, hints)) if doubtful else around.doubtful)


def _blocks(page: str) -> Iterator[tuple[_Frame, str]]:
    """The page's blocks of text in order, each with the frame that it is in; white space becomes single spaces."""
    at, frames, pieces = 0, [_Frame()], []
    while True:
        m = _PART.search(page, at)
        end = m.start() if m else len(page)
        if end > at:
            pieces.append(html.unescape(page[at:end]))
        name = (m[2] or "").lower() if m else ""
        if m is None or name and name not in _RAW and name not in _INLINE:
            if text := " ".join("".join(pieces).split()):
                yield frames[-1], text
            pieces = []
        if m is None:
            return
        at = m.end()
        if name in _RAW and not m[1]:  # what follows is no markup until the element's own end
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name in _FRAMES:
            names = [f.name for f in frames]
            if not m[1]:
                frames.append(_opened(name, m[3], frames[-1]))
            elif name in names:
                del frames[len(names) - 1 - names[::-1].index(name):]


def _key(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


_Block = tuple[_Frame, str, bool]  # with its text, and whether the site's template wrote that


def _own(blocks: list[_Block]) -> int:
    """Characters that the page does not share with its site."""
    return sum(len(text) for _, text, again in blocks if not again)


def _without_asides(blocks: list[_Block]) -> list[_Block]:
    """The blocks outside frames that are asides by a word in their class or id, or as forms and headers.

    A frame that holds most of the page's own text is none: sites write
    has-sidebar or share-enabled around an article too.  On pages with article
    or main elements their text decides, as an advertisement may be longer than
    a short article.  Comments, often article elements themselves, are an aside
    even if they are longer than the article before them.
    """
    told = [b for b in blocks if b[0].article and not b[2]] or blocks
    inside: dict[tuple[str, frozenset[str]], int] = defaultdict(int)
    for frame, text, again in told:
        for mark in frame.doubtful:
            inside[mark] += 0 if again else len(text)
    content = {m for m, size in inside.items() if size and size >= SHARE * _own(told) and not (
        m[1] and m[1] <= _COMMENTS and any(f.article and m not in f.doubtful for f, _, _ in told))}
    return [b for b in blocks if content.issuperset(b[0].doubtful)]


def extract(page: str | None, repeated: Collection[int] = (), fixed: Collection[int] = ()) -> str:
    """The main text of one page.

    ``repeated`` has the keys of the texts that its site's template wrote, and
    ``fixed`` those of the frames that hold nothing else on any page.  A page
    that shares most of its article with others has a copy of it, not a
    template's text, and keeps it whole.
    """
    blocks = [(frame, text, _key(frame.path, text) in repeated) for frame, text in _blocks(page or "") if not frame.aside]
    blocks = _without_asides(blocks)
    named = [b for b in blocks if b[0].article]
    if named and _own(named) >= SHARE * _own(blocks):
        blocks = named
    else:
        blocks = [b for b in blocks if _key(b[0].path) not in fixed] or blocks
    copied = 2 * _own(blocks) <= sum(len(text) for _, text, _ in blocks)
    return " ".join(text for _, text, again in blocks if copied or not again)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with the main text of each.

    Returns page_id, url, text and n_chars (its length in characters).
    Character references are decoded and white space becomes single spaces.
    Null and empty pages have an empty text.  Pages of a host share a template;
    pages without a url, and those of hosts with fewer than three different
    pages, are read on their own.  Repeated rows are pages of their own; other
    columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def texts(batch: pa.RecordBatch) -> dict:
        out: dict = {"host": [], "frame": [], "text": [], "page": []}
        for name, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            # The row without a frame counts the page itself.
            found = {(None, None), *((_key(f.path), _key(f.path, t)) for f, t in _blocks(page or "") if not f.aside)}
            out["host"] += [name] * len(found)
            out["frame"] += [f for f, _ in found]
            out["text"] += [t for _, t in found]
            out["page"] += [_key(page or "")] * len(found)
        return out
    # Exact copies of a page count once, so that they do not pass for a template.
    counts = materialize(map_batches(rows.where("host != ''").select("host", "html"), "host string, frame bigint, text bigint, page bigint", lambda: texts)
                         .distinct().groupBy("host", "frame", "text").agg(F.count(F.lit(1)).alias("pages")), "page_texts")
    most = counts.where("frame is null").select("host", F.col("pages").alias("most")).where(F.col("most") >= PAGES)
    # Only texts on at least half of the pages are collected, so a host has at most twice as many as an average page.
    frames = (counts.where("frame is not null").join(most, "host")
              .withColumn("again", (F.col("pages") >= PAGES) & (F.col("pages") >= SHARE * F.col("most")))
              .groupBy("host", "frame").agg(F.min("again").alias("fixed"), F.collect_list(F.when(F.col("again"), F.col("text"))).alias("texts"))
              .where(F.size("texts") > 0))
    templates = materialize(frames.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("repeated"),
                                                       F.collect_list(F.when(F.col("fixed"), F.col("frame"))).alias("fixed")), "page_templates")

    def read(batch: pa.RecordBatch) -> dict:
        text = [extract(page, frozenset(r or ()), frozenset(f or ()))
                for page, r, f in zip(*(batch[c].to_pylist() for c in ("html", "repeated", "fixed")))]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": text, "n_chars": [len(t) for t in text]}

    return map_batches(rows.join(templates, "host", "left").select("page_id", "url", "html", "repeated", "fixed"),
                       "page_id bigint, url string, text string, n_chars bigint", lambda: read)
