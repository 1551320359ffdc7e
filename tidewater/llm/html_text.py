"""Main text of web pages: the article's markup, and text that a host repeats across pages."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.text_arrays import Texts, shingle_hashes

#: Where a comment, a declaration or a tag begins, and what ends a tag or a part of it.
OPENING = re.compile(r"<(?:!--|[!?]|/?(?=[a-zA-Z]))")
NAME = re.compile(r"[^\s/>]*")
SPECIAL = re.compile(r"""[>"']""")
NAMING = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements, and words in class, id and role, that mark what is not the article.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
FURNITURE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe".split()
)
COMMENT_NAMES = {"comment", "comments", "replies", "respond"}
#: How surely an element is furniture: its names only mention such a word (``no-sidebar``), begin with it, or its kind says so.
MENTIONED, NAMED, KIND = 1, 2, 3
REST = pa.list_(pa.struct([("block", pa.string()), ("open", pa.bool_())]))


def furniture_level(attributes: str, words: set[str]) -> int:
    """Whether class, id or role name one of the words, and how surely."""
    level = 0
    for m in NAMING.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            parts = [w for w in re.split(r"[^a-z]+", name) if w]
            if parts and (parts[0] in words or not COMMENT_NAMES.isdisjoint(parts)):
                return NAMED
            if not words.isdisjoint(parts):
                level = MENTIONED
    return level


class Places:
    """Where text can stand: number 0 is the page, every other place an article or piece of furniture in an earlier place."""

    def __init__(self) -> None:
        self.outer, self.level, self.in_article, self.surest = [0], [0], [False], [0]

    def add(self, outer: int, is_article: bool, level: int) -> int:
        """A new place; ``level`` tells how surely it is furniture."""
        self.outer.append(outer)
        self.level.append(level)
        self.in_article.append(is_article or self.in_article[outer])
        self.surest.append(max(level, self.surest[outer]))
        return len(self.outer) - 1

    def main(self, sizes: dict[int, int]) -> int:
        """The place of the page's main article, or the page if nothing needs to be freed of its marks.

        ``sizes`` has the length of the text in each place. The main article is the longest text in
        an article that is not plainly furniture. Elements named like furniture hold it only where no other article has text and
        the text outside all marks is shorter. Without an article, a wrapper around the whole page is no furniture either.
        """
        articles = [p for p in sizes if self.in_article[p]]
        if found := [p for p in articles if self.surest[p] <= MENTIONED]:
            return max(found, key=sizes.__getitem__)
        outside = sizes.get(0, 0)
        if found := [p for p in articles if self.surest[p] == NAMED and sizes[p] > outside]:
            return max(found, key=sizes.__getitem__)
        return max((p for p in sizes if self.surest[p] == MENTIONED and not outside), key=sizes.__getitem__, default=0)

    def furniture(self, main: int) -> list[bool]:
        """For each place whether it is furniture, or in it; what holds the place ``main`` is not."""
        holds = {0}
        while main:
            holds.add(main)
            main = self.outer[main]
        out = [False]
        for p in range(1, len(self.outer)):
            out.append(out[self.outer[p]] or (self.level[p] > 0 and p not in holds))
        return out


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Comments, declarations and tags in order: begin, end, whether it closes an element, its name and its attributes.

    Only tags have a name. The caller may send a place to go on from. A tag that never ends is text. No part of the page is
    read more than a few times, however many tags are broken: what made one fail is remembered for those behind it.
    """
    at = 0
    dead_until = 0  # tags that begin before it share the end of their name with one that failed
    failed: set[int] = set()  # opening quotes behind which no tag ends
    searched, special = -1, None  # where the last search for an end or a quote began, and what it found
    last_end = page.rfind(">")
    while found := OPENING.search(page, at):
        begin, at = found.start(), found.end()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = (yield begin, end + 3 if end >= 0 else len(page), False, "", "") or (end + 3 if end >= 0 else len(page))
            continue
        if begin > last_end:
            continue
        if found[0] in ("<!", "<?"):
            end = page.find(">", at) + 1
            at = (yield begin, end, False, "", "") or end
            continue
        if begin < dead_until:
            continue
        name = NAME.match(page, at)
        place, quotes = name.end(), []
        while True:
            if not 0 <= searched <= place or (special and special.start() < place):
                searched, special = place, SPECIAL.search(page, place)
            if special is None or special[0] == ">":
                break
            quote = special.start()
            end = -1 if quote in failed else page.find(special[0], quote + 1)
            quotes.append(quote)
            if end < 0:
                break
            place = end + 1
        if special is None or special[0] != ">":
            failed.update(quotes)
            dead_until = name.end()
            continue
        end = special.end()
        at = (yield begin, end, found[0] == "</", name[0].lower(), page[name.end() : end - 1]) or end


def page_blocks(page: str) -> list[tuple[str, bool, bool]]:
    """The page's blocks in order: text, whether it stands in the article, whether its markup calls it furniture.

    Character references are decoded and white space inside a block is one space. An element that is never
    closed ends with the element around it. An element that holds the main article is no furniture, whatever its names say.
    """
    blocks: list[tuple[str, int]] = []
    places, around = Places(), 0
    open_: list[tuple[str, int]] = []  # name, and the place around the element
    count: Counter[str] = Counter()
    parts: list[str] = []
    at = 0

    def leave() -> str:
        nonlocal around
        name, around = open_.pop()
        count[name] -= 1
        return name

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((text, around))

    found, further = tags(page), None
    while True:
        try:
            begin, end, closing, name, attributes = found.send(further)
        except StopIteration:
            break
        further = None
        parts.append(page[at:begin])
        at = end
        if name in BLOCKS:
            close()
        elif name == "br":
            parts.append(" ")
        if not name:
            continue
        empty = attributes.endswith("/")
        if closing:
            while count[name] and leave() != name:
                pass
        elif name in RAW and not (name == "svg" and empty):
            last = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = further = last.end() if last else len(page)
        elif name not in VOID and not empty:
            if name in ("p", "li") and open_ and open_[-1][0] == name:
                leave()
            names = {w for m in NAMING.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())} if attributes else set()
            is_article = name in ("article", "main") or "articlebody" in names
            level = 0
            if name in FURNITURE or (name == "header" and not places.in_article[around]):
                level = MENTIONED if name == "form" else KIND  # some pages are one form as a whole
            if level < KIND and name not in ("html", "body") and names & (words := COMMENT_NAMES if is_article else FURNITURE_NAMES):
                level = max(level, furniture_level(attributes, words))
            open_.append((name, around))
            count[name] += 1
            if is_article or level:
                around = places.add(around, is_article, level)
    parts.append(page[at:])
    close()
    sizes: dict[int, int] = {}
    for text, place in blocks:
        sizes[place] = sizes.get(place, 0) + len(text)
    furniture = places.furniture(places.main(sizes))
    return [(text, places.in_article[place], furniture[place]) for text, place in blocks]


def unique_runs(text: str, covered: np.ndarray) -> str:
    """The words of a block that no repeated run covers."""
    return " ".join(w for w, c in zip(text.split(" "), covered, strict=True) if not c)


def content_key(text: str) -> int:
    """Equal for pages of equal text."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def extract_main_text(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    page: str = "html",
    run_words: int = 10,
    min_pages: int = 5,
    min_page_percent: int = 5,
) -> DataFrame:
    """``(page_id, url, text)`` for every page: its article's blocks, joined by line breaks.

    The text outside articles forms one stream of words per host. Its suffixes are ordered by their
    first ``run_words`` words; where neighbours from ``min_pages`` pages and ``min_page_percent`` of the host's pages agree,
    these pages are covered there. Pages of equal text count once, so copies do not empty each other, and what a few pages
    quote stays however large the host is.
    A page that marks an article keeps that article whole, whatever other pages repeat of it. A page that marks none keeps the
    words that are not covered and that its markup does not call furniture.
    Null pages have an empty text; pages without an address share one host.
    """
    kind = pages.schema[page_id].dataType.simpleString()
    named = pages.select(
        F.col(page_id).alias("page_id"),
        F.col(url).alias("url"),
        F.monotonically_increasing_id().alias("page"),
        F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.coalesce(F.col(page), F.lit("")).alias("html"),
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                texts, rest = [], []
                for value in batch.column("html"):
                    blocks = page_blocks(value.as_py())
                    marked = any(a and not f for _, a, f in blocks)
                    texts.append("\n".join(t for t, a, f in blocks if a and not f) if marked else None)
                    rest.append([{"block": t, "open": not f and not marked} for t, a, f in blocks if not a])
                words = Texts(pa.array([" ".join(b["block"] for b in r) for r in rest], pa.string()))
                starts, ends, first = words.spans()
                runs, owner, at = shingle_hashes(words.hashes(starts, ends, lower=True), first, run_words)
                cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
                suffixes = pa.ListArray.from_arrays(cuts, pa.array(runs.view(np.int64)))
                contents = [content_key(t if t is not None else "\n".join(b["block"] for b in r)) for t, r in zip(texts, rest, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c) for c in ("page_id", "url", "page", "host")),
                        pa.array(contents, pa.int64()),
                        pa.array(texts, pa.string()),
                        pa.array(rest, REST),
                        suffixes,
                    ],
                    ["page_id", "url", "page", "host", "content", "article", "rest", "suffixes"],
                )

    parsed = stored(
        named.mapInArrow(
            parse,
            f"page_id {kind}, url string, page long, host string, content long, article string, rest array<struct<block:string,open:boolean>>, suffixes array<long>",
        ),
        "page-blocks",
    )
    contents = parsed.groupBy("host", "content").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Stored, so that its size is known and the pages need no shuffle to meet it.
    copied = stored(contents.where("copies > 1").select("host", "content", "first"), "page-copies")
    different = parsed.select("host", "content", "page", "suffixes").join(copied, ["host", "content"], "left").where("first is null or first = page")
    sizes = contents.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    shared = (
        different.select("host", F.explode(F.array_distinct("suffixes")).alias("suffix"))
        .groupBy("host", "suffix")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages)
        .join(sizes, "host")
        .where(100 * F.col("n") >= min_page_percent * F.col("pages"))
        .select("host", "suffix")
    )
    unmarked = parsed.where("article is null")
    own = unmarked.select("host", "page", F.explode(F.array_distinct("suffixes")).alias("suffix"))
    covered = own.join(shared, ["host", "suffix"]).groupBy("host", "page").agg(F.collect_set("suffix").alias("shared"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for rest, suffixes, shared in zip(*(batch.column(c).to_pylist() for c in ("rest", "suffixes", "shared")), strict=True):
                lengths = [b["block"].count(" ") + 1 for b in rest]
                hit = np.zeros(sum(lengths), bool)
                known = set(shared or ())
                for i, s in enumerate(suffixes):
                    if s in known:
                        hit[i : i + run_words] = True
                parts = np.split(hit, np.cumsum(lengths)[:-1]) if lengths else []
                kept = [unique_runs(b["block"], c) for b, c in zip(rest, parts, strict=True) if b["open"]]
                texts.append("\n".join(k for k in kept if k))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    cleaned = unmarked.join(covered, ["host", "page"], "left").select("page_id", "url", "rest", "suffixes", "shared")
    marked = parsed.where("article is not null").select("page_id", "url", F.col("article").alias("text"))
    return marked.unionByName(cleaned.mapInArrow(assemble, f"page_id {kind}, url string, text string"))
