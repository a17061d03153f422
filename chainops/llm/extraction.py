"""Main text of web pages.

A page that marks its article is cut down to it.  On other pages everything but
menus, adverts and the like is read.  What the pages of a host repeat is then found
with suffix arrays, and blocks made up of it are dropped as boilerplate:

- In marked articles these are notices and adverts that at least half of the host's
  articles show.  Less isn't enough, as articles also quote and copy each other.
- On other pages a few distinct pages are enough.  Nearly equal pages count as one,
  so copies of a text don't remove it.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainops.llm.jaccard import jaccard_groups
from chainops.llm.words import mix
from chainops.session import new_work_dir, ship_code

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BREAKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tr ul".split())
#: Elements that hold no main text, wherever they stand; headers only outside an article, as its own has the title.
_NEVER = set("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Names in class, id or role that mark such elements as well: these words, also together with words for parts of a page.
_MARKS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs complementary consent cookie cookies footer menu nav navbar navigation newsletter notice popup promo promotion share sharing sidebar social sponsor sponsored subscribe widget".split())
_OTHERS = set("comment comments related replies".split())  #: what readers wrote, and other pages' articles
_PARTS = set("area bar block bottom box button buttons container form global group inner item items left link links list module outer page panel post posts right section signup site slot thread title top unit wrap wrapper".split())
_WORDS = re.compile(r"[a-z]+")

#: Words that a repeated run has at least, and distinct pages that show it.
RUN, PAGES = 8, 3
#: Share of a block's words that repeated runs cover at least where the block is boilerplate.
COVERED = 0.8
#: Distinct articles of a host that show a repeated run at least where it is boilerplate, and their share of all.
SITE_PAGES, SITE_SHARE = 10, 0.5
#: Pages are nearly equal whose sets of word n-grams have at least so many % in common.
ALIKE_N, ALIKE = 3, 70
#: Characters of one host's pages that are compared in one task.
HOST_PART = 8_000_000


@lru_cache(4096)
def _marked(names: str) -> set[str]:
    """The marks among names: a name such as ``social-history`` or ``no-sidebar`` is none, for its other word."""
    found: set[str] = set()
    for words in (set(_WORDS.findall(name)) for name in names.lower().split()):
        if words <= _MARKS | _OTHERS | _PARTS:
            found |= words - _PARTS
    return found


class _Blocks(HTMLParser):
    """Text blocks of a page: those within an article or main element, and all."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []  # tag; whether it or what holds it is dropped; whether it is in an article; marked elements around it, or -1 within what never holds an article
        self.text: list[str] = []
        self.article: list[str] = []
        self.every: list[str] = []
        self.held: dict[int, list[str]] = {}  # blocks of articles within marked elements, by the number of these
        self.articles: Counter[int] = Counter()  # and how many articles there are

    def _end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                _, _, inside, around = self.open[-1] if self.open else ("", False, False, 0)
                if inside and around > 0:
                    self.held.setdefault(around, []).append(text)
                else:
                    self.every.append(text)
                    if inside:
                        self.article.append(text)
            self.text = []

    def handle_starttag(self, tag, attrs):
        if tag in _BREAKS:
            self._end_block()
            if any(t == "p" for t, *_ in self.open[-8:]):
                self._close("p")
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in _VOID:
            return
        _, dropped, inside, around = self.open[-1] if self.open else ("", False, False, 0)
        marks = {m for k, v in attrs if k in ("class", "id", "role") and v for m in _marked(v)} if attrs else set()
        marked, never = bool(marks), tag in _NEVER or tag == "header" and not inside or not _OTHERS.isdisjoint(marks)
        if tag in ("article", "main") and not inside:
            # What stands around a page's main element is layout; around an article it may be a list of comments or teasers.
            if around > 0 and tag == "main":
                dropped, around = False, 0
            elif around == 0 or around > 0 and not marked:
                dropped = False
                self.articles[around] += 1
            inside = True
        elif (inside or tag not in ("article", "main")) and tag not in ("html", "body") and (never or marked or tag == "form"):
            dropped = True
            if not inside:
                around = -1 if never or around < 0 else around + marked
        self.open.append((tag, dropped, inside, around))

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in ("article", "main", "body", "table") and tag not in _BREAKS:
                return

    def handle_endtag(self, tag):
        if tag in _BREAKS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_blocks(html: str) -> tuple[list[str], list[str]]:
    """Blocks of the page's article (none if it marks none), and all blocks that aren't menus, adverts, forms or code.

    An article within a marked element, such as a sidebar, is the page's if it stands there alone or nothing
    stands outside; several are teasers.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    if parser.held and not parser.article:
        around = min(parser.held)
        if parser.articles[around] == 1 or not parser.every:
            return parser.held[around], parser.held[around]
    return parser.article, parser.every


def _runs(split: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, hashes of the runs of ``RUN`` words that start at each word, and whether one does before the page ends.  Each page ends in a place of its own."""
    known: dict[str, int] = {}
    codes = [np.array([known.setdefault(w, len(known)) for words in blocks for w in words] + [-1], np.int64) for blocks in split]
    code, left = np.concatenate(codes), np.concatenate([np.arange(len(c) - 1, -1, -1) for c in codes])
    keys = np.array([int.from_bytes(blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") for w in known] + [0], np.uint64)[code]
    run, whole = np.zeros(len(code), np.uint64), left >= RUN
    at = np.flatnonzero(whole)
    for k in range(RUN):
        run[at] = mix(run[at] * np.uint64(3) + keys[at + k] + np.uint64(k + 1))
    code[left == 0] = -1 - np.arange(len(codes))
    return code, run, whole


def suffix_array(code: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``code`` start, in their order.  Its last value must occur once.

    Suffixes are ordered by their first 1, 2, 4, ... values; each time only those that still tie are sorted.
    """
    order = np.argsort(code)
    new = np.append(True, code[order][1:] != code[order][:-1])
    rank, depth = np.empty(len(code), np.int64), 1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(code)), 0))
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        start = order[tied]
        key = rank[start] * len(code) + rank[start + depth]
        by = np.argsort(key)
        start, key = start[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        order[tied], rank[start] = start, np.maximum.accumulate(np.where(new, tied, 0))
        tied, depth = tied[~(new & np.append(new[1:], True))], depth * 2
    return order


def shown_runs(pages: list[list[str]], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each group of pages, as hashes that hold for other pages too, and their groups."""
    split = [[b.split(" ") for b in blocks] for blocks in pages]
    code, run, whole = _runs(split)
    order = suffix_array(code)
    order = order[whole[order]]
    same = np.ones(max(len(order) - 1, 0), bool)  # whether neighbours have a common prefix of RUN words
    for k in range(RUN):
        same &= code[order[1:] + k] == code[order[:-1] + k]
    rank = np.cumsum(np.append(False, ~same))[:len(order)]
    group = np.repeat(groups, [sum(map(len, blocks)) + 1 for blocks in split])[order]
    by = np.lexsort((group, rank))
    run, rank, group = run[order][by], rank[by], group[by]
    new = np.ones(len(run), bool)
    new[1:] = (rank[1:] != rank[:-1]) | (group[1:] != group[:-1])
    return run[new], group[new]


def unique_runs(pages: list[list[str]], repeated: np.ndarray | None = None) -> list[list[str]]:
    """Each page's blocks but those made up of ``repeated`` word runs; by default of those that several distinct pages among these share."""
    if not pages:
        return []
    if repeated is None:
        copy: dict[tuple, int] = {}
        run, times = np.unique(shown_runs(pages, np.array([copy.setdefault(tuple(p), len(copy)) for p in pages]))[0], return_counts=True)
        repeated = run[times >= PAGES]
    split = [[b.split(" ") for b in blocks] for blocks in pages]
    _, run, whole = _runs(split)
    starts = np.flatnonzero(whole & np.isin(run, repeated))
    covered = np.zeros(len(run) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + RUN, -1)
    kept, at, out = np.cumsum(covered)[:-1] == 0, 0, []
    for blocks in split:
        left = []
        for words in blocks:
            if 1 - kept[at:at + len(words)].mean() < COVERED:
                left.append(" ".join(words))
            at += len(words)
        out.append(left)
        at += 1
    return out


def read_article(html: str) -> list[str]:
    """Blocks of the page's article, or all if it has none after all."""
    article, every = page_blocks(html)
    return article or every


def own_blocks(article: list[str], repeated: np.ndarray) -> list[str]:
    """The article's blocks but those made up of ``repeated`` word runs; all where these hold over half of its text, as copies of an article do."""
    left = unique_runs([article], repeated)[0]
    return left if 2 * sum(map(len, left)) >= sum(map(len, article)) else article


def site_runs(pages: DataFrame) -> DataFrame:
    """``host, runs``: the word runs that enough of a host's distinct articles show, as hashes; only hosts with such runs.

    ``pages`` has ``host, html``.  Large hosts are dealt into parts by their texts' hashes, so what much of a host
    shows is spread evenly over them.  A part therefore leaves out runs that less than half the asked share of its
    articles shows, and few runs are counted over all parts.
    """
    def read(batches):
        for batch in batches:
            texts = ("\n\n".join(read_article(h)) for h in batch.column("html").to_pylist())
            distinct = dict.fromkeys(zip(batch.column("host").to_pylist(), texts, strict=True))
            yield pa.record_batch([pa.array([x[k] for x in distinct], pa.string()) for k in (0, 1)], ["host", "text"])

    def common(table):
        n, whole = table.num_rows, table["parts"][0].as_py() == 1
        least = max(SITE_PAGES, n * SITE_SHARE) if whole else n * SITE_SHARE / 2
        texts = table["text"].to_pylist() if n >= least else []
        run, shown = np.unique(shown_runs([t.split("\n\n") for t in texts], np.arange(n))[0], return_counts=True) if texts else (np.empty(0, np.uint64), np.empty(0, np.int64))
        use = shown >= least
        runs = pa.StructArray.from_arrays([pa.array(run[use].view(np.int64)), pa.array(shown[use])], ["run", "shown"])
        return pa.table([table["host"][:1], pa.array([n]), pa.ListArray.from_arrays(pa.array([0, len(runs)], pa.int32()), runs)], ["host", "pages", "runs"])

    large = pages.groupBy("host").agg(F.ceil(F.sum(F.char_length("html")) / HOST_PART).alias("parts")).where("parts > 1")
    texts = pages.select("host", "html").mapInArrow(read, "host string, text string").where("text <> ''").withColumn("key", F.xxhash64("text"))
    texts = texts.join(F.broadcast(large), "host", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod("key", "parts"))
    # Copies of a text meet in one part, so texts are moved only once.
    distinct = texts.repartition("host", "part").groupBy("host", "part", "key").agg(F.first("parts").alias("parts"), F.first("text").alias("text"))
    folder = new_work_dir(pages.sparkSession, "articles")
    distinct.groupBy("host", "part").applyInArrow(common, "host string, pages bigint, runs array<struct<run: bigint, shown: bigint>>").write.parquet(f"{folder}/parts")
    parts = pages.sparkSession.read.parquet(f"{folder}/parts")
    shown = parts.select("host", F.inline("runs")).groupBy("host", "run").agg(F.sum("shown").alias("shown"))
    shown = shown.join(parts.groupBy("host").agg(F.sum("pages").alias("pages")), "host").where((F.col("shown") >= SITE_PAGES) & (F.col("shown") >= F.col("pages") * SITE_SHARE))
    shown.groupBy("host").agg(F.collect_list("run").alias("runs")).write.parquet(f"{folder}/sites")
    return pages.sparkSession.read.parquet(f"{folder}/sites")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: its blocks joined by two line breaks, an empty string if there are none.

    White space within a block is one space.  Null and empty pages have no text;
    repeated rows give repeated results.  A host's pages are compared in parts of
    bounded size, and what they repeat is counted over all of them, so a host may hold
    any share of all pages.  Work tables go to the session's shared work folder.
    """
    ship_code(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:\w+:)?//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    marked = F.col("html").rlike(r"(?i)<(article|main)\b")
    schema = pages.select("page_id", "url").schema.add("text", "string")

    def articles(batches):
        for batch in batches:
            texts = []
            for html, runs in zip(batch.column("html"), batch.column("runs"), strict=True):
                blocks = read_article(html.as_py())
                texts.append("\n\n".join(own_blocks(blocks, runs.values.to_numpy().view(np.uint64)) if runs.is_valid else blocks))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    def read(batches):
        for batch in batches:
            texts = ["\n\n".join(page_blocks(h)[1]) for h in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.where(marked).join(site_runs(pages.where(marked)), "host", "left").mapInArrow(articles, schema)
    folder = new_work_dir(pages.sparkSession, "pages")
    pages.where(~marked).mapInArrow(read, schema).write.parquet(f"{folder}/rest")
    rest = pages.sparkSession.read.parquet(f"{folder}/rest")
    if rest.where("text <> ''").isEmpty():
        return found.unionByName(rest)
    rest = rest.withColumn("host", host).withColumn("key", F.xxhash64("host", "text"))
    rest.where("text <> ''").groupBy("key").agg(F.first("host").alias("host"), F.first("text").alias("text")).write.parquet(f"{folder}/distinct")
    distinct = pages.sparkSession.read.parquet(f"{folder}/distinct")
    parts = distinct.groupBy("host").agg(F.ceil((F.sum(F.char_length("text")) + 1) / HOST_PART).alias("parts"))
    alike = jaccard_groups(distinct.select(F.col("key").alias("doc_id"), "text"), ALIKE_N, ALIKE).select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    dealt = distinct.join(alike, "key").join(parts, "host").withColumn("part", F.pmod("key", "parts"))

    def count(table):
        run, group = shown_runs([t.split("\n\n") for t in table["text"].to_pylist()], table["group"].to_numpy())
        host, part = (pa.repeat(table[c][0], len(run)) for c in ("host", "part"))
        return pa.table([host, part, pa.array(run.view(np.int64)), pa.array(group)], ["host", "part", "run", "group"])

    def strip(table, repeated):
        blocks = unique_runs([t.split("\n\n") for t in table["text"].to_pylist()], repeated["run"].to_numpy().view(np.uint64))
        return pa.table([table["key"], pa.array(["\n\n".join(b) for b in blocks], pa.string())], ["key", "text"])

    dealt.groupBy("host", "part").applyInArrow(count, "host string, part bigint, run bigint, group bigint").write.parquet(f"{folder}/runs")
    runs = pages.sparkSession.read.parquet(f"{folder}/runs")
    repeated = runs.groupBy("host", "run").agg(F.count_distinct("group").alias("pages")).where(F.col("pages") >= PAGES).select("host", "run")
    repeated = runs.select("host", "part", "run").distinct().join(repeated, ["host", "run"])
    texts = dealt.groupBy("host", "part").cogroup(repeated.groupBy("host", "part")).applyInArrow(strip, "key bigint, text string")
    return found.unionByName(rest.drop("text").join(texts, "key", "left").select("page_id", "url", F.coalesce("text", F.lit("")).alias("text")))
