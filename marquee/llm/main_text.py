"""The main text of web pages, without what a site repeats around it.

Each page is cut into blocks of text. Markup says what it can: blocks in
menus, headers, footers, forms, adverts, notices and comments aren't main
text, and a page that marks its article has its main text there.

All other text is judged by repetition. The words around the articles of one
host's pages are put into one long sequence, and its suffixes are ordered by
their first words, so that equal runs of ``least_run`` words become neighbours.
Runs that more than half of the host's different pages have are boilerplate; blocks
that they cover from end to end are removed. Copies of a page count as one page, and
a phrase or passage that some pages share stays on all of them.

Hosts are cut into groups of pages of bounded size, so a host may hold most
of all pages. The groups' runs are hashed and their pages added up over the
whole host, so it doesn't matter which pages share a group.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import write_table
from marquee.llm.words import mix

# Text, comments, and tags with their attributes by the HTML rules: a quote opens a value only behind an equals sign,
# and one that never closes is an ordinary character. Every repetition keeps what it has, so no page takes long.
_TOKEN = re.compile(
    r"""[^<]++|<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?+|
    <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)
    (?P<attributes>(?:[\s/]++|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+|=)*+)(?P<whole>>?)|<""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+""")
_TELLING = re.compile("class|id|role|hidden", re.I)
_RAW = {"script", "style", "iframe", "textarea", "title"}
_APART = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "noscript", "template", "svg", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
           "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "del"}
#: Elements that end an open one of the same group, unless one of the others was opened in between.
_SIBLINGS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
             "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
             "option": (("option",), ("select",))}
_LARGE_HOSTS = 200_000
_HOST = 0  # stands for a run that every page of a host has
#: Class names, ids and roles that mark an element as something beside the main text, also joined to each other
#: or to one of the plain words.
_APART_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "footer", "header", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar"}
_PLAIN_NAMES = {"area", "bar", "block", "body", "bottom", "box", "container", "form", "inner", "item", "items", "left", "links", "list",
                "main", "outer", "page", "panel", "right", "section", "site", "top", "widget", "wrap", "wrapper"}


@lru_cache(100_000)
def _is_apart_name(name: str) -> bool:
    parts = set(re.split(r"[^a-z0-9]+", name)) - {""}
    return bool(parts & _APART_NAMES) and parts <= _APART_NAMES | _PLAIN_NAMES


def _roles(name: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether a start tag marks an article, whether it sets its text apart, and whether as readers' comments."""
    main, apart, comments = name in ("article", "main"), name in _APART, False
    if _TELLING.search(attributes):
        for key, value in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'").lower()
            names = [n for n in value.split() if _is_apart_name(n)] if key in ("class", "id", "role") else []
            apart |= key == "hidden" or bool(names)
            comments |= any("comment" in n for n in names)
            main |= key == "role" and value == "main"
    apart &= name not in ("html", "body", "main")
    return main, apart, apart and comments


def page_blocks(page: str) -> list[tuple[str, bool, bool]]:
    """The blocks of a page in order: text, whether in a marked article, whether markup sets it apart.

    An element isn't set apart if the page's only marked articles lie inside such elements
    and it holds one of them. Comments hold no article. What follows an unfinished last tag belongs to that tag.
    """
    found: list[tuple[str, bool, tuple]] = []
    text: list[str] = []
    # Open elements: name, whether in an article, and the innermost element around that is set apart, as
    # (where it starts, the next one around it, whether in comments).
    stack: list[tuple[str, bool, tuple]] = [("", False, ())]
    opened: Counter[str] = Counter()
    holders: set[int] = set()
    free = False  # is an article outside all that is set apart?

    def close() -> None:
        if joined := " ".join(html.unescape("".join(text)).split()):
            found.append((joined, *stack[-1][1:]))
        text.clear()

    def leave(names: tuple[str, ...], until: tuple[str, ...] = ("article", "main")) -> None:
        if not any(opened[n] for n in names):
            return
        inline = names[0] in _INLINE
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                if stack[i - 1][1] != stack[-1][1] or stack[i - 1][2] is not stack[-1][2]:
                    close()
                opened.subtract(n for n, *_ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in until or inline and stack[i][0] not in _INLINE:
                return

    at = 0
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        if not token["name"]:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
            continue
        if not token["whole"]:
            break
        name = token["name"].lower()
        if name not in _INLINE:
            close()
        if token["end"]:
            leave((name,), () if name in ("article", "main", "body", "html") else ("article", "main"))
            continue
        if name in _RAW:
            if token["attributes"].endswith("/"):
                continue
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in _INLINE and name != "br":
            leave(("p",))
        if name in _SIBLINGS:
            leave(*_SIBLINGS[name])
        if name in _VOID:
            continue
        main, apart, comments = _roles(name, token["attributes"])
        _, inside, around = stack[-1]
        if apart:
            close()
            around = (at, around, comments or bool(around) and around[2])
        main &= not (around and around[2])
        if main and not inside:
            free |= not around
            outer = around
            while outer and outer[0] not in holders:
                holders.add(outer[0])
                outer = outer[1]
        if apart or name not in _INLINE or len(stack) < 1000:
            stack.append((name, inside or main, around))
            opened[name] += 1
    close()

    # All that lies around a holder is a holder too, so the innermost element decides.
    return [(t, main, bool(around) and (free or around[0] not in holders)) for t, main, around in found]


def pages_needed(pages: int) -> int:
    """On how many of a host's different pages a run must stand to be boilerplate.

    More than half of them, and three at least (both, if there are only two).
    """
    return max(2, min(pages, 3), pages // 2 + 1)


def word_runs(pages: list[list[str]], least_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``least_run`` words within pages: where each starts in the joined pages, its page, and its hash.

    In the joined pages one place follows each page.
    """
    numbers: dict[str, int] = {}
    streams = [np.array([numbers.setdefault(w, len(numbers)) for w in page], np.int64) for page in pages]
    sizes = np.array([len(s) + 1 for s in streams])
    ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(streams)), sizes)
    total = len(owner)
    joined = np.full(total + least_run, -1, np.int64)
    for stream, end in zip(streams, ends.tolist(), strict=True):
        joined[end - 1 - len(stream):end - 1] = stream
    rank, span = joined, 1
    while span < least_run:  # order suffixes by twice as many words each time
        step = min(span, least_run - span)
        first = np.unique(rank, return_inverse=True)[1]
        later = np.concatenate((first[step:], np.zeros(step, np.int64)))
        rank = np.unique(first * (len(first) + 1) + later, return_inverse=True)[1]
        span += step
    starts = np.flatnonzero(np.arange(total) + least_run < ends[owner])  # no run crosses the end of a page
    _, some, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    words = pd.util.hash_array(np.array(list(numbers), object))
    hashes = np.zeros(len(some), np.uint64)
    for place in range(least_run if len(some) else 0):
        hashes = mix(hashes + words[joined[starts[some] + place]])
    return starts, owner[starts], hashes.view(np.int64)[same]


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              least_run: int = 8, group_pages: int = 4000) -> DataFrame:
    """The id, url, ``text`` and ``n_chars`` (code points) of every page.

    Character references are decoded; white space within a block becomes one
    space; blocks are joined in page order by one space. A null or empty page
    has an empty text. Every row gives one row; rows with a null url form a
    host of their own. Other columns of ``pages`` are ignored. Hosts of more than
    ``group_pages`` pages are cut into groups of about that size (of a
    200,000th of all pages, if that is more).
    """
    kind, url_kind = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, around = [], []
            for page in batch.column(2):
                blocks = page_blocks(page.as_py() or "")
                marked = not blocks or any(main for _, main, _ in blocks)
                articles.append(" ".join(t for t, main, apart in blocks if main and not apart) if marked else None)
                around.append([{"text": t, "apart": apart} for t, main, apart in blocks if not main])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(articles, pa.string()),
                 pa.array(around, pa.list_(pa.struct([("text", pa.string()), ("apart", pa.bool_())])))],
                ["id", "url", "article", "around"])

    parsed = write_table(pages.select(id_col, url_col, html_col).mapInArrow(
        parse, f"id {kind}, url {url_kind}, article string, around array<struct<text: string, apart: boolean>>")
        .withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/]*://([^/?#]*)", 1)), F.lit(""))), "page-blocks")
    hosts = parsed.select("host")
    group = max(group_pages, hosts.count() // _LARGE_HOSTS)
    # Each of these hosts has more than group pages, so there are at most _LARGE_HOSTS of them to send to all tasks.
    large = hosts.groupBy("host").count().where(F.col("count") > group).select("host", F.ceil(F.col("count") / group).alias("groups"))
    dealt = parsed.join(F.broadcast(large), "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("around.text"), F.coalesce("groups", F.lit(1))))  # copies of a page meet in one group

    def runs_of_group(group: pd.DataFrame) -> pd.DataFrame:
        _, owner, runs = word_runs([text.split(" ") for text in group["words"]], least_run)
        pages = pd.util.hash_array(group["words"].to_numpy(object)).view(np.int64)  # copies of a page are one page
        able = np.unique(owner)
        found = pd.DataFrame({"run": np.append(runs, np.full(len(able), _HOST)), "page": pages[np.append(owner, able)]}).drop_duplicates()
        found = found.groupby("run", as_index=False).size().rename(columns={"size": "pages"})
        if group["groups"].iloc[0] == 1 and len(found):  # no other group can have these runs
            found = found[found["pages"] >= pages_needed(int(found.loc[found["run"] == _HOST, "pages"].iloc[0]))]
        return found.assign(host=group["host"].iloc[0], groups=group["groups"].iloc[0])[["host", "groups", "run", "pages"]]

    def without_repeats(group: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        words = [[w for block in around for w in block["text"].split(" ")] for around in group["around"]]
        texts = []
        if words:
            starts, _, runs = word_runs(words, least_run)
            starts = starts[np.isin(runs, repeats["run"].to_numpy(np.int64))]
            change = np.zeros(sum(len(page) + 1 for page in words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + least_run, -1)
            covered, at = np.cumsum(change) > 0, 0
            for around in group["around"]:
                kept = []
                for block in around:
                    end = at + block["text"].count(" ") + 1
                    if not block["apart"] and not covered[at:end].all():
                        kept.append(block["text"])
                    at = end
                texts.append(" ".join(kept))
                at += 1
        return pd.DataFrame({"id": group["id"], "url": group["url"], "text": pd.Series(texts, group.index, object)})

    runs = (dealt.where(F.size("around") > 0)
            .select("host", "part", F.coalesce("groups", F.lit(1)).alias("groups"), F.array_join("around.text", " ").alias("words"))
            .groupBy("host", "part").applyInPandas(runs_of_group, "host string, groups long, run long, pages long"))
    counts = runs.groupBy("host", "groups", "run").agg(F.sum("pages").alias("pages"))
    counts = write_table(counts, "runs") if not large.isEmpty() else counts
    total = counts.where(F.col("run") == _HOST).select("host", F.col("pages").alias("total"))
    half = F.greatest(F.lit(2), F.least("total", F.lit(3)), F.floor(F.col("total") / 2) + 1)  # as pages_needed
    repeats = (counts.where(F.col("run") != _HOST).join(total, "host").where(F.col("pages") >= half)
               .select("host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"), "run"))
    unmarked = dealt.where(F.col("article").isNull()).select("host", "part", "id", "url", "around").groupBy("host", "part").cogroup(
        repeats.groupBy("host", "part")).applyInPandas(without_repeats, f"id {kind}, url {url_kind}, text string")
    found = parsed.where(F.col("article").isNotNull()).select("id", "url", F.col("article").alias("text")).union(unmarked)
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
