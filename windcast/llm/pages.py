"""The main text of web pages, without what a site repeats around it.

A page is cut into blocks of text. Blocks inside an article or main element are its text, those in
menus, footers, forms and the like are not. For the others the pages of a host decide: runs of words
that stand on several different pages are boilerplate. Runs are counted by their hashes over all pages
of a host, however many it has, and pages of equal words count as one, so copies keep their text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.llm.words import Hasher, in_slices, mix, text_bytes, word_spans
from windcast.session import materialize

#: Quotes count only around an attribute's value; a tag that never ends reaches to the end of the page.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)",
    re.I | re.S,
)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(["article", "main"])
ASIDE = frozenset("nav header footer aside form menu button select dialog head".split())
#: Words in class, id or role attributes that mark what is not part of the article.
ASIDE_NAMES = re.compile(r"\b(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|contentinfo|footer|header|menu|nav\w*|newsletter|notice|popup|promo|related(?:[-_]?(?:articles?|content|items?|links?|news|pages?|posts?|stories))?(?![\w-])|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)\b", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def cut_blocks(html: str, names_around: bool = True) -> tuple[list[str], list[str]]:
    """Texts of the blocks inside the article, and of those that no markup settles.

    What contains the article is not aside from it: if all articles of a page stand in elements named
    like a sidebar or menu, the names around articles don't count.
    """
    inside: list[str] = []
    unsettled: list[str] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # element, in the article, aside from it
    opened: Counter[str] = Counter()
    at, run, hidden = 0, [], False

    def close() -> None:
        words = " ".join(unescape("".join(run)).split())
        run.clear()
        if words and not stack[-1][2]:
            (inside if stack[-1][1] else unsettled).append(words)

    def leave(name: str) -> None:
        while True:
            last = stack.pop()[0]
            opened[last] -= 1
            if last == name:
                return

    for tag in TAG.finditer(html):
        run.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if tag[2]:
            if name in INLINE and name != stack[-1][0]:
                continue
            if opened[name]:
                close()
                leave(name)
            elif name == "p":
                close()
            continue
        names = " ".join(map("".join, NAMED.findall(tag[4])))
        if name in INLINE and not ASIDE_NAMES.search(names):
            continue
        close()
        if stack[-1][0] == "p" and name not in INLINE:
            leave("p")  # no block stands inside a paragraph
        if name in VOID:
            continue
        _, main, aside = stack[-1]
        own_header = name == "header" and main
        named = (main or names_around) and not own_header and name not in MAIN | {"html", "body"} and bool(ASIDE_NAMES.search(names))
        hidden |= name in MAIN and aside
        stack.append((name, main or name in MAIN or "main" in names.lower().split(), aside or named or name in ASIDE and not own_header))
        opened[name] += 1
    run.append(html[at:])
    close()
    return cut_blocks(html, False) if hidden and names_around and not inside else (inside, unsettled)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_slices(batch, "html"):
            blocks = [cut_blocks(h or "") for h in part.column("html").to_pylist()]
            columns = [part.column("page_id"), part.column("url"), part.column("site"), *(pa.array([" ".join(b[i]) for b in blocks], pa.string()) for i in (0, 1))]
            yield pa.record_batch(columns, ["page_id", "url", "site", "text", "unsettled"])


def _runs(pages: pa.RecordBatch, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of each page, and page, first word and hash of each run of ``least`` words; hosts have hashes of their own."""
    data, offsets = text_bytes(pages.column("unsettled"))
    starts, ends, rows = word_spans(data, offsets)
    hasher = Hasher(seed=3)
    hashes = hasher.windows(hasher.spans(data, starts, ends), least)
    page = np.repeat(np.arange(pages.num_rows), np.diff(rows))
    at = np.flatnonzero(page[: len(hashes)] == page[least - 1 :])
    site = pages.column("site").to_numpy().view(np.uint64)
    return rows, page[at], at, mix(hashes[at] ^ mix(site[page[at]])).view(np.int64)


def _list_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Each run of a page once."""
    for batch in batches:
        for part in in_slices(batch, "unsettled"):
            _, page, _, run = _runs(part, least)
            order = np.lexsort((run, page))
            page, run = page[order], run[order]
            new = np.append(True, (page[1:] != page[:-1]) | (run[1:] != run[:-1]))[: len(page)]
            yield pa.record_batch([part.column("words").take(pa.array(page[new])), pa.array(run[new])], ["words", "run"])


def _settle(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Page texts, with the words outside repeated runs where a page marks no article."""
    for batch in batches:
        for part in in_slices(batch, "unsettled"):
            rows, _, at, run = _runs(part, least)
            at = at[np.isin(run, part.column("runs").flatten().to_numpy())]
            change = np.zeros(rows[-1] + least + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + least, -1)
            covered = np.cumsum(change)[: rows[-1]] > 0
            total = np.append(0, np.cumsum(covered))
            texts = part.column("text").to_pylist()
            for i, words in enumerate(part.column("unsettled").to_pylist()):
                texts[i] = texts[i] or " ".join(w for w, c in zip(words.split(), covered[rows[i] : rows[i + 1]]) if not c)
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(total[rows[1:]] - total[rows[:-1]])], ["page_id", "url", "text", "n_repeated"])


def extract_main_text(pages: DataFrame, least: int = 8) -> DataFrame:
    """``(page_id, url, text, n_repeated)`` for each row of ``pages (page_id, url, html)``.

    ``text`` has one space between words and blocks. ``n_repeated`` counts the words of unsettled
    blocks in runs of ``least`` words or more that different pages of the host have too; pages whose
    unsettled blocks are equal are not different. Null or empty pages give an empty text; pages
    without an address are taken as one host; repeated rows and further columns do no harm.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1), F.lit(""))
    parsed = pages.select("page_id", "url", "html", F.xxhash64(host).alias("site")).mapInArrow(_parse, "page_id long, url string, site long, text string, unsettled string")
    words = F.when(F.col("unsettled") != "", F.xxhash64("site", "unsettled")).otherwise(F.xxhash64("page_id", "url"))
    parsed = materialize(parsed.withColumn("words", words))
    different = parsed.where("unsettled <> ''").select("words", "site", "unsettled").dropDuplicates(["words"])
    runs = materialize(different.mapInArrow(lambda batches: _list_runs(batches, least), "words long, run long"))
    repeated = runs.groupBy("run").count().where("count > 1").select("run")
    found = runs.join(repeated, "run").groupBy("words").agg(F.collect_list("run").alias("runs"))
    # Only pages with unsettled blocks need the runs of others; the texts of all others stay where they are.
    settled = parsed.where("unsettled = ''").select("page_id", "url", "text", F.lit(0).cast("long").alias("n_repeated"))
    open_pages = parsed.where("unsettled <> ''").join(found, "words", "left")
    return settled.union(open_pages.mapInArrow(lambda batches: _settle(batches, least), "page_id long, url string, text string, n_repeated long"))
