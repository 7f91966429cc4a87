"""The main text of web pages, with each site's template taken out.

Every element subtree outside the article's prose is fingerprinted and counted
per host. A subtree that many different pages of its host repeat is template and goes,
with all the text in it. What a page says about itself (article, navigation,
footer, forms, names like "sidebar") covers parts that no other page repeats.
Paragraphs of the article stay even where other pages quote them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.markup import INLINE, PROSE, Page, read_page, subtree_id
from meterflow.llm.storage import stored
from meterflow.session import read_table

# Different pages of one host that must repeat a subtree for it to count as
# template, and the share of all its different pages that these must be.
MIN_PAGES, MIN_SHARE = 5, 0.05
CHROME_TAGS = frozenset("head nav footer aside form button select dialog menu svg object canvas".split())
CHROME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|respond|cookies?|consent|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|widget|complementary|contentinfo|alert)(?:$|[\s_-])"
)
MAIN, CHROME = "main", "chrome"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _label(
    tag: str, names: str, inside: frozenset[str], start: int, holders: frozenset[int] = frozenset()
) -> frozenset[str]:
    """Labels of an element; the names of ``holders``, given by their start, don't count."""
    if tag in ("article", "main") or "articlebody" in names:
        named = start not in holders and CHROME_NAMES.search(names)
        return inside if CHROME in inside or named else inside | {MAIN}
    if tag in CHROME_TAGS or tag == "header" and MAIN not in inside:
        return inside | {CHROME}
    if tag not in INLINE and tag not in ("html", "body") and start not in holders and CHROME_NAMES.search(names):
        return inside | {CHROME}
    return inside


def _holders(page: Page) -> frozenset[int]:
    """Starts of the elements around the page's main element, and of that element.

    Without one, or if it has no text, they are those around its articles,
    unless some article is already known as main text: then others in a
    sidebar or among the comments are not what the page is about.
    """
    found = [e.start for e, _, last in page.elements if e.tag == "main" and last > e.first]
    if not found and not any(MAIN in inside for inside in page.labels):
        articles = [e for e, _, last in page.elements if last > e.first and (e.tag == "article" or "articlebody" in e.names)]
        found = [e.start for e in articles if not CHROME_NAMES.search(e.names)] or [e.start for e in articles]
    found.sort()
    around = (e.start for e, end, _ in page.elements if bisect_left(found, e.start) < bisect_left(found, end))
    return frozenset(around)


def _parts(html: str | None) -> tuple[list[str], list[dict], int]:
    """Text blocks that may be main text, subtrees that may be template, and a fingerprint of all text."""
    if not html:
        return [], [], 0
    page = read_page(html, _label)
    holders = _holders(page)
    if any(e.start in holders and CHROME_NAMES.search(e.names) for e, _, _ in page.elements):
        page = read_page(html, partial(_label, holders=holders))
    main = any(MAIN in inside for inside in page.labels)
    wanted = [CHROME not in inside and (not main or MAIN in inside) for inside in page.labels]
    prose = [main and MAIN in inside for inside in page.labels]
    place = [0]
    for w in wanted:
        place.append(place[-1] + w)
    trees = []
    for element, end, last in page.elements:
        if MAIN in element.inside and element.tag in PROSE or element.tag in ("html", "body", "article", "main"):
            continue
        if last > element.first and not (MAIN not in element.inside and any(prose[element.first : last])):
            tree = subtree_id(html, element.start, end)
            trees.append({"id": tree, "first": place[element.first], "last": place[last]})
    text = "\n".join(page.blocks)
    return [b for b, w in zip(page.blocks, wanted, strict=True) if w], trees, subtree_id(text, 0, len(text))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = pa.struct([("id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
    for batch in batches:
        for low in range(0, len(batch), 200):
            part = batch.slice(low, 200)
            parts = [_parts(h.as_py()) for h in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in ("page_id", "url", "host", "page_key")),
                    pa.array([b for b, _, _ in parts], pa.list_(pa.string())),
                    pa.array([t for _, t, _ in parts], pa.list_(tree)),
                    pa.array([c for _, _, c in parts], pa.int64()),
                ],
                ["page_id", "url", "host", "page_key", "blocks", "trees", "content"],
            )


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the blocks of each page that no template subtree holds."""
    for batch in batches:
        texts, removed = [], []
        columns = (batch.column(c).to_pylist() for c in ("blocks", "trees", "template"))
        for blocks, trees, template in zip(*columns, strict=True):
            gone, known = set(), set(template or ())
            for t in trees if known else ():
                if t["id"] in known:
                    gone.update(range(t["first"], t["last"]))
            texts.append(" ".join(b for i, b in enumerate(blocks) if i not in gone))
            removed.append(len(known))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(removed, pa.int32())],
            ["page_id", "url", "text", "n_template"],
        )


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """The main text of every page and how many template subtrees it held.

    ``pages`` has page_id, url and html. Returns page_id, url, text and
    n_template, one row per input row. Blocks are joined by one space; a page
    without html or main text has an empty text. Pages without a host count as
    one host. Pages of a host with the same text count as one page.
    """
    ids = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    rows = pages.select(
        "page_id", "url", "html", url_host(F.col("url")).alias("host"), F.xxhash64("page_id", "url", "html").alias("page_key")
    )
    # pages are read twice: their text is larger on disk than the time this takes is worth
    read = rows.mapInArrow(
        _read,
        f"page_id {ids['page_id']}, url {ids['url']}, host string, page_key bigint, blocks array<string>, "
        "trees array<struct<id:bigint,first:int,last:int>>, content bigint",
    )
    trees = read.select("host", "page_key", "content", F.explode_outer(F.array_distinct("trees.id")).alias("tree"))
    trees = stored(trees, "page-trees")
    hosts = trees.groupBy("host").agg(F.countDistinct("content").alias("pages"))
    template = trees.where("tree IS NOT NULL").groupBy("host", "tree").agg(F.countDistinct("content").alias("n"))
    template = template.where(F.col("n") >= min_pages).join(hosts, "host").where(F.col("n") >= F.col("pages") * min_share)
    found = (
        trees.join(template.select("host", "tree"), ["host", "tree"])
        .groupBy("page_key")
        .agg(F.collect_set("tree").alias("template"))
    )
    return (
        read.join(found, "page_key", "left")
        .select("page_id", "url", "blocks", "trees", "template")
        .mapInArrow(_assemble, f"page_id {ids['page_id']}, url {ids['url']}, text string, n_template int")
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    texts = main_text(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template")
