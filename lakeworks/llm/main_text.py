"""Main text of web pages: the best-scoring stretch of a page's words and tags.

Words score above zero and tags below, so a long run of prose with little
markup adds up and a menu full of links doesn't. The weights come from pages
whose markup names their article. One pass over the page finds the stretch
with the highest sum. Elements that say what they are (menus, adverts, forms,
comments and the like) are left out beforehand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

ATTRIBUTES = r"""(?:[^<>"']|"[^"]*+"|'[^']*+'|["'])*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>{ATTRIBUTES})>
    | <[!?/][^<>]*+>""", re.S | re.I | re.X)
NAMING = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that break a line of text; all others run on within a block.
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split())
#: Elements that never hold article text.
NOT_TEXT = frozenset("aside button dialog footer form head menu nav select".split())
#: Words in an element's class, id or role that say it is no article text.
NOT_TEXT_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice
    notices popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar
    """.split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_SKIPPED = frozenset("html body main article".split())
WORD, LINKED, OTHER = "word", "linked word", "other tag"
#: Used where no page names its article.
PLAIN_WEIGHTS = {WORD: 1.0, LINKED: 0.1, OTHER: -1.0, "p": -0.1}


def _is_no_text(name: str, attributes: str, within: bool) -> bool:
    """Whether an element names itself as something other than article text."""
    if name in NEVER_SKIPPED or name in VOID:
        return False
    if name in NOT_TEXT or name == "header" and not within:
        return True
    return any(word.lower() in NOT_TEXT_NAMES for found in NAMING.findall(attributes)
               for word in NAME_WORD.findall("".join(found)))


def parts(html: str) -> Iterator[tuple[str, str, int, int]]:
    """A page's tags and texts in order: kind, text, and the numbers of its block and its named article (0: none).

    The kind is a tag's name, or tells plain words from linked ones. Elements that
    name themselves as no article text are left out. Pages without ``article``
    elements may name their text by ``main``.
    """
    named = "article" if re.search(r"<article\b", html, re.I) else "main"
    block = depth = links = at = articles = 0
    skipped, open_skipped = "", 0
    for found in [*MARKUP.finditer(html), None]:
        text = html[at:found.start() if found else len(html)]
        if text and not skipped:
            yield LINKED if links else WORD, unescape(text), block, articles * (depth > 0)
        if not found:
            break
        at, name, ends = found.end(), (found["name"] or "").lower(), bool(found["end"])
        if not name:
            continue
        if skipped:
            if name == skipped:
                open_skipped += -1 if ends else 1
            implied = skipped == "p" and name in BLOCKS and not (ends and name == "p")  # ended by the next block
            if open_skipped > 0 and not implied:
                continue
            skipped = ""
            block += 1
            if not implied:
                continue
        if not ends and _is_no_text(name, found["attributes"], depth > 0):
            skipped, open_skipped = name, 1
            continue
        if name in BLOCKS:
            block += 1
        elif name == "br" and not ends:
            yield LINKED if links else WORD, " ", block, articles * (depth > 0)
        if name == "a":
            links = 0 if ends else 1
        if name == named:
            articles += not ends and not depth
            depth = max(0, depth + (-1 if ends else 1))
        if not ends or name == named:
            yield name, "", block, articles * (depth > 0)


def main_text(html: str, weights: dict[str, float]) -> str:
    """Text of the best-scoring stretch of a page, one line per block; empty if there is none.

    A stretch never crosses the edge of a named article, and stands for all of
    the article that it lies in. Elsewhere, blocks that it touches are taken whole.
    """
    best, best_range, total, start, article = 0.0, (0, 0), 0.0, 0, 0
    page = list(parts(html))
    for i, (kind, text, _, there) in enumerate(page):
        if there != article or total <= 0:
            total, start, article = 0.0, i, there
        total += weights[kind] * len(text.split()) if text else weights.get(kind, weights[OTHER])
        if total > best:
            best, best_range = total, (start, i)
    if not best:
        return ""
    (_, _, first, article), last = page[best_range[0]], page[best_range[1]][2]
    lines: dict[int, list[str]] = {}
    for _, text, block, there in page:
        if text and there == article and (article or first <= block <= last):
            lines.setdefault(block, []).append(text)
    joined = (" ".join("".join(texts).split()) for texts in lines.values())
    return "\n".join(line for line in joined if line)


def learn_weights(pages: DataFrame, max_pages: int = 2_000) -> dict[str, float]:
    """Weights of words and tags from pages whose markup names their article.

    Fitted on at most ``max_pages`` such pages, picked by a hash of their id. A
    weight is the log ratio of a kind's share of all parts inside articles to its
    share outside. Words stay above zero and tags below.
    """
    picked = (pages.where(F.lower("html").rlike("<(article|main)[ >]") & F.col("page_id").isNotNull())
              .select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages))
    labelled = pages.join(F.broadcast(picked), "page_id", "left_semi").select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                for kind, text, _, article in parts(html):
                    counts[kind, article > 0] += len(text.split()) if kind in (WORD, LINKED) else 1
        kinds, inside = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(inside, pa.bool_()),
                                          pa.array(counts.values(), pa.int64())], ["kind", "inside", "n"])

    counts = (labelled.mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind")
              .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
                   F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"))
              .orderBy(F.desc(F.col("inside") + F.col("outside")), "kind").limit(1_000).collect())
    if not counts:
        return PLAIN_WEIGHTS
    inside, outside = (sum(row[side] for row in counts) + len(counts) for side in ("inside", "outside"))
    weights = {row["kind"]: math.log((row["inside"] + 1) / inside) - math.log((row["outside"] + 1) / outside)
               for row in counts}
    tags = {kind: min(weight, -0.01) for kind, weight in weights.items() if kind not in (WORD, LINKED)}
    words = {kind: max(weights.get(kind, 0), floor) for kind, floor in ((WORD, 0.1), (LINKED, 0.01))}
    return tags | words | {OTHER: sum(tags.values()) / max(1, len(tags)) if tags else PLAIN_WEIGHTS[OTHER]}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has these first two columns and ``html``; others are ignored. A null
    or empty page has an empty text. Character references are decoded, white
    space within a block becomes one space, and blocks are joined by a line end.
    """
    weights = learn_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", weights) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
