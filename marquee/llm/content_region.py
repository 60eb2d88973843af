"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of tags and words. Each kind of token has a weight: words
score positive where they stand in content and negative in menus, adverts and
the like, tags score mostly negative. The run of tokens with the largest sum,
found in one scan, is the content region.

The weights come from labelled pages: those that mark their main text with one
``article`` element. A token's weight is the logarithm of how much more often
its kind stands inside such an element than outside, and the marking tag itself
counts for nothing, so pages without it are judged alike. The counts come from
a bounded sample of labelled pages, made by Spark; the driver gets one number
for each kind.

Elements that never hold main text, such as scripts, forms, asides and
comments, are left out of a region that spans them. Each costs the region as
much as one of its words, however long it is, so an advert in the middle of an
article doesn't cut off what stands before or after it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 1000

# Comments, raw elements as a whole, and tags. A quote opens a value only after an equals sign.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?>=\s*(?>\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section "
                   "summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks of text. As for inline elements, their ids and classes tell what they
# speak of or look like, not what part of the page they are.
TEXT_BLOCKS = frozenset("h1 h2 h3 h4 h5 h6 hgroup p pre blockquote".split())
# Elements, and words in class, id or role, that mark what is not main text.
ASIDE = frozenset("nav footer aside form button select menu dialog search head".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                        "complementary contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter "
                        "notice popup promo promotion related share sharing sidebar social sponsor sponsored "
                        "subscribe toolbar widget".split())


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if "=" not in attributes or name not in BLOCKS - TEXT_BLOCKS or name in ("body", "html", "article", "main"):
        return False
    return any(word in ASIDE_NAMES for found in NAMES.findall(attributes)
               for word in re.split(r"[^a-z]+", "".join(found).lower()))


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(kind, text, breaks, labelled) of each tag and each stretch of text.

    The kind of a tag is its name, that of a text where it stands: ``text`` or
    ``aside``. ``breaks`` tells whether a tag ends a block of text, and
    ``labelled`` whether the token is inside an ``article``.
    """
    open_elements: list[tuple[str, bool]] = []
    asides = articles = at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            yield "aside" if asides else "text", page[at:found.start()], False, articles > 0
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            if depth is not None:
                for closed, aside in open_elements[depth:]:
                    asides -= aside
                    articles -= closed == "article"
                del open_elements[depth:]
        elif name not in EMPTY:
            if name == "p" and open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
            aside = is_aside(name, found[4], articles > 0)
            open_elements.append((name, aside))
            asides += aside
            articles += name == "article"
        if name != "article":
            yield ("aside " if asides else "") + name, "", name in BLOCKS, articles > 0
        else:
            yield "", "", True, articles > 0
    if at < len(page):
        yield "aside" if asides else "text", page[at:], False, articles > 0


def counted(page: str) -> Counter[tuple[str, bool]]:
    """How often each kind stands inside and outside the labelled element;
    a text counts once for each word."""
    counts: Counter[tuple[str, bool]] = Counter()
    for kind, text, _, labelled in tokens(page):
        counts[kind, labelled] += len(text.split()) if kind in ("text", "aside") else 1
    return counts


def learned_weights(pages: DataFrame, html_column: str = "html", sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """The weight of each kind of token, from about ``sample`` of the pages
    with one ``article``, chosen by a hash of the page. Without such pages words weigh 1, tags -1."""
    marks = F.size(F.regexp_extract_all(F.lower(html_column), F.lit("<article[\\s>]"), F.lit(0)))
    labelled = pages.select(F.col(html_column).alias("html")).where(F.col("html").isNotNull() & (marks == 1))
    share = min(1.0, sample / max(1, labelled.count()))
    some = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[tuple[str, bool]] = Counter()
            for page in batch["html"].to_pylist():
                total.update(counted(page))
            yield pa.record_batch([pa.array([k for k, _ in total], pa.string()),
                                   pa.array([inside for _, inside in total], pa.bool_()),
                                   pa.array(list(total.values()), pa.int64())], ["kind", "inside", "n"])

    counts = some.mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside")).collect()
    weights = {r.kind: float(np.log((r.inside + 1) / (r.outside + 1))) for r in counts if r.kind}
    return {"text": max(weights.get("text", 1.0), 0.5), "aside": min(weights.get("aside", -1.0), -0.5)} | {
        kind: min(weight, -0.05) for kind, weight in weights.items() if kind not in ("text", "aside")}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best region: blocks in page order, one on each line,
    with single spaces. Empty if no token scores above zero."""
    found = list(tokens(page or ""))
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    removed = False
    for i, (kind, text, _, _) in enumerate(found):
        if kind.startswith("aside"):
            total += 0.0 if removed else weights.get("aside", -1.0)
        else:
            total += (len(text.split()) if kind == "text" else 1) * weights.get(kind, -1.0 if kind else 0.0)
        removed = kind.startswith("aside")
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, begin, end = total, start, i + 1
    blocks, parts = [], []
    for kind, text, breaks, _ in found[begin:end]:
        if breaks:
            blocks.append("".join(parts))
            parts = []
        elif kind == "text":
            parts.append(text)
        elif kind == "br":
            parts.append(" ")
    blocks.append("".join(parts))
    lines = (" ".join(html.unescape(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extracted(pages: DataFrame, weights: dict[str, float], html_column: str = "html",
              into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page's markup. A null page counts
    as empty and gives an empty text. An existing column ``into`` is replaced."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in pages], pa.string())

    return pages.withColumn(into, extract(F.col(html_column)))
