"""Main text of web pages by the best-scoring run of tokens.

A page is a row of words and tags. Words score above zero, tags, and words of menus, adverts and
the like, below; the weights are learned from pages that mark their article themselves. One linear
scan finds the run with the largest sum, which is the article, and its blocks give the text. A box
inside an article scores zero, so it is left out without parting the text around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.rows import map_arrow, pieces, with_text_columns

# Different pages that train the weights, chosen by hash; a documented bound.
LABELLED_PAGES = 2000
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<!\[CDATA\[.*?\]\]>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-zA-Z][^<>]*+(?:>|\Z)|[^<]++|<", re.S | re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody tfoot thead "
    "title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
AROUND = frozenset("head nav footer aside form header button select dialog menu iframe object".split())
HINT = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?<!with[-_])(?<!has[-_])(?<!no[-_])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|cookies?|"
    r"consent|disqus|footer|header|masthead|menu|modal|navbar|nav|navigation|newsletter|notice|popup|promo\w*|related|"
    r"repl(?:y|ies)|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.I)
# The heading of an article is part of it, whatever its class says.
HEADING = re.compile(r"(?:class|id)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?:article|content|entry|post|story)[-_]+header(?![a-z])", re.I)
CONTENT = frozenset(("article", "main"))


def tokens(page: str) -> list[tuple[str, str, bool, bool]]:
    """(tag, text, around, boxed) of a page: a tag name, or '' and a text.

    ``around``: in a menu, advert or the like; ``boxed``: such a place inside an article.
    """
    out: list[tuple[str, str, bool, bool]] = []
    held, depth, article = "", 0, 0  # the element that is left out, and how often its name is open in it
    for m in TOKEN.finditer(page):
        close, name, attributes = m[2], m[3], m[4]
        if name is None:
            if m[0][0] != "<" or m[0] == "<":
                out.append(("", html.unescape(m[0]), bool(held), bool(held) and article > 0))
            continue
        name = name.lower()
        if name in CONTENT:
            article = max(0, article + (-1 if close else 1))
            if not HINT.search(attributes):
                held = ""
        if held:
            if name == held and name not in VOID:
                depth += -1 if close else 1
            elif name == "body":
                depth = 0
            out.append((name, "", True, article > 0 and name not in CONTENT))
            held = held if depth > 0 else ""
        else:
            heading = article and (name == "header" or HEADING.search(attributes))
            left_out = not heading and (name in AROUND or HINT.search(attributes) and name not in ("html", "body"))
            if left_out and not close and name not in VOID and not attributes.endswith("/"):
                held, depth = name, 1
            out.append((name, "", bool(held), bool(held) and article > 0 and name not in CONTENT))
    return out


def _inside(page: list[tuple[str, str, bool, bool]]) -> tuple[int, int] | None:
    """Where the only article of a page begins and ends, if it marks one."""
    at = [i for i, t in enumerate(page) if t[0] == "article"]
    return (at[0], at[1]) if len(at) == 2 else None


def _learned(pages: DataFrame) -> dict[str, float]:
    """The weight of each tag, of words ('') and of words around articles ('around')."""

    def run(batches):
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for _, texts in pieces(batch, "html"):
                for text in texts:
                    page = tokens(text.decode())
                    if span := _inside(page):
                        for i, (name, words, around, _) in enumerate(page):
                            seen[span[0] < i < span[1]][name or "around" * around] += len(words.split()) if not name else 1
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([
            pa.array(names, pa.string()), pa.array([seen[1][n] for n in names], pa.int64()),
            pa.array([seen[0][n] for n in names], pa.int64())], names=["name", "inside", "outside"])

    counts = map_arrow(pages, run, "name string, inside bigint, outside bigint").groupBy("name").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    top = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "name").limit(1000)
    weight = {r["name"]: float(np.log((r["inside"] + 1) / (r["outside"] + 1))) for r in top.collect()}
    out = {n: min(-0.05, max(-1.0, w)) for n, w in weight.items()}
    return out | {"": max(1.0, min(2.0, weight.get("", 1.0))), "around": min(-0.5, out.get("around", -1.0))} | {n: -8.0 for n in CONTENT}


def best_run(scores: list[float]) -> tuple[int, int]:
    """The run with the largest sum, as first and end index; the first of equals, (0, 0) if none is above 0."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best run, a line each, white space within a block as one space."""
    row = tokens(page)
    other = -0.5
    start, end = best_run([
        0.0 if boxed else weights.get(n, other) if n else len(t.split()) * weights["around" if a else ""] for n, t, a, boxed in row])
    blocks: list[list[str]] = [[]]
    for name, text, around, _ in row[start:end]:
        if name in BLOCKS:
            blocks.append([])
        elif name == "br" or name in ("td", "th"):
            blocks[-1].append(" ")
        elif not name and not around:
            blocks[-1].append(text)
    return "\n".join(x for x in (" ".join("".join(b).split()) for b in blocks) if x)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of ``column``, and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out,
    character references are decoded. A page without words, an empty page and a null one have the
    text ''. Existing columns of these names are replaced.
    """
    order = F.xxhash64(column)
    last = pages.select(order.alias("h")).distinct().orderBy("h").limit(LABELLED_PAGES).agg(F.max("h")).first()[0]
    weights = _learned(pages.where(order <= F.lit(last)).select(F.col(column).alias("html")))

    def compute(texts: list[bytes]) -> dict[str, object]:
        found = [main_text(t.decode(), weights) for t in texts]
        return {"text": found, "n_chars": [len(t) for t in found]}

    return with_text_columns(pages, column, {"text": "string", "n_chars": "bigint"}, compute)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet")).select("page_id", "url", "text", "n_chars")
