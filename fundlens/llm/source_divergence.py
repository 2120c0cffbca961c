"""How far the wording of a language's sources differs, and by which terms.

Each language keeps the terms that stand in enough of its documents. Count vectors over these terms
are summed by source and turned into smoothed whole-number shares, and every pair of sources gets an
exact triangular discrimination: the sum of (p - q)^2 / (p + q) over all kept terms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.session import ensure_checkpoint_dir

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Shares are whole billionths.
UNIT = 1_000_000_000


def _read(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, terms) of each document; ``terms`` may hold empty text at its ends."""
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    ascii_only = F.octet_length("text") == F.char_length("text")
    lower = F.when(ascii_only, F.lower("text")).otherwise(F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    return read.select("lang", "source", F.split(lower, BETWEEN_TERMS).alias("terms"))


def _term_counts(read: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, n): the sparse count vector of each source over its language's kept terms."""
    each = lambda terms, *of: read.select(*of, F.explode(terms).alias("term")).where("term <> ''").groupBy(*of, "term").agg(
        F.count(F.lit(1)).alias("n"))
    kept = each(F.array_distinct("terms"), "lang").where(F.col("n") >= min_docs).drop("n")
    return each(F.col("terms"), "lang", "source").join(kept, ["lang", "term"])


def _share(n: str, size: str) -> Column:
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * ({n} + 2)) div nullif({size}, 0)")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _pair_sums(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) of every ordered pair of a language's sources.

    A term that neither source uses adds the same amount, so such terms are only counted; those
    that one source uses are grouped by their share. Only terms of both are looked at one by one.
    """
    def side(s: str) -> DataFrame:
        return groups.select("lang", "terms", F.col("source").alias(s), F.col("none").alias(f"none_{s}"))

    pairs = side("a").join(side("b").drop("terms"), "lang").where("a < b")
    unused = _distance("none_a", "none_b")
    parts = [pairs.select("lang", "a", "b", F.expr(f"coalesce(terms * {unused}, 0)").alias("value"))]
    alike = counts.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("terms"))
    for one, other in ("ab", "ba"):
        parts.append(pairs.drop("terms").join(alike.withColumnRenamed("source", one), ["lang", one]).select(
            "lang", "a", "b", F.expr(f"terms * ({_distance('p', f'none_{other}')} - {unused})").alias("value")))
    use = lambda s: counts.select("lang", "term", F.col("source").alias(s), F.col("p").alias(f"p_{s}"), F.col("none").alias(f"none_{s}"))
    both = use("a").join(use("b"), ["lang", "term"]).where("a < b")
    parts.append(both.select("lang", "a", "b", F.expr(
        f"{_distance('p_a', 'p_b')} - {_distance('p_a', 'none_b')} - {_distance('none_a', 'p_b')} + {unused}").alias("value")))
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    total = total.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return total.select("lang", ends.alias("e"), "value").select("lang", "e.source", "e.item", "value")


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    Part ``pair`` holds every other source of the language, the most different first. Part ``term``
    holds the ``top`` terms that the source uses more than its language does. Ties go to the
    item that sorts first. Null texts, languages and sources read as empty ones. Terms are runs of
    letters and of characters beyond ASCII; A-Z count as a-z. A term is kept if it stands in
    ``min_docs`` documents of the language; without such terms the sources do not differ.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    read = _read(docs, text, lang, source)
    counts = _term_counts(read, min_docs).checkpoint()
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    sizes = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))

    def shares(of: list[str], found: DataFrame) -> DataFrame:
        """Groups with their kept terms, size and the share of an unused term."""
        total = counts.groupBy(*of).agg(F.sum("n").alias("total"))
        sized = found.join(sizes, "lang", "left").join(total, of, "left").fillna(0, ["terms", "total"])
        return sized.withColumn("size", F.expr("total + 2 * terms")).withColumn("none", _share("0", "size"))

    groups = shares(["lang", "source"], read.select("lang", "source").distinct()).checkpoint()
    whole = shares(["lang"], groups.select("lang").distinct()).select("lang", F.col("size").alias("lang_size"))
    used = counts.join(groups.select("lang", "source", "size", "none"), ["lang", "source"]).withColumn("p", _share("n", "size"))
    terms = used.join(in_lang, ["lang", "term"]).join(whole, "lang").withColumn("q", _share("lang_n", "lang_size")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    pairs = _pair_sums(used, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The divergence of all sources of the documents table."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
