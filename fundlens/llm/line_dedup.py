"""Repeated runs of lines.

Each line is a symbol, each text a sequence of symbols. Prefix doubling names the runs of 1, 2, 4 ...
lines that start at every line, each from two neighbouring halves. Two such names, one from its first
and one from its last line, name a run of any length, so suffixes whose common prefix holds enough
words meet under one name: an interval of the suffix array. At every line starts, and ends, the
shortest run that has enough words; the shortest runs within a longer repeated run cover it whole.
All but the first copy of a run are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.session import fresh_dir

# A run of lines counts if it has more than 50 words, so short exchanges and stock phrases stay.
MIN_WORDS = 51
WORD = r"\S++"


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, text_id, line, words, run_0): every line with a word, its number, length and name."""
    # The text is hashed and split before its lines become rows, not again for each of them.
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.split(text, "\n").alias("lines"))
    rows = rows.select("key", "text_id", F.posexplode("lines").alias("line", "x")).select("key", "text_id", "line", F.regexp_count("x", F.lit(WORD)).cast("long").alias("words"), F.xxhash64("x").alias("run_0"))
    return rows.where("words > 0").repartition("key", "text_id").dropDuplicates(["key", "text_id", "line"])


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(name, key, text_id, line, last): the shortest runs of ``min_words`` words from and to every line."""
    text = Window.partitionBy("key", "text_id")
    lines = lines.withColumn("end", F.sum("words").over(text.orderBy("line"))).withColumn("begin", F.col("end") - F.col("words"))
    place, levels = text.orderBy("begin"), range(min_words.bit_length())
    for j in levels[1:]:
        half = f"run_{j - 1}"
        lines = lines.withColumn(f"run_{j}", F.xxhash64(half, F.lead(half, 2 ** (j - 1)).over(place)))
    lines = lines.select(
        "key", "text_id", "line", "begin", "end", F.array(*[f"run_{j}" for j in levels]).alias("starting"),
        F.array(*[F.lag(f"run_{j}", 2**j - 1).over(place) for j in levels]).alias("ending"))
    here = F.struct("line", "begin", "end", "starting", "ending")
    ahead = place.rangeBetween(0, min_words - 1)
    behind = text.orderBy("end").rangeBetween(1 - min_words, 0)
    runs = lines.select(
        "key", "text_id",
        F.struct(here.alias("a"), F.last(here).over(ahead).alias("b"), F.count("*").over(ahead).alias("n"), F.lit(True).alias("forward")).alias("forward"),
        F.struct(F.first(here).over(behind).alias("a"), here.alias("b"), F.count("*").over(behind).alias("n"), F.lit(False).alias("forward")).alias("backward"))
    runs = runs.select("key", "text_id", F.inline(F.array("forward", "backward")))
    # A run that is the shortest from both of its ends is named once.
    runs = runs.where((F.col("b.end") - F.col("a.begin") >= min_words) & (
        F.col("forward") | (F.col("b.begin") - F.col("a.begin") >= min_words)))
    level = F.length(F.bin("n")) - 1
    return runs.select(F.xxhash64("n", F.col("a.starting")[level], F.col("b.ending")[level]).alias("name"),
                       "key", "text_id", F.col("a.line").alias("line"), F.col("b.line").alias("last"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(key, text_id, lines): the lines of each text that repeat an earlier run of lines.

    ``lines`` are line numbers from 0, in order. A run is one or more whole lines with at least
    ``min_words`` words together; blank lines do not tell runs apart and go with the run around
    them. Runs are ordered by key, then place. Repeats within one text count if they do not overlap
    the first copy. A first copy stays, except for lines that are themselves a later copy of another
    run. ``text_id`` tells texts apart that share a key; rows equal in both are one text. Texts
    without repeats have no row. Rows without a key come first.
    """
    path = fresh_dir(docs.sparkSession, "line-runs")
    _shortest_runs(_lines(docs, key, text), min_words).write.parquet(path)
    runs = docs.sparkSession.read.parquet(path)
    place = F.struct("key", "text_id", "line", "last")
    first = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("other")).where("first < other").drop("other")
    same_text = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("text_id") == F.col("first.text_id"))
    later = runs.join(first, "name").where(~same_text | (F.col("line") > F.col("first.last")))
    return later.select("key", "text_id", F.explode(F.sequence("line", "last")).alias("line")).groupBy("key", "text_id").agg(
        F.array_sort(F.collect_set("line")).alias("lines")).withColumnRenamed("key", key)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and ``n_removed``, their number.

    All rows and columns stay; a text whose lines all repeat becomes ''. A null text stays null.
    A column named ``n_removed`` is replaced.
    """
    gone = repeated_lines(docs, key, text, min_words).select(
        F.col(key).alias("_key"), F.col("text_id").alias("_id"), F.col("lines").alias("_gone"))
    same = docs[key].eqNullSafe(F.col("_key")) & (F.xxhash64(docs[text]) == F.col("_id"))
    out = docs.join(gone, same, "left")
    # The outer transform binds the split text to a name, so that it is split once and not for every line.
    left = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda i: lines[i]), "\n"))[0]
    return out.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left)).withColumn(
        "n_removed", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))).drop("_key", "_id", "_gone")


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without repeated runs of lines: what was removed and what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_removed", "text")
