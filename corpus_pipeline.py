"""From raw documents to training shards: quality, near duplicates, decontamination, mix, shards.

Each stage takes the documents that its predecessor kept, as a stored table, and its decisions take
effect in what it returns. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.decontamination import mark_contamination
from fundlens.llm.mixing import mix_sources
from fundlens.llm.near_duplicates import near_duplicates
from fundlens.llm.quality import quality_scores
from fundlens.llm.sharding import assign_shards
from fundlens.session import fresh_dir


NEEDED = ("doc_id", "text", "source")
OWN = "_own_columns"


def _packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns that operators don't need in one, so that names can't clash."""
    own = [c for c in docs.columns if c not in NEEDED]
    return docs.select(*[c for c in NEEDED if c in docs.columns], F.struct(F.lit(True).alias(OWN), *own).alias(OWN))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``found`` with the columns and values that they have in ``docs``."""
    return found.select(*[F.col(c) if c in NEEDED else F.col(OWN)[c].alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _unpacked(quality_scores(_packed(docs), labels).where("kept"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows that share a doc_id are judged by their own text."""
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_id")))
    rows = docs.withColumn("_row", row)
    found = near_duplicates(rows, "_row")
    left = rows.join(found.where("NOT kept").select("_row"), "_row", "left_anti")
    repeated = found.where("kept AND n_shingles > 0 AND _row IS NOT NULL").groupBy("_row").count().where("count > 1")
    once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return left.join(repeated, "_row", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that do not repeat the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _unpacked(mark_contamination(_packed(docs), benchmark).where("NOT contaminated"), docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order in which the sources keep their target weights."""
    return _unpacked(mix_sources(_packed(docs)).orderBy("position"), docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard they belong to; mix_file and mix_row give their mixed order.

    Own columns with the names of added ones are replaced.
    """
    try:
        place = docs.select("*", F.col("_metadata.file_name").alias("mix_file"), F.col("_metadata.row_index").alias("mix_row"))
    except AnalysisException:  # not read from files: there is no stored order to keep
        place = docs.withColumn("mix_file", F.lit("")).withColumn("mix_row", F.monotonically_increasing_id())
    return assign_shards(place)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("mixing sources", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
