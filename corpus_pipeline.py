"""From raw documents to mixed training blocks, in five stages.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the folder with the
tables `documents`, `labels` and `benchmark`. A stage sees what the one before it kept; its
result is written before the next one reads it, so a lost executor costs one stage at most.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontamination import benchmark_passages
from keelson.llm.mixing import mixed_blocks
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.quality import quality_model
from keelson.llm.secret_scan import without_secrets
from keelson.llm.storage import written

#: Documents less likely than this to be of good quality go.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; rows with null doc_id are judged like others."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.filter(quality_model(docs, labels).score(F.col("text")) >= LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies.

    Rows are told apart by numbers of their own: of repeated rows, and of copies without a
    doc_id, one stays. Documents without words have no copies and stay.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")))
    spare = near_duplicates(rows.select("doc_id", "row.text")).filter("not kept").select("doc_id")
    return rows.join(spare, "doc_id", "left_anti").select("row.*")


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null and empty texts hold none, repeated rows fare alike."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.filter(F.size(benchmark_passages(F.col("text"), benchmark)) == 0)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark, and count their characters anew; null and empty texts stay as they are."""
    docs = docs.withColumn("text", without_secrets(F.col("text")))
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training blocks in which all sources have equal weight, as far as three passes over each allow."""
    return mixed_blocks(docs, F.lit(1))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scan", redacted_documents),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
