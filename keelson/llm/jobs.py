"""Ready-to-run corpus jobs: `job(spark, tables_dir) -> DataFrame` over whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontamination import benchmark_passages
from keelson.llm.language_model import language_model, text_scores
from keelson.llm.licences import licences
from keelson.llm.mixing import mixture
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.quality import quality_model
from keelson.llm.secret_scan import KINDS, secret_spans
from keelson.llm.storage import written
from keelson.llm.token_alignment import aligned_tokens, with_pair_counts
from keelson.llm.toxicity import toxicity
from keelson.llm.warc import read_archives, write_archives
from keelson.sources.tables import work_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that documents hold: one row per document, item and place."""
    docs = _table(spark, tables_dir, "documents")
    found = benchmark_passages(F.col("text"), _table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among all documents, by shingles of two words."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _predicted(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"),
                         *scores.columns[2:])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the offending spans; a third of the labels is held out."""
    held_out = _held_out(3, 1)
    scores = toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), ~held_out)
    return _predicted(scores, held_out, 0.7)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    held_out = _held_out(5, 0)
    docs = _table(spark, tables_dir, "documents")
    model = quality_model(docs, _table(spark, tables_dir, "labels"), learn=~held_out)
    return _predicted(docs.select("doc_id", model.score(F.col("text")).alias("score")), held_out, 0.3)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2 and 1 in turn, in order of their names."""
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("number") % 3 + 1).cast("int"))
    return mixture(_table(spark, tables_dir, "documents"), weight)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records that these archives hold."""
    folder = work_folder(spark, "archives")
    archives = written(write_archives(_table(spark, tables_dir, "pages"), folder))
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    found = F.col("found")
    labels = [found[x]["label"] for x in ("phrases", "notices")]
    docs = _table(spark, tables_dir, "documents").select("doc_id", licences(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", found["n_words"].alias("n_words"), F.size(found["phrases"]).cast("long").alias("n_base"),
        F.array_min(found["phrases"]["word"]).alias("first_word"), F.array_max(found["phrases"]["word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels[0])), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(*labels)), ",").alias("labels"), found["score"].alias("score"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of these findings and the spans of all."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    patterns = KINDS[:3]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    known = F.filter("found", lambda x: x["kind"].isin(*patterns))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(count, patterns), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document under a language model that a seventh of the documents is held out from."""
    held_out = _held_out(7, 2)
    docs = _table(spark, tables_dir, "documents")
    model = language_model(docs.filter(~held_out))
    return text_scores(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in each document; `TOKENIZER_DIR` names their folder by default."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    found = aligned_tokens(_table(spark, tables_dir, "documents"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
                           (folder / "piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_pair_counts(written(found.withColumn("groups_sha256", digest).drop("groups")))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
