"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from keelson.sources.tables import work_folder

WORDS = "one two three four five six seven eight nine ten eleven twelve"


def test_one_of_repeated_rows_and_copies_stays(spark):
    # Made-up documents; the other columns have the names of columns that the operators use.
    rows = [(1, WORDS, "a"), (1, WORDS, "a"), (None, WORDS, "b"), (2, f"{WORDS} thirteen", "c"), (None, "other text", "d"),
            (None, "other text", "d"), (3, None, "e"), (4, "", "f"), (5, "a text of its own", "g"), (5, "the same number, another text", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spare_id string").withColumns(
        {"row": F.lit(1), "kept": F.lit(False), "n_shingles": F.lit("x")})
    left = corpus_pipeline.distinct_documents(spark, docs, "")
    assert left.columns == docs.columns
    found = [(r.text, r.spare_id) for r in left.collect()]
    assert len(found) == len(set(found)) == 6
    assert sum((text or "").startswith(WORDS) for text, _ in found) == 1
    assert {"other text", None, "", "a text of its own", "the same number, another text"} <= {text for text, _ in found}
    assert corpus_pipeline.distinct_documents(spark, docs.limit(0), "").count() == 0


def test_all_stages_in_a_row(spark, sf0001):
    folder = work_folder(spark, "pipeline-tables")
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    leaked = benchmark.orderBy("item_id").first()["text"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    clean = docs.join(spark.read.parquet(f"{sf0001}/labels.parquet").filter("quality = 1 and toxic = 0"), "doc_id").filter(
        "n_chars > 1000").orderBy("doc_id").first()
    clean_text = " ".join(reversed(clean.text.split()))  # near no document of the table
    secret = "k9Xq2LmZp7Rt4WvB8nYc3HdF"  # made up for this test
    made = [(10**6, f"{clean_text} marker-one {secret}"), (10**6 + 1, f"{clean_text} marker-one {secret}"), (10**6 + 2, f"{leaked} marker-two")]
    made = spark.createDataFrame(made, "doc_id long, text string").withColumns(
        {"lang": F.lit(clean.lang), "source": F.lit(clean.source), "n_chars": F.length("text").cast("long")})
    docs.filter(F.col("doc_id") != clean.doc_id).unionByName(made.select(docs.columns)).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    state, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        state = corpus_pipeline.written(stage(spark, state, folder))
        sizes.append(state.count())
        assert state.columns == docs.columns, name
    texts = [r.text for r in state.collect()]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > docs.count() / 4
    assert [secret in x for x in texts if "marker-one" in x] == [False] and not any("marker-two" in x for x in texts)
    assert corpus_pipeline.run(spark, folder).count() > 0
