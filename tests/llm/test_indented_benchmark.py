"""Benchmark items that are source code: indentation matches nothing by itself, and offsets stay those of the text."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.llm.decontamination import benchmark_passages

CODE = "def total(rows):\n" + " " * 40 + "result = sum(row.amount for row in rows)\n" + " " * 40 + "return result if result > 0 else None\n"


def test_indented_code_is_found_at_its_place(spark):
    items = spark.createDataFrame([(i, f"{' ' * 40}value_{i} = other_{i * 7}\n" * 3) for i in range(200)] + [(999, CODE)], "item_id long, text string")
    reflowed = CODE.replace(" " * 40, "\t")
    texts = [" " * 20_000, "x = 1\n" + CODE + "y = 2\n", "    " * 500 + reflowed, "plain words " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", F.explode(benchmark_passages(F.col("text"), items)).alias("x")).select("doc_id", "x.*").collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 999), (2, 999)}
    for r in rows:
        assert texts[r.doc_id][r.start : r.end].split() == CODE.split() and r.edits == 0
