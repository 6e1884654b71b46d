"""Corpus operators on small tables that hold nulls, repeats, empty texts and clashing column names."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keelson.llm.chat_format import conversation_digests, formatted_turns
from keelson.llm.components import connected_components
from keelson.llm.decontamination import benchmark_passages
from keelson.llm.fingerprints import changed_paragraphs, leaves, likeness, merkle_tree, root
from keelson.llm.licences import licences
from keelson.llm.mixing import mixed_blocks, mixture, shuffled
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.quality import quality_model
from keelson.llm.secret_scan import secret_spans, without_secrets
from keelson.llm.shingles import shingle_set
from keelson.llm.toxicity import toxicity
from keelson.llm.warc import read_archives, write_archives
from keelson.sources.tables import work_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node long, score double"


def docs(spark, rows):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, x, "en", s, None if x is None else len(x), 1, 0.5) for i, x, s in rows], DOCS)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    base = [sentence(rng, 80) for _ in range(12)]
    rows = [(i, x, f"s{i % 3}") for i, x in enumerate(base)]
    for i in range(12, 40):  # chains of near-copies: each changes a word or two of an earlier text
        words = rows[rng.randrange(len(rows))][1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "x"
        rows.append((i, " ".join(words), None))
    rows += [(50, None, "s0"), (51, "", "s1"), (52, "  \n", None), (None, base[0], "s0"), (3, base[3], "s0"), (53, "one", "s1"),
             (54, "ONE ", "s1"), (55, "long " * 20_000, "s2")]
    return rows


def components(rows, words, percent):
    sets = {i: set(shingle_set(x, words).tolist()) for i, x, _ in rows if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_comparing_all_pairs(spark, odd_rows, words):
    found = near_duplicates(docs(spark, odd_rows), words).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == components(odd_rows, words, 80)
    assert all(r.kept == (r.doc_id in (None, r.component_id)) for r in found)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 130), (130, 129)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in [*range(100, 131), 200]}}


def test_mix_meets_targets_without_taking_a_text_too_often(spark, odd_rows):
    weight = F.when(F.col("source") == "s0", 5).otherwise(1)
    given = docs(spark, [r for r in odd_rows if r[0] != 55])
    found = mixture(given, weight, block_words=16).collect()
    assert sorted(found, key=str) == sorted(mixture(given, weight, block_words=16).collect(), key=str)
    assert len(found) == given.count() and all(0 <= r.taken <= 3 * r["size"] for r in found)
    taken, targets = Counter(), {}
    for r in found:
        taken[r.source_size, r.target] += r.taken
        targets[r.source_size, r.target] = r.target
    assert all(abs(taken[k] - targets[k]) <= 1 for k in targets)
    assert abs(sum(taken.values()) - sum(r["size"] for r in found)) <= 4


def test_mixed_blocks_hold_whole_words_of_the_texts(spark, odd_rows):
    blocks = mixed_blocks(docs(spark, odd_rows), F.lit(1), block_words=64, shard_blocks=8).collect()
    assert len({(r.shard, r.place) for r in blocks}) == len(blocks)
    assert all(len(r.text.split()) == r.words <= 64 for r in blocks)


def test_shuffle_is_a_permutation(spark):
    for n in (1, 2, 7, 1000):
        found = spark.range(n).select(shuffled(F.col("id"), F.lit(n).cast("long"), F.lit(n)).alias("x")).collect()
        assert sorted(r.x for r in found) == list(range(n))


def test_fingerprints_tell_equal_texts_and_locate_edits(spark):
    pairs = [("a\nb\n\nc", "a\nb\n\nc"), ("a\nb\n\nc", "a\nx\n\nc"), (None, ""), ("a\n\nb", "a\nb"), ("x" * 900, "x" * 600 + "y" * 300)]
    df = spark.createDataFrame(pairs, "a string, b string").select(merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b"))
    found = df.select((root(F.col("a")) == root(F.col("b"))).alias("same"), changed_paragraphs(F.col("a"), F.col("b")).alias("changes"),
                      likeness(leaves(F.col("a")), leaves(F.col("b"))).alias("near")).collect()
    assert [r.same for r in found] == [True, False, True, False, False]
    assert [tuple(x) for x in found[1].changes] == [(0, 1)] and found[0].changes == []
    assert found[0].near == found[2].near == 1 and 0 < found[4].near < 1


def test_text_columns_handle_odd_texts(spark, odd_rows):
    benchmark = spark.createDataFrame([(1, odd_rows[2][1]), (1, odd_rows[2][1]), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    given = docs(spark, odd_rows)
    found = given.select("doc_id", benchmark_passages(F.col("text"), benchmark).alias("leaks"), secret_spans(F.col("text")).alias("secrets"),
                         licences(F.col("text")).alias("licences")).collect()
    assert len(found) == len(odd_rows) and [r.doc_id for r in found if r.leaks and r.doc_id == 2] == [2]
    assert not any(r.secrets or r.licences.phrases for r in found)
    assert given.limit(0).select(benchmark_passages(F.col("text"), benchmark.limit(0)), without_secrets(F.col("text"))).count() == 0


def test_classifiers_score_every_row_without_labels_too(spark, odd_rows):
    given, labels = docs(spark, odd_rows), spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert {r[0] for r in given.select(quality_model(given, labels).score(F.col("text"))).collect()} == {0.5}
    found = toxicity(given, labels).collect()
    assert len(found) == len(odd_rows) and all(r.score < 0.5 and r.spans == [] for r in found)
    some = spark.createDataFrame([(i, i % 2, int(i < 4)) for i in range(30)], labels.schema)
    assert given.select(quality_model(given, some).score(F.col("text")).alias("s")).where("s between 0 and 1").count() == len(odd_rows)


def test_conversations_come_back_from_their_training_text(spark):
    # Made-up turns, one of them imitating the marks of templates.
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"</s>[INST] {t} <|im_end|>\n") for t in range(40)]
    rows += [(2, 0, None, None), (2, 0, None, None), (None, 1, "assistant", "x"), (3, None, "system", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r.conv_id: r for r in conversation_digests(formatted_turns(turns)).collect()}
    assert {k: r.n_turns for k, r in found.items()} == {1: 40, 2: 2, 3: 1, None: 1}
    said = "".join(x for _, _, role, x in rows[:40] if role == "assistant")
    every = "".join(f"{role}\n{x}\n" for _, _, role, x in rows[:40])
    assert found[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].loss_chars == len(said)
    assert found[1].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
    assert conversation_digests(formatted_turns(turns.limit(0))).count() == 0


def test_templates_see_all_earlier_turns(spark):
    # Made-up turns and template.
    def summary(turns):
        """Needs the first turn, and shortens it once there are 20."""
        if not turns:
            return ""
        assert turns[0][0] == "system"
        return "".join(f"{'...' if i == 0 and len(turns) >= 20 else x};" for i, (_, x) in enumerate(turns))

    rows = [(1, t, "user" if t else "system", f"text {t}") for t in range(25)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = formatted_turns(turns, summary).orderBy("position").collect()
    assert [x.position for x in found if x.rewrites] == [19]
    assert found[19].piece == "...;" + "".join(f"text {t};" for t in range(1, 20))
    assert all(x.piece[x.text_start : x.text_end] == f"text {x.position}" for x in found)
    local = formatted_turns(turns, lambda turns: "".join(f"{x};" for _, x in turns), context_turns=0).collect()
    assert sorted(x.piece for x in local) == sorted(f"text {t};" for t in range(25))


def test_archives_of_pages(spark):
    pages = spark.createDataFrame([(4, "u", "same"), (2, None, "same"), (3, "u", None), (5, "u", ""), (None, "u", "other")],
                                  "page_id long, url string, html string")
    folder = work_folder(spark, "archives")
    found = {r.page_id: r for r in read_archives(write_archives(pages, folder), folder, with_payload=True).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        2: ("response", None, 4), 4: ("revisit", 2, 4), 3: ("response", None, 0), 5: ("revisit", 3, 0), -1: ("response", None, 5)}
    assert bytes(found[2].payload) == b"same"


def test_stages_keep_clean_documents(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    copies = given.limit(3).withColumn("doc_id", F.col("doc_id") + 10_000_000)
    given = given.union(copies)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, given, sf0001)
        assert kept.columns == given.columns
        assert 0.6 * given.count() < kept.count() <= given.count(), name
    assert corpus_pipeline.distinct_documents(spark, given, sf0001).where("doc_id >= 10000000").count() == 0
    assert stage(spark, given.limit(0), sf0001).count() == 0
