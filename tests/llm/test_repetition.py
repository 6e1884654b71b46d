"""Repeated runs of words, compared with a search that tries every period."""

from __future__ import annotations

import random

from keelson.llm.repetition import collapsed, repetition_digests, runs_of_texts, words


def every_run(text: list[bytes], least_words: int, least_times: int) -> list[tuple[int, int, int]]:
    n, found = len(text), []
    for period in range(1, n // least_times + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and text[end] == text[end + period]:
                end += 1
            length = end + period - start
            shorter = any(all(text[i] == text[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least_words, least_times * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1) if end > start else start + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_runs_equal_those_of_a_full_search():
    chance = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(chance.randint(1, 4)):
            text = [b"%d" % chance.randint(0, chance.randint(1, 3)) for _ in range(chance.randint(0, 50))]
            if text and chance.random() < 0.6:
                start, period = chance.randrange(len(text)), chance.randint(1, 9)
                text[start:start] = [text[start + i % period % (len(text) - start)] for i in range(chance.randint(0, 50))]
            texts.append(text)
        for times in (3, 4):
            assert runs_of_texts(texts, 6, times) == [every_run(x, 6, times) for x in texts]


def test_long_periods_and_long_texts_of_one_word():
    texts = [[b"a"] * 50_000, [b"%d" % (i % 12_000) for i in range(50_000)], [b"%d" % i for i in range(5_000)]]
    assert runs_of_texts(texts) == [[(0, 50_000, 1)], [(0, 50_000, 12_000)], []]


def test_collapsed_text_keeps_the_first_period():
    text = words("so\tgo on  go on go on go on then")
    (runs,) = runs_of_texts([text])
    assert runs == [(1, 8, 2)] and collapsed(text, runs) == "so go on then"


def test_odd_rows_have_defined_results(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "no no no no no no"), (4, "no no no no no no"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as found")
    found = repetition_digests(docs).collect()
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found] == [
        (1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
        (4, 1, 0, 6, 1, 6000), (4, 1, 0, 6, 1, 6000), (None, 0, None, None, None, None)]
    assert len({r.collapsed_sha256 for r in found[:3]}) == 1
    assert repetition_digests(docs.limit(0)).count() == 0
