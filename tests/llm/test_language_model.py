"""The language model, compared with one that plain dictionaries hold."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import isclose, log10

from keelson.llm.language_model import discounts, language_model, text_scores

TEXTS = ["the cat sat on the mat", "The cat ran", "a dog sat on a mat on the cat", None, "", "the the the the dog", "the cat sat"]


def plain_model(texts: list[str | None]):
    """Chance of a word after another one, and the counts of single words."""
    rows = [["<start>", *(x or "").lower().split(), " "] for x in texts]
    words, before = Counter(w for r in rows for w in r[1:]), Counter(w for r in rows for w in r[:-1])
    pairs = Counter(p for r in rows for p in zip(r, r[1:]))
    kinds, followers = Counter(w for _, w in pairs), defaultdict(Counter)
    for (v, _), n in pairs.items():
        followers[v][min(n, 3)] += 1

    def off(counts: Counter) -> dict[int, float]:
        return dict(enumerate((0.0, *discounts([list(counts.values()).count(k) for k in (1, 2, 3, 4)]))))

    pair_off, kind_off = off(pairs), off(kinds)
    spare = sum(kind_off[min(n, 3)] for n in kinds.values()) / len(pairs)

    def chance(v: str, w: str) -> float:
        single = max(kinds[w] - kind_off[min(kinds[w], 3)], 0) / len(pairs) + spare / (len(words) + 1)
        if v not in before:
            return single
        passed_on = sum(pair_off[k] * n for k, n in followers[v].items()) / before[v]
        return max(pairs[v, w] - pair_off[min(pairs[v, w], 3)], 0) / before[v] + passed_on * single

    return words, chance


def test_scores_equal_those_of_a_plain_model_for_any_number_of_parts(spark):
    scored = [*TEXTS, "unseen words sat on the cat"]
    docs = spark.createDataFrame(list(enumerate(scored)), "doc_id long, text string")
    words, chance = plain_model(TEXTS)
    assert isclose(sum(chance("the", w) for w in words) + chance("the", "unseen"), 1)
    for part_bytes in (1 << 25, 16):
        model = language_model(docs.filter(f"doc_id < {len(TEXTS)}"), part_bytes)
        assert (model.tokens, model.distinct, model.texts) == (sum(words.values()), len(words), len(TEXTS))
        for row in text_scores(docs.selectExpr("*", "0 as score"), model).collect():
            tokens = ["<start>", *(scored[row.doc_id] or "").lower().split(), " "]
            assert row.n_tokens == len(tokens) - 1 and row.n_known == sum(words[w] > 0 for w in tokens[1:])
            base = sum(log10((words[w] + 1) / (model.tokens + len(words) + 1)) for w in tokens[1:])
            assert isclose(row.base_score, base) and isclose(row.score, sum(log10(chance(*p)) for p in zip(tokens, tokens[1:])))


def test_without_training_texts_every_score_is_that_of_unknown_words(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    model = language_model(docs.limit(0))
    assert [(r.doc_id, r.n_tokens, r.n_known, r.score) for r in text_scores(docs, model).collect()] == [(1, 3, 0, 0.0), (None, 1, 0, 0.0)]
    assert text_scores(docs.limit(0), model).count() == 0
