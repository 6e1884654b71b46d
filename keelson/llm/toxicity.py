"""Toxic spans and document scores from a linear-chain conditional random field over words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import exp
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that are features beside the whole word, and the least weight that is kept.
BEGINNINGS, LEAST_WEIGHT = (3, 4, 5, 6), 0.05
#: Words in a training sequence, training steps, and labelled documents that the model learns from at most.
SEQUENCE, STEPS, MOST_DOCUMENTS = 32, 60, 2000


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word's features: the word and its beginnings, the same number for every word."""
    ended = f"{word}."
    return [crc32(x.encode("utf-8", "surrogatepass")) for x in (f"={word}", *(f"{n}{ended[:n]}" for n in BEGINNINGS))]


def _numbered_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All feature hashes of the words, and for each word the places of its own among them."""
    hashes, places = np.unique(np.array([word_features(x) for x in words]), return_inverse=True)
    return hashes, places.reshape(len(words), -1)


def _surprise(toxic: np.ndarray, clean: np.ndarray, share: float, least: float = 0.5) -> np.ndarray:
    """How much a feature's documents differ from a share `share` of toxic ones (log-likelihood).

    Features count from a share of `least` on.
    """
    rate = toxic / np.maximum(toxic + clean, 1)
    return np.where((rate >= least) & (toxic > 1), toxic * np.log(np.maximum(rate, 1e-9) / share)
                    + clean * np.log(np.maximum(1 - rate, 1e-9) / (1 - share)), 0)


def label_words(texts: list[list[str]], toxic: list[bool]) -> list[set[str]]:
    """The words that make each toxic document toxic, learnt from document labels alone.

    Features are taken one by one, each time the one whose documents are toxic the least
    likely by chance. Documents that have it need no other explanation, so words that only
    come along with a toxic one, as in copies of a text, gain nothing from them. Other words
    of a toxic document count too if they tell at least half as much as its explanation and
    hardly occur elsewhere.
    """
    vocabularies = [sorted(set(x)) for x in texts]
    words = sorted(set().union(*vocabularies))
    number = {word: i for i, word in enumerate(words)}
    hashes, features = _numbered_features(words)
    features = [features[[number[x] for x in vocabulary]].reshape(-1, features.shape[1]) for vocabulary in vocabularies]
    present = [np.unique(x) for x in features]
    is_toxic, share = np.array(toxic, bool), (sum(toxic) + 0.5) / (len(toxic) + 1)
    owner, slots = np.repeat(np.arange(len(present)), [len(x) for x in present]), np.concatenate(present)
    clean = np.bincount(slots[~is_toxic[owner]], minlength=len(hashes))
    owner, slots = owner[is_toxic[owner]], slots[is_toxic[owner]]
    alone = _surprise(np.bincount(slots, minlength=len(hashes)), clean, share, 0.95)
    least, taken = np.log(len(hashes)), np.full(len(texts), np.inf)
    chosen = np.zeros(len(hashes), bool)
    while (left := _surprise(np.bincount(slots, minlength=len(hashes)), clean, share)).any():
        best = int(left.argmax())
        chosen[best] = True
        explained = owner[slots == best]
        taken[explained] = alone[best]
        keep = ~np.isin(owner, explained)
        owner, slots = owner[keep], slots[keep]
    telling = [chosen[x].any(axis=1) | (alone[x].max(axis=1) >= max(least, taken[i] / 2)) for i, x in enumerate(features)]
    return [{x for x, y in zip(vocabulary, marks) if y} if bad else set()
            for vocabulary, marks, bad in zip(vocabularies, telling, toxic)]


class WordField:
    """A conditional random field with labels 0 (harmless) and 1 (toxic) for each word."""

    def __init__(self) -> None:
        self.weights: dict[int, float] = {}
        self.bias, self.links = -4.0, np.zeros((2, 2))
        self.document = np.array([-4.0, 0.0, 0.0, 0.0])

    def fit(self, sequences: list[list[str]], labels: list[list[int]]) -> WordField:
        """Gradient steps on the likelihood of whole label sequences, all sequences side by side."""
        words = sorted(set().union(*sequences))
        number = {word: i for i, word in enumerate(words)}
        hashes, features = _numbered_features(words)
        n, width, empty = len(sequences), features.shape[1], len(hashes)
        slots = np.full((SEQUENCE, n, width), empty)
        truth, used = np.zeros((SEQUENCE, n), int), np.zeros((SEQUENCE, n), bool)
        for i, (part, marks) in enumerate(zip(sequences, labels)):
            slots[: len(part), i] = features[[number[x] for x in part]]
            truth[: len(part), i], used[: len(part), i] = marks, True
        theta = np.zeros(empty + 6)
        theta[empty + 1] = self.bias
        past = np.full(empty + 6, 1e-8)
        pairs = used[1:]
        true_links = np.bincount((truth[:-1] * 2 + truth[1:])[pairs], minlength=4)
        for _ in range(STEPS):
            toxic = theta[slots].sum(axis=2) + theta[empty + 1]
            single, joint = _marginals(np.where(used, toxic, 0), theta[empty + 2 :].reshape(2, 2), used)
            error = np.where(used, truth - single, 0)
            slope = np.bincount(slots.ravel(), np.repeat(error.ravel(), width), empty + 6)
            slope[empty] = 0
            slope[empty + 1] = error.sum()
            slope[empty + 2 :] = true_links - joint
            slope -= 0.02 * theta
            past += slope**2
            theta += 0.5 * slope / np.sqrt(past)
            theta[empty] = 0
        self.weights = {int(x): float(y) for x, y in zip(hashes, theta) if abs(y) >= LEAST_WEIGHT}
        self.bias, self.links = theta[empty + 1], theta[empty + 2 :].reshape(2, 2)
        return self

    def odds(self, word: str) -> float:
        """Odds of label 1 that the word alone gives."""
        return exp(min(50.0, self.bias + sum(self.weights.get(x, 0.0) for x in word_features(word))))

    def score(self, chances: list[float]) -> float:
        """Chance that a document is toxic, given those of its words."""
        return 1 / (1 + exp(-max(-30.0, min(30.0, float(self.document @ document_evidence(chances))))))

    def marginals(self, odds: list[float]) -> list[float]:
        """Chance of label 1 for each word of a text, by the forward-backward algorithm.

        With two labels it suffices to carry the ratio of their sums.
        """
        (stay, start), (stop, go_on) = np.exp(self.links).tolist()
        ahead, ratio = [], None
        for x in odds:
            ratio = x if ratio is None else x * (start + go_on * ratio) / (stay + stop * ratio)
            ahead.append(ratio)
        back = 1.0
        for i in range(len(odds) - 1, -1, -1):
            both = ahead[i] * back
            ahead[i] = both / (1 + both)
            later = odds[i] * back
            back = (stop + go_on * later) / (stay + start * later)
        return ahead


def document_evidence(chances: list[float]) -> list[float]:
    """What the score of a document depends on: its expected toxic words, their share and the clearest one."""
    total = sum(chances)
    return [1.0, np.log(total + 0.01), np.log((total + 0.01) / (len(chances) + 10)), max(chances, default=0.0)]


def _logistic(values: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights, spread = np.zeros(values.shape[1]), np.eye(values.shape[1]) * 0.1
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (truth - chance) - spread @ weights
        weights = weights + np.linalg.solve((values.T * (chance * (1 - chance) + 1e-6)) @ values + spread, slope)
    return weights


def _marginals(toxic: np.ndarray, links: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 at each place of padded sequences, and expected label pairs."""
    length, n = toxic.shape
    step, own = np.exp(links), np.stack([np.zeros_like(toxic), toxic], axis=2)
    own = np.exp(own - own.max(axis=2, keepdims=True))
    ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
    ahead[0] = own[0]
    for t in range(1, length):
        ahead[t] = own[t] * (ahead[t - 1] @ step)
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back[t] = np.where(used[t + 1, :, None], (own[t + 1] * back[t + 1]) @ step.T, 1.0)
        back[t] /= back[t].sum(axis=1, keepdims=True)
    single = ahead * back
    single /= single.sum(axis=2, keepdims=True)
    joint = ahead[:-1, :, :, None] * step * (own[1:] * back[1:])[:, :, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return single[:, :, 1], joint[used[1:]].sum(axis=0).ravel()


def learn(texts: Iterable[str], toxic: Iterable[bool], share: float | None = None) -> WordField:
    """Label the words of labelled texts, cut them into sequences and fit the field to these.

    `share` is the share of toxic texts where the field will be used, if the given ones differ.
    """
    words, toxic = [WORD.findall(text.lower()) for text in texts], list(toxic)
    if not any(words):
        return WordField()
    marked = label_words(words, toxic)
    sequences, labels = [], []
    for number, (text, bad) in enumerate(zip(words, marked)):
        parts = [text[i : i + SEQUENCE] for i in range(0, len(text), SEQUENCE)]
        for place, part in enumerate(parts):
            marks = [int(x in bad) for x in part]
            if any(marks) or (not toxic[number] and place % (1 + len(parts) // 4) == 0):
                sequences.append(part)
                labels.append(marks)
    field = WordField()
    if any(map(any, labels)):
        field.fit(sequences, labels)
        odds = {word: field.odds(word) for word in set().union(*words)}
        evidence = np.array([document_evidence(field.marginals([odds[x] for x in text])) for text in words])
        field.document = _logistic(evidence, np.array(toxic, float))
        if share is not None and 0 < share < 1 and 0 < sum(toxic) < len(toxic):
            field.document[0] += np.log(share / (1 - share) * (len(toxic) / sum(toxic) - 1))
    return field


def toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
             most_documents: int = MOST_DOCUMENTS, least: float = 0.5) -> DataFrame:
    """Toxic spans of each text and the chance that it holds any: `doc_id, score, spans`.

    `docs` needs `doc_id, text`; `labels` needs `doc_id, toxic` (0, 1 or null). `learn_from`,
    a condition on `doc_id`, says which labels may be used; the model learns from at most
    `most_documents` of these rows, half of each label as far as there are that many. Every
    text is scored whole. `spans` holds `start, end` (code points, end exclusive) of words
    that are toxic with a chance of `least` or more.

    Null and empty texts score 0 and have no spans; without usable labels all texts score
    low. Repeated rows get equal results; one row comes back for each row of `docs`.
    """
    marked = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic")).dropna()
    marked = marked.filter(learn_from) if learn_from is not None else marked
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chosen = [marked.filter(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents // 2) for x in (0, 1)]
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect()  # most_documents rows at most
    sample.sort()
    share = marked.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    field = learn([x.text for x in sample], [bool(x.toxic) for x in sample], share)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            if len(known) > 500_000:
                known.clear()
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                words = WORD.findall(text)
                for word in set(words):
                    if word not in known:
                        known[word] = field.odds(word.lower())
                chances = field.marginals([known[x] for x in words])
                spans = []
                if chances and max(chances) >= least:
                    spans = [{"start": m.start(), "end": m.end()} for m, p in zip(WORD.finditer(text), chances) if p >= least]
                rows.append((doc_id, field.score(chances), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "score", "spans"]).astype({"doc_id": "Int64"})

    return texts.mapInPandas(score, "doc_id long, score double, spans array<struct<start: int, end: int>>")
