"""Word language model with interpolated modified Kneser-Ney smoothing, over pairs of words.

Spark counts all words, then all pairs of neighbouring words. The counts stay in shared
storage as sorted arrays, which workers map into memory to score texts. Words are known by
64-bit hashes; a word's place among them is its number, and two numbers make a pair's key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.shingles import mix, words
from keelson.llm.sorted_counts import (
    PART_BYTES, RUNS, by_size, counted, mapped, merged, number_of_parts, places, runs, store,
)
from keelson.llm.storage import written
from keelson.sources.tables import work_folder

#: Characters of text that a task looks at together.
BATCH_CHARS = 1 << 23
_END = xxhash.xxh3_64_intdigest(b" ")  # the end of a text; no word has a space
_WORD = np.uint64(32)
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _hashes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, an end after each text, and the number of tokens of each."""
    found = [words(x) for x in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    hashes = np.empty(sizes.sum(), np.uint64)
    ends = np.cumsum(sizes) - 1
    inner = np.ones(len(hashes), bool)
    inner[ends] = False
    hashes[inner] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(found)), np.uint64, len(hashes) - len(ends))
    hashes[ends] = _END
    return hashes, sizes


def discounts(types: list[int]) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and 3 or more, given how many types have the counts 1 to 4."""
    n1, n2, n3, n4 = (max(x, 1) for x in types)
    share = n1 / (n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * share * more / less, 0.1), k - 0.1) for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


@dataclass(frozen=True)
class LanguageModel:
    """Where the sorted arrays of each part lie, and what all parts add up to."""

    parts: int
    word_files: dict[int, str]
    first_number: list[int]
    pair_files: dict[int, str]
    context_files: dict[int, str]
    texts: int
    tokens: int
    distinct: int
    frequent: int
    pair_types: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    spare: float

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each of the sorted hashes; -1 and 0 for unknown words."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        cuts = np.searchsorted(_part(hashes, self.parts), np.arange(self.parts + 1))
        for part, path in self.word_files.items():
            own = slice(cuts[part], cuts[part + 1])
            at = places(mapped(path, 0, np.uint64), hashes[own])
            number[own] = np.where(at >= 0, at + self.first_number[part], -1)
            count[own] = np.where(at >= 0, mapped(path, 1, np.int64)[at], 0) if len(at) else 0
        return number, count

    def pair_part(self, pairs: np.ndarray, context_count: np.ndarray) -> np.ndarray:
        """Part of each pair: pairs with the same first word share one, but for frequent words."""
        return (mix(np.where(context_count > self.frequent, pairs, pairs >> _WORD)) % np.uint64(self.parts)).astype(np.int64)

    def pair_counts(self, pairs: np.ndarray, context_count: np.ndarray) -> np.ndarray:
        part, count = self.pair_part(pairs, context_count), np.zeros(len(pairs), np.int64)
        for k, path in self.pair_files.items():
            own = np.flatnonzero(part == k)
            if len(own):
                at = places(mapped(path, 0, np.uint64), pairs[own])
                count[own] = np.where(at >= 0, mapped(path, 1, np.uint32)[at], 0)
        return count

    def contexts(self, numbers: np.ndarray) -> np.ndarray:
        """Per sorted number: how many followers come once, twice, more often, and how many words come before it."""
        found = np.zeros((len(numbers), 4), np.int64)
        cuts = np.searchsorted(numbers, [*self.first_number, self.distinct + 1])
        for part, path in self.context_files.items():
            own = slice(cuts[part], cuts[part + 1])
            found[own] = mapped(path, 0, np.int64).reshape(-1, 4)[numbers[own] - self.first_number[part]]
        return found

    def keys(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number and count of each token, and of the token before it; a text's first token follows the start."""
        known, place = np.unique(hashes, return_inverse=True)
        number, count = (x[place] for x in self.numbers(known))
        before, before_count = np.append(0, number[:-1]), np.append(0, count[:-1])
        starts = np.cumsum(sizes) - sizes
        before[starts], before_count[starts] = self.distinct, self.texts
        return number, count, before, before_count

    def score(self, texts: pd.Series) -> pd.DataFrame:
        """Tokens, known tokens, and log10 probability of each text by single words and by the model."""
        hashes, sizes = _hashes(texts)
        number, count, before, before_count = self.keys(hashes, sizes)
        every, place = np.unique(np.concatenate([number, before]), return_inverse=True)
        facts = np.zeros((len(every), 4), np.int64)
        facts[every >= 0] = self.contexts(every[every >= 0])
        own, context = facts[place[: len(number)], 3], facts[place[len(number):], :3]
        single = (np.maximum(own - _discount(own, self.word_discounts), 0) / max(self.pair_types, 1)
                  + self.spare / (self.distinct + 1))
        both = np.flatnonzero((number >= 0) & (before >= 0))
        pairs, place = np.unique(_pair(before[both], number[both]), return_inverse=True)
        context_count = np.zeros(len(pairs), np.int64)
        context_count[place] = before_count[both]
        seen = np.zeros(len(number), np.int64)
        seen[both] = self.pair_counts(pairs, context_count)[place]
        total = np.maximum(before_count, 1)
        passed_on = np.where(before_count > 0, context @ np.array(self.pair_discounts) / total, 1)
        chance = np.maximum(seen - _discount(seen, self.pair_discounts), 0) / total + passed_on * single
        base = np.log10((count + 1) / (self.tokens + self.distinct + 1))
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat(count > 0, starts, dtype=np.int64),
                             "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts)})


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of each word: by its first bits, so that parts follow each other in order."""
    return (hashes >> np.uint64(40)).astype(np.int64) * parts >> 24


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << _WORD | second.astype(np.uint64)


def _discount(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *off])[np.minimum(counts, 3)]


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.length(text) + 1, F.lit(1)).alias("size"))


def language_model(docs: DataFrame, part_bytes: int = PART_BYTES) -> LanguageModel:
    """Count the words and word pairs of all texts.

    `docs` needs `doc_id` and `text`. Words are runs of anything but ASCII white space, with A-Z
    in lower case; every text ends with an end token, so null and empty texts count as one
    end. Repeated rows count as often as they come. The arrays lie in a work folder of the
    session; about `part_bytes` of text go into each part. At most 2^32 - 1 different words can be numbered.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "language-model")
    parts = number_of_parts(docs, F.col("text").cast("string"), part_bytes)
    texts = _texts(docs)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_size(batches, "size", BATCH_CHARS):
            keys, counts = counted(_hashes(batch["text"])[0])
            yield runs(_part(keys, parts), keys, counts)

    def store_words(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(rows)
        ends = counts[keys == np.uint64(_END)].sum()
        return pd.DataFrame({"part": rows["part"].iloc[:1], "path": store(folder, keys, counts), "distinct": len(keys),
                             "tokens": counts.sum(), "texts": ends})

    found = (texts.mapInPandas(count_words, RUNS).groupBy("part")
             .applyInPandas(store_words, "part int, path string, distinct long, tokens long, texts long").collect())
    sizes = np.zeros(parts + 1, np.int64)
    for row in found:
        sizes[row.part + 1] = row.distinct
    first = np.cumsum(sizes)
    if first[-1] >= 2**32 - 1:
        raise ValueError(f"{first[-1]} different words are too many")
    tokens = sum(x.tokens for x in found)
    model = LanguageModel(parts, {x.part: x.path for x in found}, first[:-1].tolist(), {}, {}, sum(x.texts for x in found), tokens,
                          int(first[-1]), tokens // (4 * parts), 0, discounts([0] * 4), discounts([0] * 4), 1.0)
    bounds = np.append(first[:-1], first[-1] + 1)  # the start of a text is numbered after all words

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_size(batches, "size", BATCH_CHARS):
            number, _, before, before_count = model.keys(*_hashes(batch["text"]))
            pairs, at = np.unique(_pair(before, number), return_index=True)
            _, counts = counted(_pair(before, number))
            yield runs(model.pair_part(pairs, before_count[at]), pairs, counts)

    def store_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = merged(rows)
        path = store(folder, pairs, counts.astype(np.uint32))
        types = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        context = (pairs >> _WORD).astype(np.int64)
        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        followers = np.add.reduceat(np.minimum(counts, 3)[:, None] == [1, 2, 3], starts, dtype=np.int64)
        after, before = counted(pairs & np.uint64(2**32 - 1))
        made = []
        for block in range(parts):
            a, b = np.searchsorted(context[starts], bounds[block : block + 2])
            c, d = np.searchsorted(after.astype(np.int64), bounds[block : block + 2])
            made.append((rows["part"].iloc[0], path, len(pairs), types.tolist(), block, context[starts][a:b].astype(np.uint32).tobytes(),
                         followers[a:b].astype(np.uint32).tobytes(), after[c:d].astype(np.uint32).tobytes(), before[c:d].astype(np.uint32).tobytes()))
        return pd.DataFrame(made, columns=["part", "path", "n", "types", "block", "contexts", "followers", "words", "before"])

    stored = written(texts.mapInPandas(count_pairs, RUNS).groupBy("part").applyInPandas(
        store_pairs, "part int, path string, n long, types array<long>, block int, contexts binary, followers binary, words binary, before binary"))

    def store_contexts(rows: pd.DataFrame) -> pd.DataFrame:
        block = rows["block"].iloc[0]
        facts = np.zeros((bounds[block + 1] - bounds[block], 4), np.int64)
        for row in rows.itertuples():
            facts[np.frombuffer(row.contexts, np.uint32) - bounds[block], :3] += np.frombuffer(row.followers, np.uint32).reshape(-1, 3)
            facts[np.frombuffer(row.words, np.uint32) - bounds[block], 3] += np.frombuffer(row.before, np.uint32)
        types = np.bincount(np.minimum(facts[:, 3], 5), minlength=6)[1:]
        return pd.DataFrame({"block": [block], "path": [store(folder, facts)], "types": [types.tolist()]})

    pairs = stored.filter("block = 0").select("part", "path", "n", "types").collect()
    contexts = stored.groupBy("block").applyInPandas(store_contexts, "block int, path string, types array<long>").collect()
    if not pairs:
        return model
    n = sum(x.n for x in pairs)
    types = np.sum([x.types for x in contexts], axis=0).tolist()
    word_discounts = discounts(types[:4])
    spare = (types[0] * word_discounts[0] + types[1] * word_discounts[1] + sum(types[2:]) * word_discounts[2]) / n
    return LanguageModel(parts, model.word_files, model.first_number, {x.part: x.path for x in pairs}, {x.block: x.path for x in contexts},
                         model.texts, tokens, model.distinct, model.frequent, n,
                         discounts(np.sum([x.types for x in pairs], axis=0).tolist()), word_discounts, spare)


def text_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of each text, its end included.

    Returns one row per row of `docs` (`doc_id, text`): `doc_id, n_tokens, n_known, base_score,
    score`. `n_known` counts tokens that the model has seen. `base_score` takes words one by
    one, with one added to each count; `score` is the model's. A text's perplexity is
    `10 ^ (-score / n_tokens)`. Null and empty texts are a single end.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_size(batches, "size", BATCH_CHARS):
            found = model.score(batch["text"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield found

    return _texts(docs).mapInPandas(score, _SCORES)
