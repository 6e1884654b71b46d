"""Tokens of two tokenizers side by side: which stand for the same bytes of a text.

Both token sequences cover the same bytes. For each token, `merge_asof` finds the token of
the other side that covers its first byte; both directions together give all overlaps.
Overlapping tokens with equal ends close a group, and tokens of one group are linked.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.shingles import mix
from keelson.llm.sorted_counts import RUNS, by_size, counted, mapped, merged, number_of_parts, places, runs, store
from keelson.sources.tables import work_folder

#: Characters of text, and bytes of pairs, that a task looks at together; bytes of pairs per part of the counts.
BATCH_CHARS, BATCH_BYTES, PART_BYTES = 1 << 20, 1 << 23, 1 << 28
#: Words that are encoded as one text.
TOGETHER = 1000
#: Characters of words whose tokens a task keeps.
KEPT_CHARS = 1 << 22
_ID = np.uint64(32)
_MORE_SPACE = re.compile(r"^ |\s ")


class Vocabulary:
    """A tokenizer: how it encodes texts that a space comes before, and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        #: Whether no token has a space after anything but white space, so that words can be encoded one by one.
        self.cut = not any(re.search(r"\S ", x.decode("utf-8", "replace")) for x in tokens)


@lru_cache(4)
def byte_level(data: str) -> Vocabulary:
    """A byte-level BPE tokenizer, from its JSON file. Its special tokens are plain text in texts."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    tokenizer = Tokenizer.from_str(data)
    tokenizer.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves, others follow from 256 on
    of_character = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(shown)))}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        tokens[number] = bytes(of_character[x] for x in token) if set(token) <= of_character.keys() else token.encode()

    def encode(texts: list[str]) -> list[list[int]]:
        found = tokenizer.encode_batch_fast([f" {x}" for x in texts], add_special_tokens=False)
        return [x.ids for x in found]

    return Vocabulary(encode, tokens)


@lru_cache(4)
def sentence_pieces(model: bytes) -> Vocabulary:
    """A tokenizer of sentence pieces, from its model file; it puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(processor.id_to_piece(i)[3:-1], 16)]) if processor.is_byte(i)
              else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(processor.get_piece_size())]
    return Vocabulary(lambda texts: processor.encode(texts, num_threads=1), tokens)


def spaced_words(text: str) -> list[str]:
    """The text cut at each single space that follows something else than white space; joined by spaces they give the text."""
    parts = text.split(" ")
    if parts[-1] and not _MORE_SPACE.search(text):
        return parts
    last = len(parts) - (not parts[-1])  # a space at the very end stays with its word
    starts = [0, *(i for i, x in enumerate(parts[: last - 1], 1) if x and not x[-1].isspace())]
    return [" ".join(parts[a:b]) for a, b in zip(starts, [*starts[1:], len(parts)])]


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the given slices, one slice after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _by_word(vocabulary: Vocabulary, distinct: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all words, where those of each word start, their number, and whether they keep the word's bytes.

    Many words are encoded as one text, and its tokens cut where words end. Words that end with
    white space, and those next to a word that isn't kept, are encoded alone.
    """
    apart = np.fromiter((not x or x[-1].isspace() for x in distinct), bool, len(distinct)) | (not vocabulary.cut)
    together, alone = np.flatnonzero(~apart).tolist(), np.flatnonzero(apart).tolist()
    blocks = [together[i : i + TOGETHER] for i in range(0, len(together), TOGETHER)]
    order, ids, sizes, same = [], [], [], np.ones(len(distinct), bool)
    for block, found in zip(blocks, vocabulary.encode([" ".join([distinct[i] for i in x]) for x in blocks])):
        texts = [b" " + distinct[i].encode("utf-8", "surrogatepass") for i in block]
        if b"".join([vocabulary.tokens[i] for i in found]) != b"".join(texts):
            alone += block
            continue
        ids.append(np.array(found))
        ends = np.searchsorted(np.cumsum(vocabulary.lengths[ids[-1]]), np.cumsum(list(map(len, texts)))) + 1
        sizes.append(np.diff(ends, prepend=0))
        order += block
    for i, found in zip(alone, vocabulary.encode([distinct[i] for i in alone])):
        ids.append(np.array(found, np.int64))
        sizes.append(np.array([len(found)]))
        same[i] = b"".join([vocabulary.tokens[x] for x in found]) == b" " + distinct[i].encode("utf-8", "surrogatepass")
    size, start = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
    size[order + alone] = sizes = np.concatenate(sizes)
    start[order + alone] = np.cumsum(sizes) - sizes
    return np.concatenate(ids), start, size, same


class Words:
    """The tokens of words on both sides, kept from one batch of texts to the next."""

    def __init__(self, *vocabularies: Vocabulary):
        self.vocabularies, self.cut = vocabularies, all(x.cut for x in vocabularies)
        #: Every id with the mark that may follow it: a comma within its side, else a bar after the first side, a semicolon after the second.
        self.names = np.array([f"{i}{mark}" for side, marks in zip(vocabularies, (",|", ",;")) for mark in marks
                               for i in range(len(side.tokens))], object)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.characters = 0
        self.sides = [[np.empty(0, np.int64)] * 3 + [np.empty(0, bool)] for _ in self.vocabularies]

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word; words that are new are encoded first."""
        new = [x for x in dict.fromkeys(words) if x not in self.number]
        if self.number and self.characters + sum(map(len, new)) > KEPT_CHARS:
            self._forget()
            new = list(dict.fromkeys(words))
        if new:
            self.characters += sum(map(len, new))
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            for side, vocabulary in zip(self.sides, self.vocabularies):
                ids, start, size, same = _by_word(vocabulary, new)
                side[:] = map(np.concatenate, zip(side, (ids, start + len(side[0]), size, same)))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))


class Encoded:
    """Token ids of many texts in one row, with the number of tokens of each text."""

    def __init__(self, vocabulary: Vocabulary, side: list[np.ndarray], word: np.ndarray, words_of_text: np.ndarray):
        ids, starts, sizes, _ = side
        self.ids = ids[_slices(starts[word], sizes[word])]
        self.sizes = np.add.reduceat(sizes[word], np.cumsum(words_of_text) - words_of_text)
        lengths = vocabulary.lengths[self.ids]
        self.ends = np.cumsum(lengths)
        self.tokens = pd.DataFrame({"document": np.repeat(np.arange(len(self.sizes)), self.sizes), "start": self.ends - lengths,
                                    "number": np.arange(len(self.ids))})


def _encoded(texts: list[str], words: Words) -> tuple[np.ndarray, list[Encoded]]:
    """Which texts both tokenizers keep byte for byte, and the tokens of these."""
    found = [spaced_words(x) if words.cut else [x] for x in texts]
    number = words.numbers(list(chain.from_iterable(found)))
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    kept = np.minimum.reduceat((words.sides[0][3] & words.sides[1][3])[number], np.cumsum(sizes) - sizes)
    if not kept.any():
        return kept, []
    number, sizes = number[np.repeat(kept, sizes)], sizes[kept]
    return kept, [Encoded(x, side, number, sizes) for x, side in zip(words.vocabularies, words.sides)]


class Aligned(NamedTuple):
    """Per text: its tokens on both sides, groups, links, the groups as text, linked id pairs and the links of each."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: bytes
    links: bytes


def _groups(a: Encoded, b: Encoded) -> list[np.ndarray]:
    """Group of each token, by side."""
    columns = ["document", "start", "number"]
    over = [pd.merge_asof(x.tokens[columns], y.tokens[columns], on="start", by="document") for x, y in ((a, b), (b, a))]
    first = np.concatenate([over[0]["number_x"].to_numpy(), over[1]["number_y"].to_numpy()])
    second = np.concatenate([over[0]["number_y"].to_numpy(), over[1]["number_x"].to_numpy()])
    together = a.ends[first] == b.ends[second]
    groups = []
    for side, number in ((a, first), (b, second)):
        last = np.zeros(len(side.ids), np.int64)
        last[number[together]] = 1
        groups.append(np.cumsum(last) - last)
    return groups


def _pairs(ids: list[np.ndarray], groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group, both ids and number of links of each id pair in each group; equal ids of a group are counted, not paired one by one."""
    sides = []
    for own, group in zip(ids, groups):
        keys, counts = counted(group.astype(np.uint64) << _ID | own.astype(np.uint64))
        sides.append(((keys >> _ID).astype(np.int64), (keys & np.uint64(2**32 - 1)).astype(np.int64), counts))
    (group, first, n), (other, second, m) = sides
    start, end = np.searchsorted(other, group), np.searchsorted(other, group, "right")
    left, right = np.repeat(np.arange(len(group)), end - start), _slices(start, end - start)
    return group[left], first[left], second[right], n[left] * m[right]


def aligned(texts: list[str], words: Words) -> list[Aligned]:
    """Align the tokens of non-empty texts."""
    kept, sides = _encoded(texts, words)
    nothing = Aligned(0, 0, 0, 0, "", b"", b"")
    if not sides:
        return [nothing] * len(texts)
    a, b = sides
    groups = _groups(a, b)
    n_groups = int(groups[0][-1]) + 1
    in_a, in_b = (np.bincount(x, minlength=n_groups) for x in groups)
    text_of = np.empty(n_groups, np.int64)
    text_of[groups[0]] = a.tokens["document"].to_numpy()
    # the text of all groups: each token with the mark that follows it
    written = np.empty(len(a.ids) + len(b.ids), np.int64)
    n_a, ids_b = (len(x.tokens) for x in words.vocabularies)
    for ids, group, before, start, size in ((a.ids, groups[0], np.cumsum(in_b) - in_b, 0, n_a),
                                            (b.ids, groups[1], np.cumsum(in_a), 2 * n_a, ids_b)):
        written[np.arange(len(ids)) + before[group]] = start + ids + size * np.append(group[1:] != group[:-1], True)
    group, first, second, n = _pairs([a.ids, b.ids], groups)
    keys = (text_of[group] * n_a + first) * ids_b + second
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    n, keys = np.add.reduceat(n, at), keys[at]
    pairs = (keys // ids_b % n_a).astype(np.uint64) << _ID | (keys % ids_b).astype(np.uint64)
    cuts = np.searchsorted(keys // ids_b // n_a, np.arange(len(a.sizes) + 1))
    ends = np.append(0, np.cumsum(a.sizes + b.sizes))
    links, count = np.bincount(text_of, in_a * in_b, len(a.sizes)).astype(np.int64), np.bincount(text_of, minlength=len(a.sizes))
    found = (Aligned(int(a.sizes[i]), int(b.sizes[i]), int(count[i]), int(links[i]), "".join(words.names[written[ends[i] : ends[i + 1]]])[:-1],
                     pairs[cuts[i] : cuts[i + 1]].tobytes(), n[cuts[i] : cuts[i + 1]].astype(np.uint32).tobytes()) for i in range(len(a.sizes)))
    return [next(found) if good else nothing for good in kept]


def aligned_tokens(docs: DataFrame, byte_level_json: str, sentence_piece_model: bytes) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a sentence-piece tokenizer (B) in each text.

    `docs` needs `doc_id` and `text`; the tokenizers come as the contents of their files.
    Texts are encoded without special tokens, after a space. Returns one row per row of
    `docs`: `doc_id`; `n_a, n_b` tokens; `n_groups`; `n_links`, pairs of tokens that share a group;
    `groups`, as `a1,a2|b1;a3|b2,b3` with the ids of both sides; `pairs`, the distinct linked
    id pairs as 64-bit numbers (A's id in the upper half), and `links`, how often the text
    links each, as 32-bit numbers. Null and empty texts, and those that a tokenizer doesn't
    keep byte for byte, have no tokens.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(byte_level(byte_level_json), sentence_pieces(sentence_piece_model))
        for batch in by_size(batches, "size", BATCH_CHARS):
            full = batch["text"].fillna("").to_numpy() != ""
            found = pd.DataFrame([Aligned(0, 0, 0, 0, "", b"", b"")] * len(batch), columns=Aligned._fields)
            if full.any():
                found.loc[full] = pd.DataFrame(aligned(batch["text"][full].tolist(), words), index=np.flatnonzero(full))
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield found

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.length(text), F.lit(0)).alias("size")).mapInPandas(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, links binary")


def with_pair_counts(alignments: DataFrame) -> DataFrame:
    """Add how common the links of each text are in the whole corpus.

    A pair's count is the number of texts that link it. `count_sum` adds up the counts of a
    text's links; `n_best` counts the links to the most common partner of their A token,
    ties included. `alignments` are rows of `aligned_tokens`, best read from a table, as they
    are read three times; other columns stay, `pairs` and `links` go.
    """
    folder = work_folder(alignments.sparkSession, "token-pairs")
    parts = number_of_parts(alignments, F.col("pairs"), PART_BYTES)
    sized = F.octet_length("pairs").alias("size")

    def part_of(pairs: np.ndarray) -> np.ndarray:
        return (mix(pairs >> _ID) % np.uint64(parts)).astype(np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_size(batches, "size", BATCH_BYTES):
            keys, counts = counted(np.frombuffer(b"".join(batch["pairs"]), np.uint64))
            yield runs(part_of(keys), keys, counts)

    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(rows)
        starts = np.flatnonzero(np.append(True, np.diff(keys >> _ID) > 0))
        most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(keys))))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "path": store(folder, keys, counts, counts == most)})

    files = dict(alignments.select("pairs", sized).mapInPandas(count, RUNS).groupBy("part").applyInPandas(keep, "part int, path string").collect())

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_size(batches, "size", BATCH_BYTES):
            pairs, links = (np.frombuffer(b"".join(batch[x]), kind) for x, kind in (("pairs", np.uint64), ("links", np.uint32)))
            distinct, place = np.unique(pairs, return_inverse=True)
            part, facts = part_of(distinct), np.zeros((2, len(distinct)), np.int64)
            for k, path in files.items():
                own = np.flatnonzero(part == k)
                at = places(mapped(path, 0, np.uint64), distinct[own])
                facts[0, own], facts[1, own] = mapped(path, 1, np.int64)[at], mapped(path, 2, np.bool_)[at]
            ends = np.cumsum(batch["size"].to_numpy() // 8)
            sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(facts[:, place] * links, axis=1)], axis=1)
            found = (sums[:, ends] - sums[:, np.append(0, ends[:-1])])
            yield batch.drop(columns=["pairs", "links", "size"]).assign(n_best=found[1], count_sum=found[0])

    kept = alignments.drop("pairs", "links").schema.add("n_best", "long").add("count_sum", "long")
    return alignments.select("*", sized).mapInPandas(look_up, kept)
