"""Passages that repeat themselves: maximal runs of words with a short period, found with a suffix automaton.

A text's suffix automaton has a tree of suffixes. Each word in turn marks the way from its
state up to the root with its own place. Where this wipes out the mark of an earlier place,
the longest text that ends at both places is known, and so is the run that their distance
is a period of. Marks lie in segments, as in the access step of link-cut trees; the tree is
complete before the marking starts, so fixed heavy paths carry the segments. The number of
segments met is O(n log n), also in a text of one repeated word.

Only words near a repeated triple can lie in a run. Those are found first, for many texts at
once, and the automaton reads nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.shingles import mix

#: A run has at least so many words, and holds its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Words that are looked at together.
BATCH_WORDS = 1 << 20
_GRAM = 3
RUNS = "array<struct<start: long, length: long, period: long>>"


def words(text: str | None) -> list[bytes]:
    """Words of a text: runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


class SuffixTree:
    """The suffix links of a word sequence's automaton, cut into heavy paths."""

    def __init__(self, sequence: list):
        following: list[dict] = [{}]
        self.length, self.link, self.prefixes = [0], [-1], []
        length, link = self.length, self.link
        last = 0
        for word in sequence:
            new = len(length)
            length.append(length[last] + 1)
            link.append(0)
            following.append({})
            state = last
            while state >= 0 and word not in following[state]:
                following[state][word] = new
                state = link[state]
            if state >= 0:
                target = following[state][word]
                if length[target] > length[state] + 1:
                    copy = len(length)
                    length.append(length[state] + 1)
                    link.append(link[target])
                    following.append(following[target].copy())
                    link[target] = copy
                    while state >= 0 and following[state].get(word) == target:
                        following[state][word] = copy
                        state = link[state]
                    target = copy
                link[new] = target
            last = new
            self.prefixes.append(new)
        self._cut()

    def _cut(self) -> None:
        """Find the top of each state's heavy path: the way on from a state leads to its largest subtree."""
        length, link = self.length, self.link
        order = np.argsort(np.array(length), kind="stable").tolist()
        size, heavy = [1] * len(length), [-1] * len(length)
        for state in reversed(order[1:]):
            above = link[state]
            size[above] += size[state]
            if heavy[above] < 0 or size[state] > size[heavy[above]]:
                heavy[above] = state
        self.top = list(range(len(length)))
        for state in order[1:]:
            if heavy[link[state]] == state and link[state]:
                self.top[state] = self.top[link[state]]


def periodic_runs(sequence: list, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run, by start and period."""
    tree = SuffixTree(sequence)
    length, link, top = tree.length, tree.link, tree.top
    marks: dict[int, list[tuple[int, int]]] = {}  # per heavy path, lowest segment first: greatest length and mark
    ends: dict[tuple[int, int], int] = {}
    factor = least_times - 1
    for place, state in enumerate(tree.prefixes):
        below = -1  # the mark next to this path on the way up; its longer text was met there
        while state > 0:
            path, own = marks.setdefault(top[state], []), length[state]
            highest = path[-1][1] if path else -1
            while path:
                reach, mark = path[-1]
                common = min(reach, own)
                distance = place - mark
                if mark != below and common >= factor * distance:
                    ends[place - common - distance + 1, distance] = place
                if reach <= own:
                    path.pop()
                if reach >= own:
                    break
            path.append((own, place))
            below = highest
            state = link[top[state]]
    return [(start, end + 1 - start, period) for (start, period), end in sorted(ends.items())
            if end + 1 - start >= least_words]


def _near_repeats(texts: list[list[bytes]], least_times: int) -> Iterator[tuple[int, int, int]]:
    """Number of the text, first word and end of each stretch that may hold runs; no run is outside or across.

    In a run with period q, all triples but those of the first q words came up at most q words
    before. So stretches of such triples are looked for, with q up to each power of two.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    n = int(sizes.sum())
    if n < _GRAM:
        return
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word) for text in texts for word in text), np.uint64, n)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    triples = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:] + text_of[:-2].astype(np.uint64))
    bits = np.uint64(n.bit_length())
    keys = np.sort(triples >> bits << bits | np.arange(len(triples), dtype=np.uint64))
    place = (keys & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    again = np.flatnonzero(keys[1:] >> bits == keys[:-1] >> bits)
    distance = np.full(len(triples) + 1, n, np.int64)
    distance[place[again + 1]] = place[again + 1] - place[again]
    distance[:-1][text_of[:-2] != text_of[2:]] = n
    changes = np.zeros(n + 1, np.int64)
    shortest, period = 0, 1
    while shortest * least_times < sizes.max():
        gaps = np.flatnonzero(distance > period)
        first, end = np.append(-1, gaps[:-1]) + 1, gaps
        long = end - first >= (least_times - 1) * (shortest + 1) - _GRAM + 1
        first, end = first[long], end[long]
        np.add.at(changes, np.maximum(first - period, starts[text_of[first]]), 1)
        np.add.at(changes, end + _GRAM - 1, -1)
        shortest, period = period, 2 * period
    inside = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(changes) > 0, [False]]).astype(np.int8)))
    for low, high in inside.reshape(-1, 2).tolist():
        for number in range(text_of[low], text_of[high - 1] + 1):  # stretches of neighbouring texts may touch
            a, b = max(low - starts[number], 0), min(high - starts[number], sizes[number])
            if a < b:
                yield number, int(a), int(b)


def runs_of_texts(texts: list[list[bytes]], least_words: int = LEAST_WORDS,
                  least_times: int = LEAST_TIMES) -> list[list[tuple[int, int, int]]]:
    """For each word list, start, length and period of its maximal runs."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, low, high in _near_repeats(texts, least_times):
        found[number] += [(low + start, *rest) for start, *rest in periodic_runs(texts[number][low:high], least_words, least_times)]
    return found


def collapsed(text: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, each run cut down to its first period."""
    if runs:
        keep = np.ones(len(text), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        text = [text[i] for i in np.flatnonzero(keep)]
    return b" ".join(text).decode("utf-8", "surrogatepass")


def repetitions(text: Column, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> Column:
    """Stretches of each text in which the same words come again and again.

    Gives a struct: `runs`, with `start` (number of the first word, from 0), `length` and
    smallest `period` in words, ordered by start and period; and `collapsed`, the text with
    single spaces in which each run keeps its first period only. A run is maximal, has at
    least `least_words` words and holds its period `least_times` times (3 or more) or oftener;
    runs may overlap. Words are compared exactly. Null, empty and blank texts have no runs
    and an empty collapsed text.
    """
    if least_times < 3:
        raise ValueError("least_times must be 3 or more")

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows, batch, size = [], [], 0

        def look() -> None:
            for own, runs in zip(batch, runs_of_texts(batch, least_words, least_times)):
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], collapsed(own, runs)))

        for x in texts:
            batch.append(words(x))
            size += len(batch[-1])
            if size >= BATCH_WORDS:
                look()
                batch, size = [], 0
        look()
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(text.cast("string"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Per row of `doc_id, text`: number of runs, the longest run, and digests of all runs and of the collapsed text.

    `exponent_milli` is how many thousandths of its period the longest run holds; of equally
    long runs the first counts, then the one with the smaller period. Without a run these
    four columns are null.
    """
    runs = F.col("found.runs")
    longest = F.array_max(F.transform(runs, lambda x: F.struct(x["length"], -x["start"], -x["period"])))
    listed = F.array_join(F.transform(runs, lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return docs.select("doc_id", repetitions(F.col("text")).alias("found")).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-longest["col2"]).alias("start"), longest["length"].alias("length"),
        (-longest["col3"]).alias("period"), F.floor(1000 * longest["length"] / -longest["col3"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
