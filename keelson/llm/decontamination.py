"""Benchmark passages in training texts, found by shared character q-grams and banded alignment.

The q-gram lemma says that a text region within k edits of a passage of m characters
shares at least m + 1 - q (k + 1) of its q-grams. In a table of text against passage these
lie on diagonals at most k apart. So shared q-grams are counted per band of diagonals,
bands overlap by k, and only bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the q-grams, and edits allowed per character of a passage.
Q, EDITS = 10, 0.06
#: Items count as overlapping passages of at most this length.
PASSAGE_CHARS = 400
#: Length of the shorter passages by which parts of items are found, and characters from one to the next.
PART_CHARS, PART_STEP = 120, 40
#: Characters between two hits of an item that still count as one occurrence.
LARGEST_GAP = 40
#: Diagonals per band, beside the overlap; characters of items, and of texts, looked at together.
BAND, ITEM_CHARS, TEXT_CHARS = 32, 2_000_000, 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22


@cache
def _plain_characters() -> np.ndarray:
    """For each code point, that of its lower case; all white space becomes a space."""
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        character = chr(i)
        if character.isspace():
            lower[i] = 32
        elif character.isupper() and len(character.lower()) == 1:
            lower[i] = ord(character.lower())
    return lower


def plain(text: str) -> np.ndarray:
    """Code points of a text without the differences of case and white space; offsets stay."""
    return _plain_characters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def squeezed(codes: np.ndarray) -> np.ndarray:
    """Places of the characters that remain when each stretch of spaces counts as one.

    Without this, every indented line of a text would match every indented line of every item.
    """
    return np.flatnonzero((codes != 32) | np.append(True, codes[:-1] != 32)[: len(codes)])


def grams(codes: np.ndarray) -> np.ndarray:
    """Hashes of all q-grams, by place."""
    n = max(len(codes) - Q + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(Q):
        total *= _STEP
        total += codes[i : n + i]
    return (total ^ (total >> np.uint64(31))) * _STEP


def edits_allowed(size: int) -> int:
    """Edits allowed in a passage: a share of its length, fewer where the lemma's bound would fall below 1."""
    return max(0, min(int(EDITS * size), size // Q - 1))


def aligned(passage: np.ndarray, text: np.ndarray, first: int | None, width: int, limit: int,
            whole: bool = False) -> tuple[int, int] | None:
    """Fewest edits that turn the passage into a stretch of the text, and where that stretch ends.

    The stretch starts at `first` or up to `width` characters later, or, if `first` is None,
    with the text; if `whole`, it also ends with it. None beyond `limit`. Each row of the edit table follows from the one
    before it as a whole.
    """
    if first is None:
        first, width = -limit, 2 * limit + 1
        row = np.where(np.arange(width) < limit, limit + 1, np.arange(width) - limit)
    else:
        row = np.zeros(width, np.int64)
    places = np.arange(width)
    padded = np.full(len(passage) + width, 0x110000, np.int64)
    low, high = max(first, 0), min(first + len(padded), len(text))
    padded[low - first : max(high - first, low - first)] = text[low : max(high, low)]
    for i, code in enumerate(passage):
        best = np.minimum(row + (padded[i : i + width] != code), np.append(row[1:], limit + 1) + 1)
        row = np.minimum.accumulate(best - places) + places
        if row.min() > limit:
            return None
    end = len(text) - first - len(passage) if whole else int(row.argmin())
    return (int(row[end]), first + len(passage) + end) if row[end] <= limit else None


def distance(passage: np.ndarray, text: np.ndarray, guess: int) -> int:
    """Fewest edits that turn a passage into a text; quick if they are not many more than `guess`."""
    limit = max(guess, abs(len(text) - len(passage)), 1)
    while not (found := aligned(passage, text, None, 0, limit, whole=True)):
        limit *= 2
    return found[0]


def pieces(size: int) -> list[tuple[int, int]]:
    """Start and end of the passages of an item that are looked for on their own, longer ones first."""
    long = [(start, min(start + PASSAGE_CHARS, size)) for start in range(0, max(size - PASSAGE_CHARS // 2, 1), PASSAGE_CHARS // 2)]
    if size <= PART_CHARS:
        return long
    return long + [(start, start + PART_CHARS) for start in [*range(0, size - PART_CHARS, PART_STEP), size - PART_CHARS]]


class Hit(NamedTuple):
    """A stretch of a text that equals a stretch of an item but for some edits."""

    start: int
    end: int
    item_start: int
    item_end: int
    edits: int

    def joins(self, later: Hit) -> bool:
        """Whether a hit that starts later belongs to the same occurrence of the item.

        It does if it overlaps this one by more than edits can shift their ends, or if it
        goes on, in text and item, about where this one stops.
        """
        slack = self.edits + later.edits
        gap, item_gap = later.start - self.end, later.item_start - self.item_end
        return gap < -slack or (gap <= LARGEST_GAP and -2 * slack <= item_gap <= LARGEST_GAP)


class Passages:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        self.items, self.codes = [], []
        for item_id, text in items:
            self.items.append(item_id)
            codes = plain(text)
            self.codes.append(codes[squeezed(codes)])
        sizes = [max(len(x) - Q + 1, 0) for x in self.codes]
        hashes = np.concatenate([np.empty(0, np.uint64), *map(grams, self.codes)])
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = np.concatenate([np.empty(0, int), *map(np.arange, sizes)])[order]
        self.hashes, first = np.unique(hashes[order], return_index=True)
        self.first = np.append(first, len(hashes))
        self.longest = max(map(len, self.codes), default=0)
        self.pieces = [np.array(pieces(len(x))) for x in self.codes]
        self.limits = [np.array([edits_allowed(b - a) for a, b in x]) for x in self.pieces]
        self.least = [x[:, 1] - x[:, 0] + 1 - Q * (k + 1) for x, k in zip(self.pieces, self.limits)]
        self.overlap = np.array([x.max() for x in self.limits], int)
        self.fewest = np.array([x.min() for x in self.least], int)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, piece and first diagonal of the band wherever enough q-grams are shared.

        Bands are counted for items as a whole first, and for their pieces only where an
        item has enough for one of them.
        """
        hashes = grams(codes)
        at = np.flatnonzero(self.table[hashes >> np.uint64(64 - _TABLE_BITS)])
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[slot] == hashes[at]
        at, slot = at[known], slot[known]
        n = self.first[slot + 1] - self.first[slot]
        entry = np.repeat(self.first[slot] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, place = self.item[entry], self.place[entry]
        diagonal = np.repeat(at, n) - place + self.longest
        below = diagonal % BAND <= self.overlap[item]
        keys = item << 40 | diagonal // BAND
        keys, place = np.concatenate([keys, keys[below] - 1]), np.concatenate([place, place[below]])
        bands, counts = np.unique(keys, return_counts=True)
        bands = bands[counts >= self.fewest[bands >> 40]]
        if not len(bands):
            return
        chosen = bands[np.minimum(np.searchsorted(bands, keys), len(bands) - 1)] == keys
        keys, place = keys[chosen], place[chosen]
        order = np.lexsort((place, keys))
        keys, place = keys[order], place[order]
        for band, start, end in zip(bands.tolist(), np.searchsorted(keys, bands), np.searchsorted(keys, bands, "right")):
            number, places = band >> 40, place[start:end]
            low, high = self.pieces[number].T
            shared = np.searchsorted(places, high - Q, "right") - np.searchsorted(places, low)
            for piece in np.flatnonzero(shared >= self.least[number]).tolist():
                yield number, piece, (band & (1 << 40) - 1) * BAND - self.longest

    def find(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Item, start, end and number of edits of each occurrence of an item, or of a part of it, in a text."""
        found: dict[int, list[Hit]] = {}
        for number, piece, diagonal in sorted(self.candidates(codes)):
            low, high = self.pieces[number][piece].tolist()
            passage, limit, hits = self.codes[number][low:high], int(self.limits[number][piece]), found.setdefault(number, [])
            width = BAND + limit + 1
            if any(x.item_start <= low and high <= x.item_end and -x.edits <= x.start - x.item_start - diagonal <= width + x.edits
                   for x in hits):
                continue  # a part of a longer passage found there
            hit = aligned(passage, codes, diagonal + low, width, limit)
            if hit:
                edits, end = hit
                back = aligned(passage[::-1], codes[max(end - len(passage) - limit, 0):end][::-1], None, 0, edits)
                hits.append(Hit(end - back[1] if back else end - len(passage), end, low, high, edits))
        yield from sorted((self.items[number], x.start, x.end, x.edits)
                          for number, hits in found.items() for x in self._joined(number, codes, sorted(hits)))

    def _joined(self, number: int, codes: np.ndarray, hits: list[Hit]) -> Iterator[Hit]:
        """One hit for each occurrence of an item, from the hits of its pieces in order."""
        groups: list[list[Hit]] = []
        for hit in hits:
            if groups and max(groups[-1], key=lambda x: x.end).joins(hit):
                groups[-1].append(hit)
            else:
                groups.append([hit])
        for group in groups:
            start, end, low, high = (f(x[i] for x in group) for i, f in enumerate((min, max, min, max)))
            same = [x.edits for x in group if x[:4] == (start, end, low, high)]
            yield Hit(start, end, low, high, min(same) if same else distance(
                self.codes[number][low:high], codes[max(start, 0):end], sum(x.edits for x in group)))


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's items in blocks of a bounded number of characters."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().distinct()
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= ITEM_CHARS:
            yield Passages(block)
            block, size = [], 0
    if block:
        yield Passages(block)


def _find_in(passages: Passages, text: Column) -> Column:
    @F.pandas_udf("array<struct<item_id: long, start: int, end: int, edits: int>>")
    def find(texts: pd.Series) -> pd.Series:
        found: list[list[dict]] = [[] for _ in texts]
        batch, places, size = [], [], 0

        def look() -> None:
            """Search many texts as one; the gap between two matches no q-gram."""
            starts = np.cumsum([0, *(len(x) for x in batch)])[::2]
            for item, start, end, edits in passages.find(np.concatenate(batch)) if batch else ():
                number = int(np.searchsorted(starts, max(start, 0), "right")) - 1
                row, kept = places[number]
                first, last = max(start - starts[number], 0), min(end - starts[number], len(kept)) - 1
                found[row].append({"item_id": item, "start": int(kept[first]), "end": int(kept[last]) + 1, "edits": edits})

        gap = np.full(PASSAGE_CHARS, 0x110001, np.uint32)
        for i, x in enumerate(texts):
            if x:
                codes = plain(x)
                kept = squeezed(codes)
                batch += [codes[kept], gap]
                places.append((i, kept))
                size += len(x)
            if size >= TEXT_CHARS:
                look()
                batch, places, size = [], [], 0
        look()
        return pd.Series(found)

    return find(text)


def benchmark_passages(text: Column, benchmark: DataFrame) -> Column:
    """Passages of benchmark items in each text: an array of `item_id, start, end, edits`.

    Case, and the kind and amount of white space between words, do not count. Offsets are code points, `end` is exclusive.
    A passage may differ in 6 % of its characters. Parts of an item count from about 160
    characters on (any 120 in a row that start at a multiple of 40, or end the item); `edits`
    then compares the text with that part. `benchmark` needs `item_id, text`; its
    items are compared with every text in blocks, so it may be of any size. Null texts and
    items, empty ones and items shorter than a q-gram match nothing; repeated items count
    once. Every occurrence of an item in a text is listed.
    """
    found = [_find_in(passages, text.cast("string")) for passages in _blocks(benchmark)]
    return F.concat(*found) if found else F.array().cast("array<struct<item_id: long, start: int, end: int, edits: int>>")
