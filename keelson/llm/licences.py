"""Licence notices in texts, found with a generalised suffix automaton of known wordings."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The general public licences by label: name, version, and what their notice calls the work.
GNU = {
    "gpl-2.0": ("gnu general public license", "2", "program"),
    "gpl-3.0": ("gnu general public license", "3", "program"),
    "lgpl-2.1": ("gnu lesser general public license", "2 1", "library"),
    "lgpl-3.0": ("gnu lesser general public license", "3", "program"),
    "agpl-3.0": ("gnu affero general public license", "3", "program"),
}
#: The terms of Creative Commons licences, by their code.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution sharealike",
    "by-nd": "attribution noderivatives",
    "by-nc": "attribution noncommercial",
    "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}

#: Usual wordings of licence notices, by the label of the exact licence.
NOTICES = {
    "apache-2.0": [
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
        "with the license you may obtain a copy of the license at",
    ],
    "mit-notice": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "mpl-2.0": [
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at",
    ],
} | {
    label: [
        f"licensed under the {name} version {version}",
        f"this {work} is free software you can redistribute it and or modify it under the terms of the {name} as published "
        f"by the free software foundation either version {version} of the license",
    ]
    for label, (name, version, work) in GNU.items()
} | {
    f"cc-{code}-{version}": [
        f"licensed under cc {code} {version}",
        f"licensed under a creative commons {terms} {version} {scope} license",
    ]
    for code, terms in CREATIVE_COMMONS.items() for version, scope in (("3.0", "unported"), ("4.0", "international"))
}
#: Words that tell a licence from its relatives, as version numbers do. A notice has exactly those of its wording.
TELLING = frozenset(b"lesser affero sa nd nc sharealike noderivatives noncommercial".split())
#: Words of a wording that must be matched, the shortest match that counts, and the words that may lie between matches.
LEAST_COVERED, LEAST_MATCH, LARGEST_GAP = 0.85, 3, 12

#: Everything but digits, letters and characters beyond ASCII separates words; A-Z become lower case.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def licence_words(text: str | None) -> list[bytes]:
    """The words of a text as the automaton reads them."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def telling_words(words: Iterable[bytes]) -> list[bytes]:
    """The words that tell a licence and its version from others."""
    return [word for word in words if word in TELLING or word.isdigit()]


class SuffixAutomaton:
    """All runs of consecutive words that occur in any of the given wordings.

    A state stands for runs that end at the same places. `places` has these (wording and
    end), `wholes` the wordings that a run of the state's full length ends with.
    """

    def __init__(self, wordings: Iterable[list[bytes]]):
        self.following: list[dict[bytes, int]] = [{}]
        self.length, self.shorter = [0], [-1]
        self.places: list[list[tuple[int, int]]] = [[]]
        ends, whole = [], []
        for number, wording in enumerate(wordings):
            state = 0
            for i, word in enumerate(wording):
                state = self._extend(state, word)
                ends.append((state, number, i + 1))
            whole.append((state, number))
        self.words = set().union(*self.following)
        for state, number, end in ends:
            while state > 0:
                self.places[state].append((number, end))
                state = self.shorter[state]
        self.wholes: list[list[int]] = [[] for _ in self.length]
        for state, number in whole:
            self.wholes[state].append(number)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.wholes[state] += self.wholes[self.shorter[state]]

    def _state(self, length: int, following: dict[bytes, int], shorter: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.shorter.append(shorter)
        self.places.append([])
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly the words of `state` and this one, split off a longer one if need be."""
        target = self.following[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.following[target]), self.shorter[target])
        self.shorter[target] = copy
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = copy
            state = self.shorter[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.following[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.following[state]:
            self.following[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._split(state, word)
        return new


class LicenceFinder:
    """Finds phrases exactly, and notices as chains of long matches that cover a known wording."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        wordings = [(licence_words(x), label) for x, label in phrases.items()]
        self.n_phrases = len(wordings)
        wordings += [(licence_words(x), label) for label, texts in notices.items() for x in texts]
        self.labels = [label for _, label in wordings]
        self.sizes = [len(words) for words, _ in wordings]
        self.telling = [telling_words(words) for words, _ in wordings]
        self.automaton = SuffixAutomaton(words for words, _ in wordings)

    def matches(self, words: list[bytes]) -> Iterable[tuple[int, int, int]]:
        """End, length and state of each longest match, at every word that belongs to one."""
        following, shorter, lengths, known = (self.automaton.following, self.automaton.shorter,
                                              self.automaton.length, self.automaton.words)
        state = length = 0
        for i, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while state and word not in following[state]:
                state = shorter[state]
                length = lengths[state]
            state = following[state].get(word, 0)
            length = length + 1 if state else 0
            if length:
                yield i + 1, length, state

    def find(self, text: str | None) -> dict:
        """Number of words, phrases by place, notices by span and the largest covered share of a notice."""
        words = licence_words(text)
        phrases, chains, notices, cut, best = [], {}, [], [], 0.0
        for end, length, state in self.matches(words):
            for number in self.automaton.wholes[state]:
                if number < self.n_phrases and self.sizes[number] <= length:
                    phrases.append((end - self.sizes[number], self.labels[number]))
                    best = 1.0
            for number, at in self.automaton.places[state]:
                size = self.sizes[number]
                if number >= self.n_phrases and length >= min(LEAST_MATCH, size):
                    start, done, covered, first = chains.get(number, (0, 0, 0, 0))
                    if not covered or at <= done or end - start > LARGEST_GAP + at - done:
                        if done < size and covered >= LEAST_COVERED * size:
                            cut.append((first, start, number, covered))
                        covered, first, done = 0, end - length, at - length
                    covered += min(length, at - done)
                    chains[number] = end, at, covered, first
                    best = max(best, covered / size)
                    if covered >= LEAST_COVERED * size and at == size:
                        notices.append((first, end, number, covered))
        cut += [(first, end, number, covered) for number, (end, at, covered, first) in chains.items()
                if at < self.sizes[number] and covered >= LEAST_COVERED * self.sizes[number]]
        cut, notices = ([x for x in found if self._told(words, x)] for found in (cut, notices))
        if cut:
            notices = sorted(notices + self._telling(cut, notices), key=lambda x: x[1])
        return {"n_words": len(words), "phrases": [{"word": w, "label": x} for w, x in phrases],
                "notices": [{"first": a, "last": b - 1, "label": self.labels[x]} for a, b, x, _ in notices],
                "score": best}

    def _told(self, words: list[bytes], notice: tuple[int, int, int, int]) -> bool:
        """Whether a notice has the licence and version of its wording; wordings without such words always match."""
        first, end, number, _ = notice
        return not self.telling[number] or telling_words(words[first:end]) == self.telling[number]

    def _telling(self, cut: list[tuple[int, int, int, int]], whole: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        """The notices without their last words that tell the licence.

        Where another licence's wording covers as many of the same words, as with versions
        of a licence that differ only in the missing words, neither is told.
        """
        every = sorted(cut + whole)
        longest = max(end - first for first, end, _, _ in every)

        def rivals(notice: tuple[int, int, int, int]) -> bool:
            first, end, number, covered = notice
            near = every[bisect_left(every, (first - longest,)) : bisect_left(every, (end,))]
            return any(b > first and (n >= covered if self.labels[x] != self.labels[number] else x == number and (n, -a) > (covered, -first))
                       for a, b, x, n in near)

        return [x for x in cut if not rivals(x)]


def licences(text: Column, phrases: dict[str, str] | None = None, notices: dict[str, list[str]] | None = None) -> Column:
    """Licence phrases and notices of each text.

    Gives a struct: `n_words`; `phrases` (`word`: place of the first word, from 0, and
    `label`), every place included; `notices` (`first` and `last` word, and `label`); and
    `score`, the largest share of a known wording that the text holds. Null and empty
    texts have no words and score 0. Repeated labels stay, one for each place.
    """
    finder = LicenceFinder(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)

    @F.pandas_udf("n_words long, phrases array<struct<word: long, label: string>>, "
                  "notices array<struct<first: long, last: long, label: string>>, score double")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([finder.find(x) for x in texts], columns=["n_words", "phrases", "notices", "score"])

    return find(text.cast("string"))
