"""Secrets in texts: known patterns, and random-looking strings by sliding-window entropy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from math import log2

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values assigned to a telling name; the second group is the value.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Cloud access keys and long hexadecimal strings, with their least length.
ACCESS_KEY, HEX = (re.compile("AKIA[A-Z0-9]+"), 20), (re.compile("[0-9a-f]+"), 24)
LEAST_VALUE = 6
#: Strings that may hold a random secret, and the length of the window that measures them.
CANDIDATE, WINDOW = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"), 20
#: Bits per character from which a window counts as random. At most 1 in 200 windows drawn at random from
#: hexadecimal digits, digits and letters of one case, or digits and letters of both cases has less.
LEAST_ENTROPY = {"hex": 2.8, "one case": 3.3, "both cases": 3.55}
#: Random characters change often between digits, small and capital letters: runs that such a window has at least.
LEAST_RUNS = {"one case": 4, "both cases": 8}
#: Windows with fewer runs may be words and numbers; they need more bits, and still more in strings with marks.
WORDS_ENTROPY, MARKED_ENTROPY = 3.8, 3.9
_RUN, _MARKS, _HEX = re.compile("[a-z]+|[A-Z]+|[0-9]+"), re.compile("[+/_=-]+"), re.compile("[0-9a-f]+|[0-9A-F]+")
#: Letter pairs that make up nine tenths of English words and program names, but a quarter of random letters.
WORD_PAIRS = frozenset("""
ab ac ad ag ai al am an ap ar as at au ay ba be bi bl bo bu ca ce ch ck cl co cr ct da dd de di do ds du ea ec ed ee ef el em en
ep er es et ev ex ey fa ff fi fl fo fr fu ge gh gi gr gs gu ha he hi ho ht ia ic id ie if ig il im in io ip ir is it iv je ke la
ld le lf li ll lo ls lt lu ly ma mb me mi mm mo mp na nc nd ne ng ni no ns nt nu ob oc od ol om on oo op or os ot ou ov ow pa pe
pl po pp pr pt qu ra rd re rg ri rm rn ro rr rs rt ru ry sa se sh si so sp ss st su ta te th ti to tr ts tt tu ty ue ul um un up
ur us ut va ve wa we wh wi wo xt
""".split())
#: What a common pair, any other pair, two digits in a row, a mark between words or numbers, and a change between them
#: without a mark say for words: about the logarithm of how much more often words have it than random characters.
COMMON_PAIR, OTHER_PAIR, DIGITS, MARK, CHANGE = 1.2, -2.0, 0.7, 0.7, -0.9
_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Strings that look random but are public: UUIDs, names of words only, checksums with their method.
ALLOWED = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|sha(1|256|384|512)[-_=].*|[a-z]+([/_-][a-z]+)+", re.I | re.A)
#: Placeholders, and names of platforms in builds; what stands beside them in a string is judged by itself.
PUBLIC = re.compile(r"[/_=+-]*(?:example|placeholder|x{6,}|(?<![a-z])(?:x86_64|x86|x64|[cp]p3[0-9]{1,2}|manylinux[0-9_]*)(?![a-z0-9]))[/_=+-]*", re.I)
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "array<struct<kind: string, start: int, end: int, from: int>>"


def _mixed(string: str) -> bool:
    """Whether a string has both digits and letters."""
    return any(map(str.isdigit, string)) and any(map(str.isalpha, string))


def character_class(window: str) -> str | None:
    """The narrowest class that a window may be drawn from at random; None if it may be words and numbers."""
    if _mixed(window) and _HEX.fullmatch(window):
        return "hex"
    bare = _MARKS.sub("", window)
    kind = "one case" if bare in (bare.lower(), bare.upper()) else "both cases"
    return kind if len(_RUN.findall(bare)) >= LEAST_RUNS[kind] else None


def wordlike(string: str) -> bool:
    """Whether letters follow each other as in words, with few changes between words and numbers."""
    score, end = 0.0, -1
    for part in _PART.finditer(string):
        if end >= 0:
            score += CHANGE if part.start() == end else MARK
        end, letters = part.end(), part.group().lower()
        if letters.isdigit():
            score += DIGITS * (len(letters) - 1)
        else:
            score += sum(COMMON_PAIR if letters[i : i + 2] in WORD_PAIRS else OTHER_PAIR for i in range(len(letters) - 1))
    return score > 0


@cache
def _weight(count: int) -> float:
    return count * log2(count) if count else 0.0


def random_spans(string: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches of a string whose windows all have `least` bits of Shannon entropy per character.

    The counts of a window follow from the window before it, so the cost is linear.
    """
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, new in enumerate(string):
        n = counts[new] = counts.get(new, 0) + 1
        total += _weight(n) - _weight(n - 1)
        if i >= window:
            old = string[i - window]
            n = counts[old] = counts[old] - 1
            total += _weight(n) - _weight(n + 1)
        start = i - window + 1
        if start >= 0 and log2(window) - total / window >= least:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def looks_random(string: str) -> bool:
    """Whether any window of a string has the entropy of random characters of its class, and isn't made of words."""
    words = (WORDS_ENTROPY if string.isalnum() else MARKED_ENTROPY) if _mixed(string) else None
    for start, end in random_spans(string, min(LEAST_ENTROPY.values())):
        for i in range(start, end - WINDOW + 1):
            window = string[i : i + WINDOW]
            kind = character_class(window)
            least = LEAST_ENTROPY[kind] if kind else words
            if least and random_spans(window, least) and (kind == "hex" or not wordlike(window)):
                return True
    return False


def _outside(known: list[tuple[int, int]], start: int, end: int) -> Iterator[tuple[int, int]]:
    """What known spans, in order of their starts, leave of the stretch from `start` to `end`."""
    for low, high in known:
        if low >= end:
            break
        if high > start:
            if low > start:
                yield start, low
            start = high
    if start < end:
        yield start, end


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the secret value of each finding, in order of start and kind.

    Offsets count code points; `end` is exclusive. Of a random string, only what the
    patterns have not found is reported, if it looks random by itself. A null or empty
    text has no findings.
    """
    text = text or ""
    found = [("assign", *m.span(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    for kind, (pattern, least) in (("access", ACCESS_KEY), ("hex", HEX)):
        found += [(kind, *m.span(), m.start()) for m in pattern.finditer(text) if m.end() - m.start() >= least]
    known = sorted((start, end) for _, start, end, _ in found)
    for m in CANDIDATE.finditer(text):
        public = [x.span() for x in PUBLIC.finditer(text, *m.span())]
        for start, end in _outside(sorted(known + public) if public else known, *m.span()):
            string = text[start:end]
            if len(string) >= WINDOW and not ALLOWED.fullmatch(string) and looks_random(string):
                found.append(("entropy", start, end, start))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redacted(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret value replaced; names such as `password =` stay."""
    parts, done = [], 0
    for _, _, end, start in sorted(find_secrets(text), key=lambda x: x[3]):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def secret_spans(text: Column) -> Column:
    """`kind, start, end, from` of the secrets in each text; an empty array where there are none."""
    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end", "from"), x)) for x in find_secrets(text)])

    return spans(text.cast("string"))


def without_secrets(text: Column) -> Column:
    """Each text with its secrets replaced by a mark; null stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    return clean(text.cast("string"))
