"""Token alignment, compared with groups cut at the byte offsets where both tokenizers end a token."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest

from keelson.llm.token_alignment import aligned_tokens, byte_level, sentence_pieces, spaced_words, with_pair_counts

ODD = ["a", " ", "  a  b ", "\n \n x \n", "b ", "tab\t \tx", "<|endoftext|> <s> <unk> <0x41>", "😀😀 你好", "=" * 1001, " " * 500 + "x",
       "a　 b", "x▁y", "▁", "the cat sat on the mat", "the cat sat on the mat", "The catalogue's unbelievable 1234567 items"]


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def plain_groups(text: str | None, sides: tuple) -> list[tuple[list[int], list[int]]]:
    """Ids of both sides in each group; none if a tokenizer changes the text."""
    ids = [side.encode([text])[0] if text else [] for side in sides]
    tokens = [[side.tokens[i] for i in own] for side, own in zip(sides, ids)]
    if not text or any(b"".join(x) != f" {text}".encode() for x in tokens):
        return []
    ends = [list(accumulate(map(len, x))) for x in tokens]
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [tuple([i for i, end in zip(own, at) if low < end <= high] for own, at in zip(ids, ends)) for low, high in zip(cuts, cuts[1:])]


def test_words_join_to_the_text():
    for text in ODD:
        assert " ".join(spaced_words(text)) == text


def test_alignment_and_counts_equal_a_plain_version(spark, files):
    texts = [*ODD, None, ""]
    sides = byte_level(files[0]), sentence_pieces(files[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 as size", "1 as pairs")
    found = aligned_tokens(docs, *files)
    rows = {r.doc_id: r for r in with_pair_counts(found).collect()}
    links = []
    for text in texts:
        links.append(Counter())
        for first, second in plain_groups(text, sides):
            links[-1].update((a, b) for a in first for b in second)
    common = Counter(pair for own in links for pair in own)
    best = {a: max(n for (x, _), n in common.items() if x == a) for a, _ in common}
    for i, text in enumerate(texts):
        groups, own, row = plain_groups(text, sides), links[i], rows[i]
        assert row.groups == ";".join("|".join(",".join(map(str, x)) for x in group) for group in groups), text
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert (row.n_links, row.count_sum) == (own.total(), sum(n * common[pair] for pair, n in own.items()))
        assert row.n_best == sum(n for pair, n in own.items() if common[pair] == best[pair[0]])
    assert with_pair_counts(aligned_tokens(docs.limit(0), *files)).count() == 0
