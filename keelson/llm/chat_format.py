"""Chat conversations as training text, with the span of every turn found by rendering alone."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import starmap

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]

#: Strings that steer a chat model; inside a text they get a backslash after their first character.
CONTROL = ["<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]"]
_PLAIN, _ESCAPED = (re.compile("|".join(f"(?<={re.escape(x[0])}){slashes}(?={re.escape(x[1:])})" for x in CONTROL))
                    for slashes in (r"\\*", r"\\+"))
#: Two texts that no conversation holds; outputs for them first differ where a turn's text starts.
_PROBES = "\ue000", "\ue001"


def escaped(text: str) -> str:
    """The text with a backslash more in every control string, so that none is left."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescaped(text: str) -> str:
    """The inverse of `escaped`."""
    return _ESCAPED.sub(lambda m: m[0][1:], text)


@lru_cache(1024)
def _marked(role: str, text: str) -> str:
    """A turn between marks; kept, as outputs for growing conversations repeat their turns."""
    return f"<|im_start|>{escaped(role)}\n{escaped(text)}<|im_end|>\n"


def chat_markup(turns: Turns) -> str:
    """The default template: each turn between marks, headed by its role."""
    return "".join(starmap(_marked, turns))


def read_markup(formatted: str) -> Turns:
    """The turns of a text that `chat_markup` made."""
    found = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted, re.S)
    return [(unescaped(role), unescaped(text)) for role, text in found]


def _first_difference(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def turn_span(render: Callable[[Turns], str], before: Turns, turn: tuple[str, str],
              shorter: str | None = None) -> tuple[str, int, int, bool]:
    """What a turn adds to the output, where its text starts and ends there, and whether earlier output changed.

    The template is a black box: its outputs with and without the turn, and with two other
    texts in its place, tell all of this. A template that rewrites history gives its whole
    output instead of the addition. `shorter` is the output without the turn, if known.
    """
    shorter, longer = render(before) if shorter is None else shorter, render([*before, turn])
    probes = [render([*before, (turn[0], x)]) for x in _PROBES]
    start = _first_difference(*probes)
    end = start + len(longer) - len(probes[0]) + 1
    if longer.startswith(shorter):
        return longer[len(shorter):], start - len(shorter), end - len(shorter), False
    return longer, start, end, True


def formatted_turns(conversations: DataFrame, render: Callable[[Turns], str] = chat_markup,
                    context_turns: int | None = None) -> DataFrame:
    """Each turn of each conversation as a template writes it.

    `conversations` needs `conv_id, turn, role, text`. Returns `conv_id, position, role,
    piece, text_start, text_end, rewrites`; the pieces of a conversation in order of
    `position` are its training text, and `piece[text_start:text_end]` is the turn's text
    as written. `rewrites` marks turns at which the template changed what it had written
    before. Every turn is rendered with all earlier ones, as a template may use any of them;
    so the cost grows with the square of a conversation's length. `context_turns` is for
    templates whose output for a turn depends on no more than so many turns before it, and
    never changes: only these are rendered then, and the cost grows with the length.

    Null texts and roles count as empty, null turns come first, repeated turns follow each
    other in order of role and text, and rows with null conv_id form one conversation.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                *[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")])
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before, position, done = object(), [], 0, None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(batch["conv_id"].astype("Int64").astype(object), batch["role"], batch["text"]):
                conv_id = None if conv_id is pd.NA else conv_id
                if conv_id != current:
                    current, before, position, done = conv_id, [], 0, render([])
                piece, start, end, rewrites = turn_span(render, before, (role, text), done)
                out.append((conv_id, position, role, piece, start, end, rewrites))
                before.append((role, text))
                done, position = piece if rewrites else done + piece, position + 1
                if context_turns is not None and len(before) > context_turns:
                    del before[0]
                    done = render(before)
            yield pd.DataFrame(out, columns=["conv_id", "position", "role", "piece", "text_start", "text_end", "rewrites"]
                               ).astype({"conv_id": "Int64"})

    return rows.mapInPandas(
        write, "conv_id long, position long, role string, piece string, text_start long, text_end long, rewrites boolean")


def conversation_digests(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """What a reader of formatted conversations gets back, for comparison with the source.

    `turns` comes from `formatted_turns` with the default template. Returns, per
    conversation, `conv_id, n_turns, turns_sha256` (of each turn's role and text, both
    ended by a line feed), `loss_chars, loss_sha256` (of the texts that a model learns to
    write, without anything between) and `formatted_chars`.
    """
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, every, loss = None, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            out = []
            for x in batch.itertuples():
                if x.position == 0:
                    if done:
                        out.append((done[0], done[1], every.hexdigest(), done[2], loss.hexdigest(), done[3]))
                    done, every, loss = [None if pd.isna(x.conv_id) else int(x.conv_id), 0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, text in read_markup(x.piece):
                    every.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    done[1] += 1
                if x.role == trained_role:
                    text = unescaped(x.piece[x.text_start : x.text_end])
                    loss.update(text.encode("utf-8", "surrogatepass"))
                    done[2] += len(text)
                done[3] += len(x.piece)
            yield pd.DataFrame(out, columns=columns).astype({"conv_id": "Int64"})
        if done:
            last = [(done[0], done[1], every.hexdigest(), done[2], loss.hexdigest(), done[3])]
            yield pd.DataFrame(last, columns=columns).astype({"conv_id": "Int64"})

    return rows.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")
