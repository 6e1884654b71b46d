"""Counts of very many 64-bit keys: added up by Spark part by part, kept as sorted arrays that workers map into memory.

Tasks count the keys of a batch first (`counted`), send each part its share (`runs`), and one
task per part adds them up (`merged`) and stores the arrays (`store`). A part's size is
bounded by the number of parts, which grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text per part.
PART_BYTES = 1 << 25
RUNS = "part int, keys binary, counts binary"


def number_of_parts(docs: DataFrame, text: Column, part_bytes: int = PART_BYTES) -> int:
    """A power of two that grows with the bytes of all texts."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 << max(0, int(size / part_bytes).bit_length())


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each comes."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def runs(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Sorted keys and their counts as one row per part (`RUNS`)."""
    order = np.argsort(part, kind="stable")
    part, keys, counts = part[order], keys[order], counts[order].astype(np.uint32)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    cuts = list(zip(starts.tolist(), np.append(starts[1:], len(part)).tolist()))
    return pd.DataFrame({"part": part[starts].astype(np.int32), "keys": [keys[a:b].tobytes() for a, b in cuts],
                         "counts": [counts[a:b].tobytes() for a, b in cuts]})


def merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of one part in order, with their counts added up."""
    keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint32)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.empty(0, np.int64)


def store(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays side by side into the folder; returns the path that `mapped` takes."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = uuid.uuid4().hex  # a task that runs twice leaves files that nothing names
    for i, array in enumerate(arrays):
        with system.open_output_stream(f"{root}/{name}.{i}", compression=None) as stream:
            stream.write(np.ascontiguousarray(array))
    return f"{folder}/{name}"


@lru_cache(16)
def _read(path: str) -> bytes:
    system, file = fs.FileSystem.from_uri(path)
    with system.open_input_stream(file, compression=None) as stream:
        return stream.read()


@lru_cache(4096)
def _mapped(path: str, kind: str) -> np.ndarray | None:
    system, file = fs.FileSystem.from_uri(path)
    if not isinstance(system, fs.LocalFileSystem):
        return None
    return np.memmap(file, kind, "r") if system.get_file_info(file).size else np.empty(0, kind)


def mapped(path: str, number: int, kind: type) -> np.ndarray:
    """A stored array, mapped into memory; read as a whole, few at a time, where the folder isn't mounted."""
    name, kind = f"{path}.{number}", np.dtype(kind).str
    found = _mapped(name, kind)
    return np.frombuffer(_read(name), kind) if found is None else found


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key among sorted keys, -1 where it is missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def by_size(batches: Iterable[pd.DataFrame], sizes: str, most: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames that stop once the column `sizes` adds up to `most`."""
    for batch in batches:
        block = (batch[sizes].cumsum() - batch[sizes]) // most
        for _, rows in batch.groupby(block.to_numpy(), sort=False):
            yield rows
