"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A text becomes a set of word shingles, and the set a row of registers: exponentially
spaced, truncated minima of exponential random numbers, one per register. Registers of
two sets merge by maximum and agree the more often the more the sets overlap. Documents
that agree in a whole band of registers are candidates; the likelihood of all their
registers gives an estimate of the overlap, and the full sets decide.

Groups of copies may hold a large part of the corpus, so no step lists all pairs of a
group. Equal sets count as one document. Within a band's bucket every member is first
compared with one of them only. Where a bucket then still spans several components, the
members outside its largest one are compared with the others, in blocks, so that no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.shingles import mix, shingle_set
from keelson.llm.storage import written

#: Bands and registers per band: two sets with similarity 0.8 share no band once in 300,000 times.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: Spacing of register values and rate of the random numbers; values fit 16 bits.
BASE, RATE, LARGEST = 1.001, 20.0, 2**16 - 1
#: Candidates are compared in full from this far below the wanted similarity: 4.5 standard errors.
SLACK = 4.5
#: Members that one block of a bucket or component holds, and shingles that one block holds.
BLOCK_MEMBERS, BLOCK_SHINGLES = 256, 500_000

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SEEDS[:REGISTERS] | np.uint64(1), _SEEDS[REGISTERS:]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit numbers."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[i : i + 4096, None] * _FACTORS + _SHIFTS).min(axis=0))
    uniform = ((lowest >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
    smallest = -np.log1p(-uniform) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def similarity(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sets, given their registers and sizes."""
    steps = np.linspace(0, 1, 101)
    share = (n_first / (n_first + n_second))[:, None]
    j = np.minimum(steps, np.minimum(share / (1 - share), (1 - share) / share))
    above = -np.log1p(-np.maximum(share - (1 - share) * j, 0) * (BASE - 1) / BASE) / np.log(BASE)
    below = -np.log1p(-np.maximum(1 - share - share * j, 0) * (BASE - 1) / BASE) / np.log(BASE)
    higher = (first > second).sum(axis=1)[:, None]
    lower = (first < second).sum(axis=1)[:, None]
    tiny = 1e-12
    likelihood = (higher * np.log(above + tiny) + lower * np.log(below + tiny)
                  + (first.shape[1] - higher - lower) * np.log(np.maximum(1 - above - below, 0) + tiny))
    return j[np.arange(len(j)), likelihood.argmax(axis=1)]


def _unpacked(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint16).reshape(-1, REGISTERS)


def _linked(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(first), len(second)))
    if not small or 100 * small < percent * large:
        return False
    both = len(np.intersect1d(first, second, assume_unique=True))
    return 100 * both >= percent * (small + large - both)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: doc_id, set size, a key that equal sets share, registers and the keys of its bands.

    Texts without words, and null texts, have size 0 and null elsewhere.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, shingle_words)
                if not len(found):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                values = registers(found)
                bands = np.full(BANDS, len(_SEEDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for column in values.reshape(BANDS, ROWS).T:
                    bands = mix(bands + column)
                key = (mix(found).sum(dtype=np.uint64), mix(found ^ _SEEDS[0]).sum(dtype=np.uint64), len(found))
                rows.append((doc_id, len(found), b"".join(int(x).to_bytes(8, "big") for x in key),
                             values.tobytes(), bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "registers", "bands"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        sketch, "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>")


def _star_links(members: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between each member of a bucket and the bucket's smallest member."""
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    pairs = members.join(hubs, "bucket").filter("node <> hub").select("node", "hub").distinct()
    sides = [classes.select(F.col("node").alias(name), F.struct("n_shingles", "registers").alias(f"{name}_sketch"))
             for name in ("node", "hub")]
    least = _least(percent)

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                node, hub = (pd.DataFrame(list(batch[x])) for x in ("node_sketch", "hub_sketch"))
                likely = similarity(_unpacked(node["registers"]), _unpacked(hub["registers"]),
                                    node["n_shingles"].to_numpy(float), hub["n_shingles"].to_numpy(float))
                yield batch.loc[likely >= least, ["node", "hub"]]

    likely = written(pairs.join(sides[0], "node").join(sides[1], "hub").mapInPandas(promising, "node long, hub long"))

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, hub_set = None, None
        for batch in batches:
            keep = []
            for row in batch.itertuples():
                if row.hub != hub:
                    hub, hub_set = row.hub, shingle_set(row.hub_text, shingle_words)
                keep.append(_linked(shingle_set(row.node_text, shingle_words), hub_set, percent))
            yield batch.loc[keep, ["node", "hub"]]

    return (likely.join(texts.select(F.col("node"), F.col("text").alias("node_text")), "node")
            .join(texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
            .mapInPandas(confirmed, "node long, hub long"))


def _least(percent: int) -> float:
    wanted = percent / 100
    return wanted - SLACK * (wanted * (1 - wanted) / REGISTERS) ** 0.5


def _cross_links(members: DataFrame, classes: DataFrame, texts: DataFrame, found: DataFrame,
                 shingle_words: int, percent: int) -> DataFrame:
    """Links between different components of `found` whose members meet in a bucket."""
    nodes = (classes.join(found.select("node", "component"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    shares = members.join(nodes.select("node", "component"), "node").groupBy("bucket", "component").agg(
        F.count("*").alias("n"))
    open_buckets = (shares.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("parts"))
        .filter("parts > 1").select("bucket", F.col("main.component").alias("main"), "size"))
    sizes = nodes.groupBy("component").agg(F.sum("n_shingles").alias("shingles"))
    nodes = (nodes.join(sizes, "component")
             .withColumn("part", F.pmod(F.xxhash64("node"), F.ceil(F.col("shingles") / BLOCK_SHINGLES))))
    within = (members.join(open_buckets, "bucket").join(nodes, "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK_MEMBERS))))
    row = F.struct("node", "component", "part", "n_shingles", "registers")
    others = (within.filter("component <> main").groupBy("bucket", "block")
              .agg(F.collect_list(row).alias("others")).drop("block"))
    all_members = within.groupBy("bucket", "block").agg(F.collect_list(row).alias("members")).drop("block")
    least = _least(percent)

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for left, right in zip(batch["others"], batch["members"]):
                left, right = pd.DataFrame(list(left)), pd.DataFrame(list(right))
                values, n = _unpacked(right["registers"]), right["n_shingles"].to_numpy(float)
                for x in left.itertuples():
                    mine = np.frombuffer(x.registers, np.uint16)
                    near = np.flatnonzero(((values == mine).mean(axis=1) >= least - 0.1)
                                          & (right["component"].to_numpy() != x.component))
                    if len(near):
                        likely = similarity(np.broadcast_to(mine, (len(near), REGISTERS)), values[near],
                                            np.full(len(near), float(x.n_shingles)), n[near])
                        rows += [(x.node, *y) for y in right.iloc[near[likely >= least]][
                            ["component", "part"]].drop_duplicates().itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["node", "component", "part"]).drop_duplicates()

    wanted = written(others.join(all_members, "bucket")
                     .mapInPandas(promising, "node long, component long, part long").distinct())
    blocks = (nodes.join(wanted.select("component", "part").distinct(), ["component", "part"])
              .select("node", "component", "part").join(texts, "node")
              .groupBy("component", "part").agg(F.collect_list(F.struct("node", "text")).alias("block")))

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, sets = None, []
        for batch in batches:
            rows = []
            for x in batch.itertuples():
                if (x.component, x.part) != key:
                    key, sets = (x.component, x.part), [(y["node"], shingle_set(y["text"], shingle_words)) for y in x.block]
                mine = shingle_set(x.text, shingle_words)
                rows += [(x.node, node) for node, other in sets if _linked(mine, other, percent)][:1]
            yield pd.DataFrame(rows, columns=["node", "hub"])

    return wanted.join(texts, "node").join(blocks, ["component", "part"]).mapInPandas(confirmed, "node long, hub long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of `percent` % shingle overlap connect.

    `docs` needs `doc_id` (integer) and `text`; other columns are ignored. Returns one row
    per row of `docs`: `doc_id, n_shingles, component_id, kept`. `component_id` is the
    smallest doc_id that links reach, `kept` is true for that document. Documents without
    words (empty, blank or null texts) link with nothing. Repeated rows count as one
    document, and rows that share a doc_id but not a text join its groups. A row with null
    doc_id has null `component_id` and is kept. An empty table gives an empty result.
    """
    made = written(sketches(docs, shingle_words))
    known = made.filter("doc_id is not null")
    copies = (known.filter("n_shingles > 0").groupBy("set_key")
              .agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last")).filter("node <> last"))
    nodes = (known.select("doc_id", "set_key", "n_shingles").join(copies.drop("last"), "set_key", "left")
             .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")))
    repeated = nodes.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    same_id = nodes.join(repeated.filter("a <> b"), "doc_id").select("node", "a")
    classes = written(known.filter("n_shingles > 0").join(copies.drop("last"), "set_key", "left")
                      .filter("node is null or node = doc_id").drop("node")
                      .withColumnRenamed("doc_id", "node").dropDuplicates(["node", "set_key"]))
    members = classes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    members = written(members.join(shared, "bucket"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    links = written(_star_links(members, classes, texts, shingle_words, percent).union(same_id))
    found = connected_components(links)
    crossing = written(_cross_links(members, classes, texts, found, shingle_words, percent))
    if crossing.take(1):
        found = connected_components(links.union(crossing))
    result = nodes.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    unknown = made.filter("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return result.union(unknown).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
