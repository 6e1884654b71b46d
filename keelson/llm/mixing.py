"""Mix sources to target weights, in fixed-length blocks of words, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keelson.llm.storage import written

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Rounds of the shuffle; parts that a source's documents, and its slots, are laid out in.
ROUNDS, LAYOUT_PARTS, SLOTS_PER_PART = 24, 1024, 10_000


def shuffled(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. size - 1, chosen by `key`, puts `index`.

    In each round of this swap-or-not shuffle an index and its partner change places or
    stay, as a hash of the larger one says. No table of the permutation is needed.
    """
    def swap(at: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, number), size) - at, size)
        return F.when(F.xxhash64(*key, number, F.greatest(at, partner)).bitwiseAND(1) == 1, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def source_targets(sized: DataFrame, weight: Column, most_repeats: int = 3, share: float = 1.0) -> DataFrame:
    """Per source: `source, source_size, weight, target`, for documents with `source, size`.

    `weight` may use the column `number`, the place of a source in order of its name from
    0, null last. Targets share `share` of all words by weight. None exceeds `most_repeats`
    times its source; what it leaves goes to the others by weight. A level of words per
    weight that rises until all is shared gives these targets: each source takes the level
    times its weight, or its limit. Windows here see one row per source.
    """
    everything, limit = W.partitionBy(), most_repeats * F.col("source_size")
    filling = W.orderBy(limit / F.col("weight"), "number")
    rest = (share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum(limit).over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1)
            .withColumn("weight", weight.cast("double"))
            .withColumn("level", rest / F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing)))
            .withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "number", "source_size", "weight", "target"))


def slots(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The places of the mix and the block that fills each: `shard, place, number, block, words`.

    A source fills as many places as its target needs, the last one cut to fit. Its blocks
    come in passes, each in a new pseudorandom order with the short last block at the end,
    so no block comes twice before all have come once. One permutation of all places deals
    them to the shards: the counts of the sources in a shard are multinomial draws, given
    that each source's total is exact.
    """
    size, full = F.col("source_size"), F.floor(F.col("source_size") / block_words)
    words = F.round("target").cast("long")
    passes = F.floor(words / size)
    left = words - passes * size
    planned = (targets.filter("source_size > 0")
               .withColumns({"full": full, "blocks": F.ceil(size / block_words), "left": left})
               .withColumn("n", passes * F.col("blocks") + F.ceil(F.col("left") / block_words)))
    order = W.orderBy("number")
    planned = (planned.withColumn("all", F.sum("n").over(W.partitionBy()))
               .withColumn("before", F.sum("n").over(order) - F.col("n")).filter("n > 0"))
    parts = planned.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / SLOTS_PER_PART))))
    last = F.least("n", (F.col("part") + 1) * SLOTS_PER_PART) - 1
    turn, at = F.floor(F.col("slot") / F.col("blocks")), F.pmod("slot", "blocks")
    length = F.when(at < F.col("full"), block_words).otherwise(size - F.col("full") * block_words)
    cut = (F.col("slot") == F.col("n") - 1) & (F.col("left") > 0)
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number is not merged into fewer
    return (parts.repartition(tasks, "number", "part")
            .withColumn("slot", F.explode(F.sequence(F.col("part") * SLOTS_PER_PART, last)))
            .withColumn("dealt", shuffled(F.col("before") + F.col("slot"), F.col("all"), F.lit(seed)))
            .select(F.floor(F.col("dealt") / shard_blocks).alias("shard"), F.pmod("dealt", F.lit(shard_blocks)).alias("place"),
                    "number",
                    F.when(at < F.col("full"), shuffled(at, F.col("full"), F.lit(seed), F.col("number"), turn))
                    .otherwise(at).alias("block"),
                    F.when(cut, F.col("left") - F.floor((F.col("left") - 1) / block_words) * block_words)
                    .otherwise(length).alias("words")))


def laid_out(sized: DataFrame) -> DataFrame:
    """Adds `start`: the place of each document's first word when its source is one long text.

    Documents lie in hashed parts, so that a source with most of the rows still spreads
    over many tasks.
    """
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(LAYOUT_PARTS)))
    parts = (sized.groupBy("number", "part").agg(F.sum("size").alias("n"))
             .select("number", "part", (F.sum("n").over(W.partitionBy("number").orderBy("part")) - F.col("n")).alias("before")))
    within = W.partitionBy("number", "part").orderBy("doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    return (sized.withColumn("start", F.sum("size").over(within) - F.col("size"))
            .join(parts, ["number", "part"]).withColumn("start", F.col("start") + F.col("before")).drop("part", "before"))


def _pieces(placed: DataFrame, block_words: int, *columns: str, text: Column | None = None) -> DataFrame:
    """Each document's part in each block: `number, block, first, n`, with the given columns and the part's text."""
    start, end = F.col("start"), F.col("start") + F.col("size")

    def piece(block: Column) -> Column:
        first = F.greatest(start, block * block_words)
        n = F.least(end, (block + 1) * block_words) - first
        found = [block.alias("block"), (first - block * block_words).alias("first"), n.alias("n")]
        if text is not None:
            found.append(F.array_join(F.slice(text, (first - start + 1).cast("int"), n.cast("int")), "").alias("text"))
        return F.struct(*found)

    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    return placed.filter("size > 0").select("number", *columns, F.explode(F.transform(blocks, piece)).alias("piece")).select(
        "number", *columns, "piece.*")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _numbered(docs: DataFrame, targets: DataFrame) -> DataFrame:
    known = targets.withColumnRenamed("source", "known_source")
    return docs.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")


def mixture(docs: DataFrame, weight: Column, block_words: int = 128, shard_blocks: int = 8192,
            most_repeats: int = 3, share: float = 1.0, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes: `doc_id, size, source_size, target, taken`.

    `docs` needs `doc_id, text, source`. One row comes back for each row, repeated rows
    included. Null texts and texts without words have size 0 and give nothing. A null
    source is a source of its own. No document gives more than `most_repeats` times its
    words. The same rows always give the same mix. See `source_targets` for `weight`.
    """
    sized = written(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                word_count(F.col("text").cast("string")).alias("size")))
    targets = written(source_targets(sized, weight, most_repeats, share))
    placed = laid_out(_numbered(sized, targets))
    block_length = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words)
    uses = (slots(targets, block_words, shard_blocks, seed)
            .join(targets.select("number", "source_size"), "number").groupBy("number", "block")
            .agg(F.count_if(F.col("words") >= block_length).alias("times"),
                 F.max(F.when(F.col("words") < block_length, F.col("words"))).alias("cut")))
    part = F.greatest(F.lit(0), F.least("n", F.coalesce("cut", F.lit(0)) - F.col("first")))
    taken = (_pieces(placed, block_words, "start").join(uses, ["number", "block"])
             .groupBy("number", "start").agg(F.sum(F.col("n") * F.col("times") + part).alias("taken")))
    return (placed.withColumn("start", F.when(F.col("size") > 0, F.col("start")))
            .join(taken, ["number", "start"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_blocks(docs: DataFrame, weight: Column, block_words: int = 2048, shard_blocks: int = 8192,
                 most_repeats: int = 3, share: float = 1.0, seed: int = 0) -> DataFrame:
    """The mix itself: `shard, place, source, doc_ids, words, text`, one row per training block.

    Arguments, and the handling of nulls and repeated rows, are those of `mixture`. White
    space between words stays as it is in the documents.
    """
    def words(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)"))

    docs = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"),
                       word_count(F.col("text").cast("string")).alias("size"))
    targets = written(source_targets(written(docs.select("source", "size")), weight, most_repeats, share))
    pieces = _pieces(laid_out(_numbered(docs, targets)), block_words, "source", "doc_id", text=words(F.col("text")))
    blocks = (pieces.groupBy("number", "block")
              .agg(F.first("source").alias("source"), F.sum("n").alias("length"),
                   F.sort_array(F.collect_list(F.struct("first", "doc_id", "text"))).alias("parts"))
              .withColumn("text", F.array_join("parts.text", "\n")))
    text = (F.when(F.col("words") < F.col("length"), F.array_join(F.slice(words(F.col("text")), 1, F.col("words").cast("int")), ""))
            .otherwise(F.col("text")))
    return (slots(targets, block_words, shard_blocks, seed).join(blocks, ["number", "block"])
            .select("shard", "place", "source", F.col("parts.doc_id").alias("doc_ids"), "words", text.alias("text")))
