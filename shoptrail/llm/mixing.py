"""Mixing sources to target weights.

Each source's documents, in a pseudorandom order, form one stream of words that
is cut into blocks of one length. Every output shard draws how many blocks it
takes from each source from a multinomial distribution over what the source
still owes. The draws of a source are slots 0, 1, 2, ...; a pseudorandom
permutation of the source's block numbers, a new one for each pass over the
source, maps each slot to its block, and blocks join their slots by number.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.texts import WORD, from_texts, mix
from shoptrail.session import materialize

BLOCK_WORDS = 128
SHARDS = 64

#: About as many slots go to one shard at most.
SHARD_SLOTS = 1_000_000

#: A source is taken at most this many times.
MOST_PASSES = 3


def word_count(text):
    """Words of a text column; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_words(sizes: pd.Series, weights: pd.Series, most_passes: int = MOST_PASSES) -> pd.Series:
    """Words to take from each source: shares of the total by weight, capped at ``most_passes`` times its size.

    What capped sources cannot give is shared by weight among the others until none is above its cap.
    """
    caps, total = sizes * float(most_passes), float(sizes.sum())
    capped = pd.Series(False, index=sizes.index)
    while True:
        rest = total - caps[capped].sum()
        targets = caps.where(capped, weights * rest / max(weights[~capped].sum(), 1e-300))
        over = ~capped & (targets > caps)
        if not over.any():
            return targets
        capped |= over


def _draws(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard [shard, source]; a source's shards sum to its quota."""
    rng, left = np.random.default_rng(seed), quotas.astype(np.int64)
    drawn = np.zeros((shards, len(quotas)), np.int64)
    for shard in range(shards):
        slots = int(left.sum()) // (shards - shard)
        while slots:
            take = np.minimum(rng.multinomial(slots, left / left.sum()), left)
            drawn[shard] += take
            left -= take
            slots -= int(take.sum())
    return drawn


def _permuted(slot: pd.Series, blocks: pd.Series, key: pd.Series) -> pd.Series:
    """Block number of each slot: a keyed permutation of 0 to ``blocks`` - 1 per pass over the source.

    Four Feistel rounds permute the numbers of the next even count of bits;
    numbers beyond the last block are permuted again until they fall below it.
    """
    n = blocks.to_numpy(np.uint64)
    value, passes = slot.to_numpy(np.uint64) % n, slot.to_numpy(np.uint64) // n
    keys = mix(key.to_numpy(np.int64).view(np.uint64) + passes)
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n.astype(float), 2))) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(n))
    while len(todo):
        k, h, m = keys[todo], half[todo], mask[todo]
        left, right = value[todo] >> h, value[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right ^ mix(k + np.uint64(turn))) & m)
        value[todo] = (left << h) | right
        todo = todo[value[todo] >= n[todo]]
    return pd.Series(value.astype(np.int64))


def pack(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with ``size`` (its words) and ``start`` (its first word's place in the source's stream).

    Streams run in the order of a hash of doc_id. A source's running total is
    taken within ranges of that hash, whose totals are summed first, so a
    source with many rows is spread over many tasks.
    """
    order = F.xxhash64("doc_id", "size")
    ranged = docs.withColumn("_order", order).withColumn("_range", F.shiftright("_order", 64 - 12))
    within = Window.partitionBy("source", "_range").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("source", "_range").agg(F.sum("size").alias("_words")).withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    ranges = ranges.select(F.col("source").alias("_source"), F.col("_range").alias("_of"), "_before")
    placed = ranged.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (
        placed.join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of")))
        .withColumn("start", F.col("_before") + F.col("_within"))
        .drop("_order", "_range", "_source", "_of", "_words", "_before", "_within")
    )


def plan_sources(sized: DataFrame, weights=None, block_words: int = BLOCK_WORDS) -> pd.DataFrame:
    """One row per source: size, weight, target, block length, blocks and quota (blocks to draw).

    Blocks of a source have one length: ``block_words``, or in a small source
    a hundredth of it, so that what it gives comes near its target.

    Sources are in order of their code points, null last. ``weights`` is a
    function of that order's index; by default 1, 2, 3, repeating.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    sources = sources.sort_values("source", key=lambda s: s.map(lambda x: (x is None, x or ""))).reset_index(drop=True)
    weight = weights or (lambda k: 1 + k % 3)
    sources["weight"] = [float(weight(k)) for k in sources.index]
    sources["target"] = target_words(sources["source_size"], sources["weight"])
    sources["length"] = (sources["source_size"] // 100).clip(1, block_words)
    sources["blocks"] = -(-sources["source_size"] // sources["length"])
    per_word = sources["blocks"] / sources["source_size"].clip(lower=1)
    sources["quota"] = np.minimum((sources["target"] * per_word).round(), MOST_PASSES * sources["blocks"]).astype(np.int64)
    return sources


def draw_slots(spark, sources: pd.DataFrame, shards: int | None = None, seed: int = 20) -> DataFrame:
    """The mixture's slots: shard, source, slot (a number in the source) and block, one row each.

    By default there are ``SHARDS`` shards, or more where they would have over ``SHARD_SLOTS`` slots.
    """
    shards = shards or max(SHARDS, int(sources["quota"].sum()) // SHARD_SLOTS)
    drawn = _draws(sources["quota"].to_numpy(), shards, seed)
    first = np.cumsum(drawn, axis=0) - drawn
    shard, source = np.nonzero(drawn)
    runs = pd.DataFrame({"shard": shard, "source": sources["source"].to_numpy(object)[source], "first": first[shard, source], "n": drawn[shard, source], "blocks": sources["blocks"].to_numpy()[source]})
    schema = "shard long, source string, first long, n long, blocks long"
    runs = spark.createDataFrame(runs, schema) if len(runs) else spark.createDataFrame([], schema)
    permuted = F.pandas_udf(_permuted, "long")
    return (
        runs.withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
        .select("shard", "source", "slot", permuted("slot", "blocks", F.xxhash64("source", F.lit(seed))).alias("block"))
    )


def _with_length(packed: DataFrame, sources: pd.DataFrame) -> DataFrame:
    """``packed`` with the ``length`` of its source's blocks."""
    lengths = packed.sparkSession.createDataFrame([(s, int(n)) for s, n in zip(sources["source"], sources["length"])], "_source string, length long")
    return packed.join(F.broadcast(lengths), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _pieces(packed: DataFrame) -> DataFrame:
    """One row for each block of ``length`` words that a document's words lie in: ``block``, and ``skip`` and ``words`` in the document."""
    last = F.col("start") + F.col("size") - 1
    return (
        packed.filter("size > 0")
        .withColumn("block", F.explode(F.sequence(F.expr("start div length"), F.floor(last / F.col("length")))))
        .withColumn("skip", F.greatest(F.col("block") * F.col("length") - F.col("start"), F.lit(0)))
        .withColumn("words", F.least((F.col("block") + 1) * F.col("length") - F.col("start"), F.col("size")) - F.col("skip"))
    )


def words_taken(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mixture takes.

    One row per row of ``docs`` (doc_id, text, source): doc_id, size in words,
    source_size and target of its source, and taken, its words in the mixture
    with repeats. A null source is a source; a source without words has target
    0; texts without words are taken 0 times. No document is taken more than
    three times.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = plan_sources(sized, block_words=block_words)
    slots = draw_slots(docs.sparkSession, sources)
    times = slots.groupBy("source", "block").agg(F.count("*").alias("times")).select(F.col("source").alias("_source"), F.col("block").alias("_block"), "times")
    taken = (
        _pieces(_with_length(pack(sized), sources))
        .join(times, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
        .groupBy("source", "start", "doc_id", "size")
        .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"))
        .select("doc_id", "source", "size", "taken")
        .unionByName(sized.filter("size = 0").withColumn("taken", F.lit(0).cast("long")))
    )
    table = docs.sparkSession.createDataFrame(
        sources[["source", "source_size", "target"]].rename(columns={"source": "_source"}), "_source string, source_size long, target double"
    ) if len(sources) else docs.sparkSession.createDataFrame([], "_source string, source_size long, target double")
    return taken.join(table, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "size", "source_size", "target", "taken")


def mixture(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixed text: one row per document part in a slot.

    Columns: shard, source, slot, block, start (the part's place in the
    source's stream), doc_id and text. Parts of a slot in order of ``start``
    make up its block. Texts keep their white space; texts without words are
    left out, as they fill no block.
    """
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    sources = plan_sources(sized, block_words=block_words)
    slots = draw_slots(docs.sparkSession, sources)

    def cut(start: int, length: int, text: str) -> list[tuple[int, int, str]]:
        begins = [m.start() for m in re.finditer(WORD, text)]
        cuts = range(length - start % length, len(begins), length)
        edges, places = [0, *(begins[k] for k in cuts), len(text)], [start, *(start + k for k in cuts)]
        return [(place // length, place, text[a:b]) for place, a, b in zip(places, edges, edges[1:])]

    placed = _with_length(pack(sized.filter("size > 0")), sources).withColumn("text", F.concat_ws(":", "start", "length", "text"))
    cut_all = lambda texts: [(cut(int(start), int(length), text),) for start, length, text in (t.split(":", 2) for t in texts)]
    parts = from_texts(placed, cut_all, "parts array<struct<_block:long,start:long,text:string>>", ("source", "doc_id"))
    parts = parts.select(F.col("source").alias("_source"), "doc_id", F.inline("parts"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return slots.join(parts, same).select("shard", "source", "slot", "block", "start", "doc_id", "text")
