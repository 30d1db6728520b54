"""Mixing the sources of a corpus to target weights.

The documents of every source are dealt at random into blocks of about equal
size. Blocks are drawn in random order, and all of them once before any a second
time, until the source's target is met; the last one is taken up to the document
at which the target is nearest. A splitting tree deals the drawn blocks out: the
shards are halved again and again, and at each halving a multivariate
hypergeometric draw decides how many blocks of every source go to either half. So
each shard gets a random, exact quota of every source, takes as many of its drawn
blocks, and shares none with another shard. Inside a shard the documents are in
random order.

Shards and blocks grow in number with the corpus and then in size. Only counts
per source come to the driver; a source that holds most rows is spread over as
many tasks as the others.

Defined cases: documents are taken whole; a null text counts as empty; a
document without words goes with its block; a null source is a source of its own,
after all others; rows that repeat a ``doc_id`` are documents of their own, but
are taken together; an empty table gives an empty mix. Reruns with the same seed
agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levelscope.llm.storage import stored

#: What separates words: space and ASCII 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in code-point order; ``share`` is the mix's size relative to the corpus."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    max_copies: int = 2
    shard_words: int = 20_000_000
    least_shards: int = 64
    most_shards: int = 65_536
    blocks_per_shard: int = 64
    seed: int = 20240501


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_copies: int) -> list[float]:
    """Words per source: ``total`` shared by weight, no source above ``max_copies`` times its size."""
    found = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= max_copies * sizes[i]}
        for i in full or open_:
            found[i] = float(max_copies * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(found[i] for i in full)
        open_ -= full
    return found


def split_quotas(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source every shard gets: one row per shard, as equal in size as possible."""
    rng = np.random.default_rng(seed)
    out = np.zeros((shards, len(blocks)), dtype=np.int64)
    total = int(sum(blocks))
    ends = [total * (k + 1) // shards for k in range(shards)]
    todo = [(0, shards, np.array(blocks, dtype=np.int64))]
    while todo:
        low, high, quota = todo.pop()
        if high - low == 1:
            out[low] = quota
            continue
        middle = (low + high) // 2
        room = ends[middle - 1] - (ends[low - 1] if low else 0)
        left = rng.multivariate_hypergeometric(quota, room, method="marginals")
        todo += [(low, middle, left), (middle, high, quota - left)]
    return out


def plan_mix(docs: DataFrame, carry: Sequence[str], settings: MixSettings = MixSettings()) -> DataFrame:
    """What the mix takes of each document.

    Returns ``doc`` (a struct of the ``carry`` columns), ``size`` (words),
    ``source_size``, ``target`` and ``copies``, an array of ``copy, shard, place``
    with an entry for every time the document is taken.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")
    order = F.xxhash64(F.lit(settings.seed), "doc_id").alias("order")
    sizes = stored(docs.select("source", size, order), "document-sizes")
    sources, n_shards = _sources(sizes, settings)
    blocks = _drawn_blocks(_in_blocks(sizes, sources), n_shards, settings)
    copy = F.struct("copy", "shard", "last")
    per_block = blocks.groupBy(F.col("source").alias("_source"), F.col("block").alias("_block")).agg(
        F.collect_list(copy).alias("drawn"))

    rows = _in_blocks(docs.select(F.struct(*carry).alias("doc"), "source", size, order), sources)
    taken = F.transform(
        F.filter("drawn", lambda c: F.col("order") <= c["last"]),
        lambda c: F.struct(c["copy"].alias("copy"), c["shard"].alias("shard"),
                           F.xxhash64(F.lit(settings.seed + 1), "order", c["copy"]).alias("place")))
    none = F.array().cast("array<struct<copy: int, shard: int, place: bigint>>")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return rows.join(per_block, same, "left").select(
        "doc", "size", "source_size", "target", F.coalesce(taken, none).alias("copies"))


def _sources(sizes: DataFrame, settings: MixSettings) -> tuple[DataFrame, int]:
    """Size, target and number of blocks of every source, and the number of shards."""
    found = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    words = [r["size"] for r in found]
    weights = [settings.weights[i % len(settings.weights)] for i in range(len(found))]
    aims = targets(words, weights, settings.share * sum(words), settings.max_copies)
    n_shards = min(settings.most_shards, max(settings.least_shards, math.ceil(sum(aims) / settings.shard_words)))
    block_words = max(1, math.ceil(sum(words) / (n_shards * settings.blocks_per_shard)))
    rows = [(r.source, n, aim, max(1, math.ceil(n / block_words))) for r, n, aim in zip(found, words, aims, strict=True)]
    schema = "of_source string, source_size long, target double, n_blocks long"
    return sizes.sparkSession.createDataFrame(rows, schema), n_shards


def _in_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with what is known of their source and the ``block`` that they are dealt into."""
    known = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    return known.withColumn("block", F.pmod("order", "n_blocks"))


def _drawn_blocks(sizes: DataFrame, n_shards: int, settings: MixSettings) -> DataFrame:
    """``source, block, copy, shard`` of every block drawn, and ``last``, the order of its last document taken."""
    stream = Window.partitionBy("source").orderBy("copy", F.xxhash64(F.lit(settings.seed), "copy", "block"), "block")
    before = F.coalesce(F.sum("words").over(stream.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = stored(
        sizes.groupBy("source", "target", "block").agg(F.sum("size").alias("words"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(settings.max_copies - 1))).alias("copy"))
        .select("*", (F.col("target") - before).alias("room"), (F.row_number().over(stream) - 1).alias("number"))
        .where("room > 0"), "drawn-blocks")

    counts = drawn.groupBy("source").count().collect()
    counts.sort(key=lambda r: (r.source is None, r.source or ""))
    ends = split_quotas([r["count"] for r in counts], n_shards, settings.seed).cumsum(axis=0)
    quotas = sizes.sparkSession.createDataFrame(
        [(r.source, [0, *ends[:, i].tolist()]) for i, r in enumerate(counts)], "of_source string, ends array<long>")
    shard = F.transform(F.slice("ends", 2, n_shards), lambda end, k: F.struct(
        k.alias("shard"), F.element_at("ends", k + 1).alias("start"), end.alias("end")))
    shares = quotas.select("of_source", F.inline(shard)).where("start < end").select(
        "of_source", "shard", F.explode(F.sequence(F.col("start"), F.col("end") - 1)).alias("of_number"))

    # Only the block in which a source meets its target is taken in part.
    cut = drawn.where("words > room").select(
        F.col("source").alias("cut_source"), F.col("block").alias("cut_block"), F.col("copy").alias("cut_copy"), "room")
    within = Window.partitionBy("cut_source").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    lasts = (
        sizes.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")))
        .withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .groupBy("cut_source", "cut_block", "cut_copy")
        .agg(F.max(F.when(F.col("start") + F.col("size") / 2 < F.col("room"), F.col("order"))).alias("cut_last"))
    )
    here = (F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block"))
            & (F.col("copy") == F.col("cut_copy")))
    last = F.when(F.col("words") <= F.col("room"), F.lit(2**63 - 1)).otherwise(F.coalesce("cut_last", F.lit(-(2**63))))
    return (
        drawn.join(shares, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("number") == F.col("of_number")))
        .join(F.broadcast(lasts), here, "left")
        .select("source", "block", "copy", "shard", last.alias("last"))
    )


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, ordered at random within each shard."""
    taken = plan_mix(docs, docs.columns, settings).select("doc", F.inline("copies"))
    return taken.repartition("shard").sortWithinPartitions("shard", "place").select("doc.*")
