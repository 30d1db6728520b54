"""Finding benchmark items that leaked into a corpus.

Documents are compared with the items in windows of the items' own sizes,
counted in shingles of five words. A window gets a SimHash fingerprint, and
fingerprints are matched through a multi-index: if two of them differ in at most
``RADIUS`` bits, at least one of their ``RADIUS + 1`` blocks is equal, so an
equi-join on blocks finds every such pair. The pairs found are verified by the
weighted similarity of their shingles.

Only windows that share a shingle with an item can pass that verification.
Their places are found first, by one join of all documents' shingles with the
items' shingles, so fingerprints are made only there. Everything is Spark
functions; the items' side is broadcast only if it is small.

Defined cases: upper and lower case are equal, and everything but letters and
digits only separates words; null and empty texts have no leaks; an item of
fewer than five words is too common to search for; repeated items are each
reported; rows that repeat a ``doc_id`` are searched each, and their leaks
reported once; empty tables give no rows. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelscope.llm.shingles import with_shingles
from levelscope.llm.storage import stored
from levelscope.operators.relational import broadcast_if_small

#: Fingerprints of 64 bits may differ in this many bits; texts 80 % alike differ in about 10.
RADIUS = 15
_BLOCK_BITS = 64 // (RADIUS + 1)


def _fingerprint(shingles: str) -> Column:
    """SimHash: bit ``b`` is set if more than half of the shingles' hashes have it."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
        2 * aggregate({shingles}, 0L, (n, s) -> n + (shiftrightunsigned(s, b) & 1L)) > size({shingles}),
        shiftleft(1L, b), 0L))""")


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks, so that equal elements at equal places mean equal blocks."""
    return F.expr(f"transform(sequence(0, {RADIUS}), k -> shiftrightunsigned({fingerprint}, k * {_BLOCK_BITS}) "
                  f"& {(1 << _BLOCK_BITS) - 1}L)")


def _searched_items(items: DataFrame) -> DataFrame:
    """Items with their shingles, shingle weights, size and fingerprint."""
    rows = stored(with_shingles(items.select("item_id", "text")).drop("text"), "item-shingles")
    rows = rows.where(F.size("shingles") > 0).select(
        "item_id", "shingles", F.size("shingles").alias("size"), _fingerprint("shingles").alias("item_print"))
    # A shingle that several different items share says less about each of them.
    each = rows.select("item_id", "size", "item_print", F.explode(F.array_distinct("shingles")).alias("shingle"))
    different = rows.select("shingles").distinct().select(F.explode(F.array_distinct("shingles")).alias("shingle"))
    shared = different.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = each.join(shared, "shingle").groupBy("item_id", "size", "item_print").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("weighted"))
    return rows.select("item_id", "shingles", "size", "item_print").join(weighted, ["item_id", "size", "item_print"])


def find_leaks(docs: DataFrame, items: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """One row per leak: ``doc_id, item_id, similarity, first_shingle, shingles``.

    ``first_shingle`` is where the most similar window starts, in words of the document.
    """
    items = stored(_searched_items(items), "benchmark-items")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("text is not null")

    # Where an item's shingle stands in a document, the item's window would start so many shingles earlier.
    places = items.select("size", F.posexplode("shingles").alias("item_at", "shingle")).distinct()
    found = (
        with_shingles(texts).select("doc_id", "text_key", F.posexplode_outer("shingles").alias("at", "shingle"))
        .join(broadcast_if_small(places), "shingle")
        .select("doc_id", "text_key", F.greatest(F.lit(0), F.col("at") - F.col("item_at")).alias("start"), "size")
        .distinct()
    )
    found = stored(found, "window-places")

    holders = found.select("doc_id", "text_key").distinct()
    windows = (
        with_shingles(texts.join(broadcast_if_small(holders), ["doc_id", "text_key"], "left_semi"))
        .drop("text").join(found, ["doc_id", "text_key"])
        .select("doc_id", "start", "size", F.slice("shingles", F.col("start") + 1, F.col("size")).alias("window"))
    )
    windows = stored(windows.withColumn("print", _fingerprint("window")), "windows")
    keys = windows.select("*", F.posexplode(_blocks("print")).alias("block", "value"))
    item_keys = items.drop("shingles").select("*", F.posexplode(_blocks("item_print")).alias("block", "value"))
    pairs = keys.join(broadcast_if_small(item_keys), ["size", "block", "value"])
    # A pair meets in each equal block; it counts in the first.
    pairs = pairs.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).where(
        F.array_position(F.zip_with(_blocks("print"), _blocks("item_print"), lambda a, b: a == b), True)
        == F.col("block") + 1)

    add = lambda total, x: total + x["weight"]
    zero = F.lit(0).cast("double")
    shared = F.aggregate(F.filter("weighted", lambda x: F.array_contains("window", x["shingle"])), zero, add)
    other = F.size(F.array_except("window", F.transform("weighted", lambda x: x["shingle"])))
    # A shingle that the item does not have weighs as much as the item's mean one.
    whole = F.aggregate("weighted", zero, add)
    similarity = shared / (whole + other * whole / F.size("weighted"))
    return (
        pairs.select("doc_id", "item_id", "start", "size", similarity.alias("similarity"))
        .where(F.col("similarity") >= least_similarity)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size")).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_shingle"),
                F.col("best.size").alias("shingles"))
    )


def without_leaks(docs: DataFrame, items: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The documents in which no benchmark item was found."""
    leaked = stored(find_leaks(docs, items, least_similarity).select("doc_id").distinct(), "leaked")
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(*docs.columns)
