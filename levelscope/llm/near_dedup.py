"""Near-duplicate documents by Order MinHash and banded alignment.

A document is the sequence of its shingles (five words in a row), each labelled
with how often it occurred before, so that all are different. One sketch picks
the few shingles with the least hashes and keeps them in text order; two
documents share it with a probability that falls with their edit distance, not
just with the set of their shingles. Documents that share a sketch are
candidates; they are linked if the longest common subsequence of their shingles,
searched in the band that a similar pair cannot leave, covers enough words of both.
Connected documents form a class.

Equal sequences are one text from the start. In a bucket of texts that share a
sketch some texts are pivots, which are compared with all others of the bucket
that are not in their class yet. The first pivot is the text that shares most
sketches, since the original of many copies is like all of them while the copies
may be unlike each other. Texts of buckets that still hold several classes then
meet in buckets of their rarest shingles, which no similar pair can miss, and more
pivots follow until the rest of each bucket is one class. So in the end every two
similar texts that share a sketch are connected, while a large group of copies
costs about one comparison per text. Texts come in length classes, since texts of
very different length cannot be similar.

Defined cases: case and punctuation do not count; a text of one to four words is
one shingle; a text without words (or null) is a class of its own; rows that
repeat a ``doc_id`` share a class; an empty table gives no rows. Columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levelscope.llm.components import components
from levelscope.llm.shingles import SHINGLE_WORDS, with_shingles
from levelscope.llm.storage import stored
from levelscope.operators.relational import broadcast_if_small

SIMILARITY = 0.8
#: Sketches per document and shingles per sketch: texts 80 % alike share one with a probability above 0.999.
SKETCHES = 16
SKETCH_SHINGLES = 4
#: Each round takes so many times more pivots per bucket than the one before. New buckets start with one.
PIVOT_GROWTH = 8
_RNG = np.random.default_rng(7)
_SEEDS = _RNG.integers(1, 2**63, (2, SKETCHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled(shingles: np.ndarray) -> np.ndarray:
    """The shingles mixed with how often each has occurred before, which makes them distinct."""
    order = np.argsort(shingles, kind="stable")
    in_order = shingles[order]
    new = np.append(True, in_order[1:] != in_order[:-1])
    if new.all():
        return shingles
    place = np.arange(len(shingles))
    earlier = place - np.maximum.accumulate(np.where(new, place, 0))
    out = np.empty_like(shingles)
    out[order] = in_order + earlier.astype(shingles.dtype) * shingles.dtype.type(0x9E3779B1)
    return out


def sketches(shingles: np.ndarray) -> np.ndarray:
    """One value per sketch, for a sequence of labelled shingles."""
    out = np.zeros(SKETCHES, np.uint64)
    some = min(SKETCH_SHINGLES, len(shingles))
    together = max(1, min(SKETCHES, 1_000_000 // max(1, len(shingles))))
    for first in range(0, SKETCHES, together):
        xor, times = _SEEDS[:, first: first + together, None]
        hashes = (shingles ^ xor) * times
        least = np.sort(np.argpartition(hashes, some - 1, axis=1)[:, :some], axis=1)
        value = np.zeros(len(hashes), np.uint64)
        for k in range(some):
            value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + shingles[least[:, k]]
        out[first: first + together] = value
    return out


def _rising(places: np.ndarray) -> np.ndarray:
    """Indices of a longest rising subsequence."""
    if (places[1:] > places[:-1]).all():
        return np.arange(len(places))
    ends: list[int] = []  # of the best rising runs, by length
    at: list[int] = []
    before = np.full(len(places), -1)
    for i, place in enumerate(places.tolist()):
        found = bisect_left(ends, place)
        before[i] = at[found - 1] if found else -1
        ends[found: found + 1], at[found: found + 1] = [place], [i]
    best = [at[-1]]
    while before[best[-1]] >= 0:
        best.append(before[best[-1]])
    return np.array(best[::-1])


def alignment(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words in the common runs of two shingle sequences, relative to all words that either text has.

    Runs follow one another in the same order in both texts, and a changed word
    costs itself alone, not all shingles that hold it. Only places that a pair of
    similarity ``least`` can align are considered, so a lower result may be too low.
    """
    a, b = labelled(a), labelled(b)
    extra = SHINGLE_WORDS - 1
    words = len(a) + len(b) + 2 * extra
    band = math.floor(words * (1 - least) / (1 + least))
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    places = order[at]
    matched = np.flatnonzero((b[places] == a) & (np.abs(places - np.arange(len(a))) <= band))
    if not len(matched):
        return 0.0
    matched = matched[_rising(places[matched])]
    # Each shingle adds the words that the one before does not cover, in whichever text it adds fewer.
    steps = np.minimum(np.diff(matched), np.diff(places[matched]))
    common = SHINGLE_WORDS + int(np.minimum(steps, SHINGLE_WORDS).sum())
    return common / (words - common)


def _sketched(docs: DataFrame) -> DataFrame:
    """Per document with words: a hash of its sequence, its length and its sketches."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["shingles"]
            values, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            parts = np.split(values, ends[:-1])
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "sequence": pa.array([hashlib.blake2b(p.tobytes(), digest_size=16).digest() for p in parts]),
                "length": pa.array(map(len, parts), pa.int32()),
                "sketches": pa.array([sketches(labelled(p)).view(np.int64) for p in parts], pa.list_(pa.int64())),
            })

    shingled = with_shingles(docs, short_texts=True).select("doc_id", "shingles").where("size(shingles) > 0")
    return shingled.mapInArrow(rows, "doc_id long, sequence binary, length int, sketches array<long>")


def _similar(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose documents align well enough."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    hashes = F.transform("shingles", lambda x: x.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    sequences = stored(
        with_shingles(docs.join(broadcast_if_small(wanted), "doc_id", "left_semi"), short_texts=True)
        .select("doc_id", hashes.alias("hashes")), "sequences")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [(batch[c].flatten().to_numpy().view(np.uint32),
                     np.append(0, np.cumsum(batch[c].value_lengths().to_numpy()))) for c in ("left", "right")]
            good = [alignment(*(values[ends[i]: ends[i + 1]] for values, ends in both), least) >= least
                    for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return stored(
        pairs.join(sequences.toDF("a", "left"), "a").join(sequences.toDF("b", "right"), "b")
        .select("a", "b", "left", "right").mapInArrow(rows, "a long, b long"), "similar")


def _shared_buckets(texts: DataFrame, least: float) -> DataFrame:
    """``bucket, text, length`` of all texts that share a bucket.

    ``shared`` counts the texts that a text meets in all its buckets; ``left`` is how
    many of its shingles it can have in common with a text that it meets here.
    """
    # Lengths whose ratio is at least ``least`` differ by one class at most, so the texts meet in one of two.
    size = F.floor(F.log("length") / -math.log(least))
    buckets = (
        texts.select("text", "length", size.alias("size"), F.posexplode("sketches").alias("k", "sketch"))
        .select("text", "length", F.explode(F.array("size", F.col("size") + 1)).alias("size"), "k", "sketch")
        .select(F.xxhash64("size", "k", "sketch").alias("bucket"), "text", "length")
    )
    sizes = stored(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    return buckets.join(sizes, "bucket").select(
        "bucket", "text", "length", F.sum("n").over(Window.partitionBy("text")).alias("shared"), F.col("length").alias("left"))


def _pivots(rows: DataFrame, number: int) -> DataFrame:
    """Pivots of each bucket that holds several classes: one hub, or about ``number`` texts.

    If no more than ``number`` texts lie outside the bucket's largest class, these
    are the pivots, and what remains after them is one class. ``settled_class``
    then names it: only its texts meet every pivot, the others meet each other once.
    """
    classes = rows.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    mixed = stored(
        classes.groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("most"), F.sum("n").alias("texts"),
                                      F.count("*").alias("classes")).where("classes > 1"), "mixed-buckets")
    of_largest = F.col("class") == F.col("most.class")
    few = (F.col("texts") - F.col("most.n") <= number) & F.lit(number > 1)
    if number == 1:
        candidate, group = F.lit(True), F.lit(0).cast("long")
    else:
        # Otherwise they come from the largest class, since the other texts, which they are compared with, are fewer.
        candidate = F.when(few, ~of_largest).otherwise(of_largest | (F.col("most.n") == 1))
        group = F.when(few, F.col("text")).otherwise(F.pmod(F.xxhash64("text"), F.lit(number)))
    return (
        rows.join(mixed, "bucket").where(candidate)
        .groupBy("bucket", group.alias("group"))
        .agg(F.max(F.struct("shared", "text", "length", "left", "class")).alias("pivot"),
             F.max(F.when(few, F.col("most.class"))).alias("settled_class"))
        .select("bucket", F.col("pivot.text").alias("pivot"), F.col("pivot.length").alias("pivot_length"),
                F.col("pivot.left").alias("pivot_left"), F.col("pivot.class").alias("pivot_class"), "settled_class")
    )


def _by_rare_shingles(rows: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The texts of buckets that hold several classes, in new buckets: one for each of a text's rarest shingles.

    A text similar to another has at most a share of ``1 - least`` of its
    shingles for itself, so if it brings one more, in an order that holds for all
    texts, the two meet. Texts that only have a common passage do not. Where two
    texts meet first, all they have in common comes from there on in that order.
    """
    mixed = stored(rows.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                   .where("low != high").select("bucket"), "mixed-buckets")
    texts = stored(rows.join(mixed, "bucket").select("text", "length", "shared", "class").distinct(), "open-texts")

    def distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [labelled(x.values.to_numpy().view(np.uint64)).view(np.int64) for x in batch["shingles"]]
            yield pa.record_batch({"text": batch["text"], "shingles": pa.array(lists, pa.list_(pa.int64()))})

    shingled = with_shingles(docs.join(texts.select(F.col("text").alias("doc_id")), "doc_id", "left_semi"), short_texts=True)
    each = stored(
        shingled.where("size(shingles) > 0").select(F.col("doc_id").alias("text"), "shingles")
        .mapInArrow(distinct_shingles, "text long, shingles array<long>")
        .select("text", F.xxhash64("shingles").alias("sequence"), F.size("shingles").alias("size"),
                F.explode("shingles").alias("bucket")), "open-shingles")
    several = stored(each.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared-shingles")
    order = Window.partitionBy("text", "sequence").orderBy(F.coalesce("n", F.lit(1)), "bucket")
    rarest = each.join(several, "bucket", "left").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= F.col("size") - F.ceil(F.col("size") * least - 1e-6) + 1)
    return rarest.where("n > 1").select("bucket", "text", (F.col("size") - F.col("rank") + 1).alias("left")).join(texts, "text")


def _classes(texts: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """``text, root`` of all texts that are connected to a lesser one."""
    rows = stored(_shared_buckets(texts, least).withColumn("class", F.col("text")), "buckets")
    nothing = docs.sparkSession.createDataFrame([], "a long, b long")
    roots, compared, number, sketched = nothing, nothing, 1, True
    while True:
        pivots = stored(_pivots(rows, number), "pivots")
        if pivots.isEmpty():
            return roots.toDF("text", "root")
        # A hub meets all texts of a similar length, later pivots those that can share enough shingles.
        common = F.least("length", "pivot_length") if number == 1 else F.least("left", "pivot_left")
        alike = common / (F.col("length") + F.col("pivot_length") - common) >= least
        first = F.col("settled_class").isNull() | (F.col("class") == F.col("settled_class")) | (F.col("text") < F.col("pivot"))
        pairs = rows.join(pivots, "bucket").where((F.col("class") != F.col("pivot_class")) & first & alike).select(
            F.least("text", "pivot").alias("a"), F.greatest("text", "pivot").alias("b")).distinct()
        pairs = stored(pairs.join(compared, ["a", "b"], "left_anti"), "candidates")
        compared = compared.union(pairs)
        links = _similar(pairs, docs, least)
        if not links.isEmpty():
            roots = components(roots.toDF("a", "b").union(links))
        left = rows.join(pivots.select("bucket", F.col("pivot").alias("text")), ["bucket", "text"], "left_anti")
        rows = stored(left.drop("class").join(roots.toDF("text", "root"), "text", "left").select(
            "bucket", "text", "length", "shared", "left", F.coalesce("root", "text").alias("class")), "buckets")
        if sketched:
            rows, sketched = stored(_by_rare_shingles(rows, docs, least), "buckets"), False
        else:
            number *= PIVOT_GROWTH


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the least ``doc_id`` of the document's class, for every document."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(_sketched(docs), "sketches")
    texts = stored(
        sketched.groupBy("sequence").agg(F.min("doc_id").alias("text"), F.first("length").alias("length"),
                                         F.first("sketches").alias("sketches")), "texts")

    classes = stored(texts.join(_classes(texts, docs, least), "text", "left").select(
        "sequence", F.coalesce("root", "text").alias("class_id")), "classes")
    found = docs.select("doc_id").join(sketched.select("doc_id", "sequence"), "doc_id", "left")
    return found.join(classes, "sequence", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).distinct()


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns: the one with the least ``doc_id``."""
    copies = stored(near_duplicates(docs, least).where("doc_id != class_id").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)
