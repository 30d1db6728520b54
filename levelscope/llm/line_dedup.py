"""Removing passages of several lines that repeat across a corpus.

Every two lines in a row are looked up in the whole corpus. Of those that are
equal byte for byte, the first in the corpus (by ``doc_id``, then by place) stays
and the others are removed. All line pairs of a repeated passage repeat, so it
goes from its first line to its last, whatever stands around it. Single lines
stay, however often they occur. A line that also belongs to the first occurrence
of a repeated pair stays, so every passage is still in the corpus.

Defined cases: a null text stays null, an empty one empty; blank lines between
two lines belong to the pair and go with it, but do not make a passage of a
single line; rows that repeat a ``doc_id`` with equal text keep or lose the same
lines; an empty table gives no rows. Columns other than ``doc_id`` and ``text``
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.llm.chunk_digests import chunk_digest, verified_digest_bytes
from levelscope.llm.storage import stored

#: Numbers of 64 marks each that tell which documents may lose lines; they take a few MB however large the corpus is.
MARK_NUMBERS = 2**18


def _line_pairs(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Places of every line that is not blank and of the next such line."""
    return pairwise(i for i, line in enumerate(lines) if line.strip())


def with_marks(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Adds ``marked`` to ``docs``: true if the ``doc_id`` is in ``found``, and for few others, whose ids share a mark.

    Only the marks reach every task, so documents are told apart where they are read, without a shuffle of their texts.
    The more ids there are for the marks, the more others are marked too.
    """
    hashed = F.xxhash64("doc_id")
    number, mark = F.pmod(hashed, F.lit(MARK_NUMBERS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    marks = (found.select(number.alias("mark_number"), mark.alias("mark"))
             .groupBy("mark_number").agg(F.expr("bit_or(shiftleft(1L, mark))").alias("marks")))
    return (docs.withColumn("mark_number", number).join(F.broadcast(marks), "mark_number", "left")
            .withColumn("marked", F.coalesce(F.getbit("marks", mark) == 1, F.lit(False))).drop("mark_number", "marks"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, and ``removed_lines`` of every document."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    # Lines with different digests differ, so the digests of its lines stand for a pair's bytes.
    digest_bytes = verified_digest_bytes(docs, lambda text: [line.encode() for line in text.split("\n")])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                doc_ids, keys, at, ends, pairs = [], [], [], [], []
                for row in batch.slice(start, 256).to_pylist():
                    lines = (row["text"] or "").split("\n")
                    digests = [chunk_digest(line.encode(), digest_bytes) for line in lines]
                    for i, j in _line_pairs(lines):
                        doc_ids.append(row["doc_id"])
                        keys.append(row["text_key"])
                        at.append(i)
                        ends.append(j)
                        pairs.append(b"".join(digests[i: j + 1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(at, pa.int32()),
                     pa.array(ends, pa.int32()), pa.array(pairs, pa.binary())],
                    names=["doc_id", "text_key", "at", "end", "pair"])

    pairs = stored(docs.mapInArrow(places, "doc_id long, text_key long, at int, end int, pair binary"), "line-pairs")
    firsts = stored(pairs.groupBy("pair").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("pair", "first"), "repeated-pairs")
    stays = F.struct("doc_id", "at") == F.col("first")
    repeated = stored(
        pairs.join(firsts, "pair").groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("at", "end", stays.alias("stays"))).alias("places"))
        .where(F.exists("places", lambda place: ~place["stays"])), "removed")

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, found in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                gone, kept = set(), set()
                for place in found or ():
                    (kept if place["stays"] else gone).update(range(place["at"], place["end"] + 1))
                gone -= kept
                texts.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
                removed.append(len(gone))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()),
                                              pa.array(removed, pa.int32())], names=["doc_id", "text", "removed_lines"])

    marked = with_marks(docs, repeated)
    searched = marked.where("marked").join(repeated, ["doc_id", "text_key"], "left").select(
        "doc_id", "text", "places").mapInArrow(shortened, "doc_id long, text string, removed_lines int")
    return searched.union(marked.where("not marked").select("doc_id", "text", F.lit(0)))
