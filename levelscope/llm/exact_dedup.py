"""Exact de-duplication by chunk recipes.

Each text, without its white space, is cut where a hash of the last eight
bytes says so, which puts the cuts of equal passages at equal places. A chunk
gets a digest as its identifier, and the identifiers are verified: every
distinct chunk travels once, and if two different chunks share a digest, all
texts are identified anew by longer digests. Texts are then equal exactly when
their ordered identifier lists are, so long documents are never shuffled or
compared whole.

Defined cases: a null text counts as empty; all texts without a character that
counts are equal; of equal texts the one with the most code points stays, then
the smallest ``doc_id``; rows that repeat a ``doc_id`` with equal text share its
decision; an empty table gives no rows. Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.llm.chunk_digests import chunk_digest, verified_digest_bytes
from levelscope.llm.storage import stored

#: Characters that do not count when texts are compared: space and ASCII 9 to 13.
IGNORED = b" \t\n\x0b\x0c\r"
#: A cut comes every 2**CUT_BITS bytes on average and never closer than LEAST_CHUNK bytes to the last one.
CUT_BITS = 10
LEAST_CHUNK = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(data: bytes) -> list[bytes]:
    """``data`` cut at content-defined places; empty data has no chunks."""
    if len(data) <= LEAST_CHUNK:
        return [data] if data else []
    windows = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    cuts, last = [0], 0
    for cut in (np.flatnonzero(windows * _MULTIPLIER >> np.uint64(64 - CUT_BITS) == 0) + 8).tolist():
        if cut - last >= LEAST_CHUNK and cut < len(data):
            cuts.append(cut)
            last = cut
    return [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)]


def _counted(text: str) -> bytes:
    """The part of a text that counts, in UTF-8."""
    return text.encode().translate(None, IGNORED)


def _recipes(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """Per document: its length in code points, the hash of what counts of its text, and its identifier list."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            data = [_counted(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(d).hexdigest() for d in data], pa.string()),
                pa.array([b"".join(chunk_digest(c, digest_bytes) for c in chunks(d)) for d in data], pa.binary()),
            ], names=["doc_id", "n_code_points", "text_sha256", "recipe"])

    return docs.mapInArrow(rows, "doc_id long, n_code_points long, text_sha256 string, recipe binary")


def find_copies(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the document that stays of those with an equal text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest_bytes = verified_digest_bytes(docs, lambda text: chunks(_counted(text)), digest_bytes)
    recipes = stored(_recipes(docs, digest_bytes), "recipes")
    groups = stored(
        recipes.groupBy("recipe")
        .agg(F.count("*").alias("group_size"),
             F.max(F.struct("n_code_points", (-F.col("doc_id")).alias("order"))).alias("first"))
        .where("group_size > 1")
        .select("recipe", "group_size", (-F.col("first.order")).alias("keep_id")),
        "copies",
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"), "text_sha256")
