"""Digests as identifiers of chunks of text, verified by comparing the chunks' bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def chunk_digest(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def verified_digest_bytes(docs: DataFrame, chunks: Callable[[str], list[bytes]], digest_bytes: int = 16) -> int:
    """The digest length, from ``digest_bytes`` up, at which no two different chunks of any text share a digest.

    Every distinct chunk travels once, however often it occurs.
    """
    while not _shared(docs, chunks, digest_bytes).isEmpty():
        if digest_bytes == 64:
            raise ValueError("two different chunks share a 64-byte digest")
        digest_bytes = min(64, digest_bytes * 2)
    return digest_bytes


def _shared(docs: DataFrame, chunks: Callable[[str], list[bytes]], digest_bytes: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c for text in batch["text"].to_pylist() if text for c in chunks(text)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk_digest(c, digest_bytes) for c in found], pa.binary()), pa.array(found, pa.binary())],
                names=["digest", "chunk"])

    distinct = docs.select("text").mapInArrow(rows, "digest binary, chunk binary").distinct()
    return distinct.groupBy("digest").count().where("count > 1")
