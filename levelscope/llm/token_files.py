"""Token-id output: a corpus as compressed token ids that can be decoded in parallel.

Documents are laid out in ascending ``doc_id`` order, or as they come. A file holds *segments*,
one per row: the ids and token counts of its documents, one table of token
frequencies, and blocks of ids coded with that shared table (range asymmetric
numeral coding, see ``range_coder``). Every block has a checksum and
checkpoints, so a reader can decode any segment, block or part of a block on
its own. The container is Parquet: it commits atomically, works on every store
Spark knows, and keeps segments splittable.

Defined cases: a null text counts as empty; an empty text is just the end id;
rows that share a ``doc_id`` stay separate documents, in the order of their
texts; an empty table gives a corpus without segments. Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelscope.llm.range_coder import Block, Decoder, FrequencyTable, encode
from levelscope.llm.tokenizing import word_tokenizer

#: A segment is closed once it has this many tokens; a block likewise. Both hold whole documents and whole blocks.
SEGMENT_TOKENS = 4_000_000
BLOCK_TOKENS = 1_000_000

SEGMENT_SCHEMA = """shard int, segment int, offset long, doc_ids array<long>, lengths array<long>, table binary,
    blocks array<struct<n_tokens: long, lanes: int, steps_per_checkpoint: int, crc32: long,
                        checkpoints: binary, payload: binary>>"""


def write_corpus(docs: DataFrame, path: str, tokenizer: str, end_id: int, by_id: bool = True) -> None:
    """Encodes every text, appends ``end_id`` to each document, and writes the corpus to ``path``.

    Without ``by_id``, the documents keep the order in which ``docs`` is stored,
    such as that of a shuffled mix, and are not moved between tasks.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if by_id:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, offset = TaskContext.get().partitionId(), 0, 0
        words, end = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        doc_ids: list[int] = []
        coded: list[bytes] = []
        size = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), words.encode(part["text"].to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield _segment(shard, number, offset, doc_ids, coded)
                        number, offset, size, doc_ids, coded = number + 1, offset + size, 0, [], []
        if doc_ids:
            yield _segment(shard, number, offset, doc_ids, coded)

    # Coded ids do not compress any further.
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def _segment(shard: int, number: int, offset: int, doc_ids: list[int], coded: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(coded), "<u4")
    table = FrequencyTable.of(ids)
    blocks = [vars(encode(ids[at: at + BLOCK_TOKENS], table)) for at in range(0, len(ids), BLOCK_TOKENS)]
    row = {"shard": shard, "segment": number, "offset": offset, "doc_ids": doc_ids,
           "lengths": [len(c) // 4 for c in coded], "table": table.to_bytes(), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], schema=_ARROW_SEGMENT)


_ARROW_SEGMENT = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("table", pa.binary()),
    ("blocks", pa.list_(pa.struct([
        ("n_tokens", pa.int64()), ("lanes", pa.int32()), ("steps_per_checkpoint", pa.int32()), ("crc32", pa.int64()),
        ("checkpoints", pa.binary()), ("payload", pa.binary()),
    ]))),
])


def read_segment(table: bytes, blocks: list[dict]) -> np.ndarray:
    """All token ids of one stored segment."""
    decoder = Decoder(FrequencyTable.from_bytes(table))
    return np.concatenate([decoder.block(Block(**block)) for block in blocks])


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decodes a corpus: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``, ``ids``.

    ``ids`` is left out without ``with_ids``; the checksum is that of the ids
    as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per shard: where its first document starts in the whole corpus.
    sizes = segments.groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    columns = "shard int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = read_segment(row["table"], row["blocks"])
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                parts = [ids[end - n: end] for end, n in zip(ends, lengths, strict=True)]
                frame = pd.DataFrame({
                    "shard": np.int32(row["shard"]), "doc_id": row["doc_ids"], "at": row["offset"] + ends - lengths,
                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(part.tobytes()) for part in parts],
                })
                out = pa.RecordBatch.from_pandas(frame, preserve_index=False)
                if with_ids:
                    out = out.append_column("ids", pa.array([part.astype(np.int64) for part in parts]))
                yield out

    found = segments.select("shard", "offset", "doc_ids", "lengths", "table", "blocks").mapInArrow(documents, columns)
    found = found.join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("at"))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids)
