"""SentencePiece encoding that keeps offsets, and decoding.

A text is normalised by the model's character map (see ``piece_normalizing``) and
split into words, which no piece reaches over. The sentencepiece library merges the
characters of each new word into pieces, without normalising them again; the ids of
words seen before are looked up. Each piece is then traced back to the span of bytes
of the original text that it comes from, also where the normaliser replaced, joined
or dropped characters. The ids are those that the library gives the whole text.

Defined cases: a null text counts as empty and has no pieces; a character without
a piece of its own becomes one piece per byte, each with the span of the whole
character; the space that the model puts before a text has an empty span; repeated
rows are all encoded; an empty table gives no rows. Other columns than the ones
named are dropped.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.llm.piece_normalizing import SPACE, Normalizer
from levelscope.llm.slices import text_slices


def _word_pattern(pieces: list[str]) -> str:
    """What no piece reaches over: plain words, single characters that pieces do not join, and what is between spaces.

    Spaces belong to what follows them. Rules that a vocabulary does not keep are left out.
    """
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return ".+"
    joined = set("".join(pieces))
    alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
    marks = re.escape(string.punctuation)
    letters_end = not any(re.search(f"[a-zA-Z][{marks}]", piece) for piece in pieces)
    return (f"{SPACE}*[a-zA-Z]+(?=[{SPACE}{marks}{alone}]|$)|" * letters_end
            + f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|[{alone}]" * bool(alone))


class PieceEncoder:
    """Encodes texts with a model that has a piece for every byte."""

    #: Words whose ids are kept per Python worker (about 120 MB); rarer ones are merged each time.
    KEPT_WORDS = 700_000

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = ModelProto.SentencePiece
        if not model.trainer_spec.byte_fallback:
            raise ValueError("the model has no pieces for single bytes")
        if any(piece.type == kinds.USER_DEFINED for piece in model.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.normalize = Normalizer(model.normalizer_spec)
        self._word = re.compile(
            _word_pattern([p.piece for p in model.pieces if p.type == kinds.NORMAL and len(p.piece) > 1]), re.DOTALL)
        self._bytes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        # Words come normalised.
        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
        self._merge = SentencePieceProcessor(model_proto=model.SerializeToString()).encode
        self._kept: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text the ids of its pieces, and where each begins and ends in the text's UTF-8 bytes."""
        sources = [self.normalize(text) for text in texts]
        words = [self._word.findall(source.text) for source in sources]
        found = [list(map(self._kept.get, row)) for row in words]
        new = list({word for row, ids in zip(words, found, strict=True) if None in ids
                    for word, known in zip(row, ids, strict=True) if known is None})
        fresh = {word: array("i", ids).tobytes() for word, ids in zip(new, self._merge(new, num_threads=1), strict=True)}
        out = []
        for source, row, ids in zip(sources, words, found, strict=True):
            if None in ids:
                ids = [fresh[word] if known is None else known for word, known in zip(row, ids, strict=True)]
            ids = np.frombuffer(b"".join(ids), np.int32)
            sizes = self._bytes[ids]
            ends = np.cumsum(sizes)
            out.append((ids, source.begins[ends - sizes], source.ends[ends - 1]))
        if len(self._kept) < self.KEPT_WORDS:
            self._kept.update((word, ids) for word, ids in fresh.items() if len(word) < 64)
        return out


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, shared by its tasks."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids``, ``begins`` and ``ends`` of every document's ``text``; the last two count UTF-8 bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, last in text_slices(texts):
                found = encoder.encode(texts[first:last])
                offsets = pa.array(np.append(0, np.cumsum([len(ids) for ids, _, _ in found])), pa.int32())
                columns = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts), pa.int32()))
                           for parts in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], *columns], ["doc_id", "ids", "begins", "ends"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the sentencepiece library decodes them to."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = row["ids"].flatten().to_pylist()
                yield row.append_column("text", pa.array([library.decode(ids) if ids else ""], pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids array<int>, text string")
