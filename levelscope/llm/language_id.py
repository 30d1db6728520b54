"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds a bitmask with one bit per language, so looking
an n-gram up (the conjunction of its slots' masks) gives all languages that
contain it at once. A text's n-grams are looked up, the hits are counted per
language and corrected for the filter's false positives, and the language with
most hits wins. A language's filter holds the n-grams that make up at least
``least_share`` of its text, hence at most ``1 / least_share`` of them, however
large the corpus is, leaving out those far more usual in another language.

Defined cases: ``und`` with score 0 for a text that is null or has no letter, and
for all texts if nothing was learned; a text too short for an n-gram gets the
most frequent language with score 0; ties go to the more frequent language;
rows without a language or text are not learned from; every row gets an answer,
also repeated ones; an empty table gives no rows. Only the text decides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.llm.storage import stored
from levelscope.llm.slices import text_slices

UNDETERMINED = "und"
#: Letters per n-gram; word ends count as one further character.
NGRAM = 4
HASHES = 3
SLOTS_PER_NGRAM = 8
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and value of every n-gram with at least all but one letter; and which texts have a letter."""
    joined = [f" {text.lower()} " for text in texts]
    chars = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[chars]
    ends = np.cumsum([len(text) for text in joined])
    total = np.append(0, np.cumsum(letter))
    has_letter = total[ends] > total[np.append(0, ends[:-1])] if len(texts) else np.empty(0, bool)
    if len(chars) < NGRAM:
        return np.empty(0, np.int64), np.empty(0, np.uint64), has_letter
    shown = np.where(letter, chars, 32).astype(np.uint64)
    n = len(chars) - NGRAM + 1
    value = np.zeros(n, np.uint64)
    for k in range(NGRAM):
        value = (value << np.uint64(16)) ^ (value >> np.uint64(45)) ^ shown[k: k + n]
    at = np.flatnonzero(total[NGRAM:] - total[:-NGRAM] >= NGRAM - 1)
    rows = np.searchsorted(ends, at, side="right")
    inside = at + NGRAM <= ends[rows]
    return rows[inside], value[at[inside]], has_letter


@dataclass(frozen=True)
class LanguageFilter:
    """``masks`` has a row per slot and a column per 64 languages; ``languages`` are in order of frequency."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @classmethod
    def build(cls, languages: tuple[str, ...], numbers: np.ndarray, values: np.ndarray) -> LanguageFilter:
        """A filter in which language ``numbers[i]`` contains n-gram ``values[i]``."""
        size = 1 << max(10, int(np.ceil(np.log2(max(1, len(values)) * SLOTS_PER_NGRAM))))
        masks = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
        for slots in _slots(values, size):
            np.bitwise_or.at(masks, (slots, numbers // 64), np.uint64(1) << (numbers % 64).astype(np.uint64))
        return cls(languages, masks)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the share of its n-grams that this language contains."""
        found, scores = [], np.zeros(len(texts))
        rates = self._false_positives()
        clean = [text or "" for text in texts]
        for first, last in text_slices(clean):
            rows, values, has_letter = ngrams(clean[first:last])
            n = last - first
            totals = np.bincount(rows, minlength=n)
            sets = np.full((len(values), self.masks.shape[1]), ~np.uint64(0))
            for slots in _slots(values, len(self.masks)):
                sets &= self.masks[slots]
            hits = np.zeros((max(1, len(self.languages)), n))
            for k in range(len(self.languages)):
                inside = (sets[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1) != 0
                hits[k] = (np.bincount(rows[inside], minlength=n) - totals * rates[k]) / (1 - rates[k])
            best = hits.argmax(axis=0)
            known = has_letter & bool(self.languages)
            scores[first:last] = np.where(known, np.clip(hits[best, np.arange(n)] / np.maximum(totals, 1), 0, 1), 0)
            found += [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return found, scores

    def _false_positives(self) -> np.ndarray:
        """Per language, how often an n-gram it lacks has its bit in all slots."""
        filled = [np.mean((self.masks[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in
                  range(len(self.languages))]
        return np.minimum(np.array(filled) ** HASHES, 0.99)


def _slots(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for seed in _SEEDS[:HASHES]:
        yield ((values ^ (values >> np.uint64(29))) * seed) >> np.uint64(64 - int(np.log2(size)))


def train(docs: DataFrame, least_share: float = 2e-5, least_relative: float = 0.25) -> LanguageFilter:
    """Learns the languages of ``lang`` from all rows that have one."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch["lang"].to_pylist(), object), batch["text"].to_pylist()
            for first, last in text_slices(texts):
                rows, values, _ = ngrams(texts[first:last])
                for lang in set(langs[first:last]):
                    grams, n = np.unique(values[(langs[first:last] == lang)[rows]], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()),
                                           "ngram": grams.view(np.int64), "n": n})

    learned = docs.where("lang is not null and text is not null").select("lang", "text")
    found = learned.mapInArrow(counts, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(
        F.sum("n").alias("n"))
    found = stored(found, "language-ngrams")
    totals = {r.lang: r.n for r in found.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals, key=lambda lang: (-totals[lang], lang)))
    if not languages:
        return LanguageFilter.build((), np.empty(0, np.int64), np.empty(0, np.uint64))
    sizes = found.sparkSession.createDataFrame(list(totals.items()), "lang string, total long")
    usual = (found.join(F.broadcast(sizes), "lang").select("lang", "ngram", (F.col("n") / F.col("total")).alias("share"))
             .where(F.col("share") >= least_share).toArrow().to_pandas())
    top = usual.groupby("ngram")["share"].transform("max")
    usual = usual[usual["share"] >= least_relative * top]
    numbers = usual["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy()
    return LanguageFilter.build(languages, numbers.astype(np.int64), usual["ngram"].to_numpy().view(np.uint64))


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = shared.value.predict(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(found, pa.string()),
                                   "score": scores})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, lang_pred string, score double")
