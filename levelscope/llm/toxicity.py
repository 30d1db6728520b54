"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the n-grams it contains, hashed to a fixed number of
slots and scaled by their naive Bayes log-count ratio, which says how much more
often toxic texts contain them; a logistic regression over the scaled features
gives the score. The counts cover all labelled texts and are summed by Spark;
the regression is fitted on a sample of at most ``sample_rows`` labelled texts.

Defined cases: a null text counts as empty and gets the score of a text without
known n-grams; labelled rows whose label is null are not learned from; with no
label, or only one, the score is the share of toxic labels (0 without labels);
every row gets a score, also rows that repeat a ``doc_id``; an empty table gives
no rows. Only the text decides the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.llm.slices import text_slices
from levelscope.operators.relational import broadcast_if_small


@dataclass(frozen=True)
class ToxicitySettings:
    """``least_texts``: how many labelled texts must contain an n-gram for it to count."""

    lengths: tuple[int, ...] = (4, 5, 6)
    slot_bits: int = 20
    least_texts: int = 5
    features: int = 5_000
    smoothing: float = 1.0
    sample_rows: int = 20_000
    penalty: float = 1.0
    steps: int = 150


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds one value per slot, 0 for slots that do not count."""

    settings: ToxicitySettings
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        known = self.weights != 0
        out = np.full(len(texts), self.bias)
        for first, last in text_slices(texts):
            rows, slots = known_slots(texts[first:last], self.settings, known)
            out[first:last] += np.bincount(rows, self.weights[slots], minlength=last - first)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _hashed(texts: list[str], settings: ToxicitySettings) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Where each text ends in all texts' characters, and for each n the slot of the n-gram at every place."""
    joined = [f" {text.lower()} " for text in texts]
    chars = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    shift = np.uint64(64 - settings.slot_bits)
    found = []
    value = np.zeros(len(chars) + 1, np.uint64)
    for n in range(1, min(max(settings.lengths), len(chars)) + 1):
        value = value[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:] + np.uint64(1)
        if n in settings.lengths:
            found.append((n, (value * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int32)))
    return np.cumsum([len(text) for text in joined]), found


def known_slots(texts: list[str], settings: ToxicitySettings, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, slot) pairs of the texts' n-grams whose slots are marked in ``known``."""
    ends, hashed = _hashed(texts, settings)
    found = [np.empty(0, np.int64)]
    for n, slots in hashed:
        at = np.flatnonzero(known[slots])
        rows = np.searchsorted(ends, at, side="right")
        inside = at + n <= ends[rows]
        found.append(rows[inside] << settings.slot_bits | slots[at[inside]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> settings.slot_bits, pairs & ((1 << settings.slot_bits) - 1)


def add_counts(counts: np.ndarray, texts: list[str], labels: list[int], settings: ToxicitySettings) -> None:
    """Adds to ``counts[label, slot]`` the number of texts that contain the slot's n-grams."""
    ends, hashed = _hashed(texts, settings)
    last_place = np.zeros(counts.shape[1], np.int32)
    start = 0
    for end, label in zip(ends.tolist(), labels, strict=True):
        parts = [slots[start: max(start, end - n + 1)] for n, slots in hashed]
        slots, start = np.concatenate(parts) if parts else np.empty(0, np.int32), end
        # A slot counts at the last of its places in the text only.
        places = np.arange(len(slots), dtype=np.int32)
        last_place[slots] = places
        counts[label, slots[last_place[slots] == places]] += 1


def train(labelled: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Learns from rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1)."""
    labelled = labelled.where("toxic in (0, 1)").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    size = 1 << settings.slot_bits

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, size), np.int64)
        texts_of = np.zeros(2, np.int64)
        for batch in batches:
            texts, toxic = batch["text"].to_pylist(), batch["toxic"].to_pylist()
            texts_of += np.bincount(toxic, minlength=2)
            for first, last in text_slices(texts):
                add_counts(found, texts[first:last], toxic[first:last], settings)
        used = np.flatnonzero(found.any(axis=0))
        yield pa.record_batch({"slot": np.append(used, -1), "clean": np.append(found[0, used], texts_of[0]),
                               "toxic": np.append(found[1, used], texts_of[1])})

    # At most one row per slot comes to the driver, however large the corpus is.
    summed = labelled.select("text", "toxic").mapInArrow(counts, "slot long, clean long, toxic long").groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).where(F.col("clean") + F.col("toxic") >= F.when(F.col("slot") < 0, 0).otherwise(settings.least_texts)
    ).toArrow().to_pandas()
    totals = summed[summed["slot"] < 0]
    n_clean, n_toxic = (int(totals[c].sum()) for c in ("clean", "toxic"))
    weights = np.zeros(size)
    if not n_clean or not n_toxic:
        return ToxicityModel(settings, weights, 30.0 if n_toxic else -30.0)
    summed = summed[summed["slot"] >= 0]
    slots, clean, toxic = (summed[c].to_numpy() for c in ("slot", "clean", "toxic"))
    # In how many more toxic than clean texts, by share, on a log scale; the surest of these ratios are the features.
    a = settings.smoothing
    ratio = np.log((toxic + a) / (n_toxic + 2 * a)) - np.log((clean + a) / (n_clean + 2 * a))
    sureness = np.abs(ratio) / np.sqrt(1 / (toxic + a) + 1 / (clean + a))
    best = np.lexsort((slots, -sureness))[: settings.features]
    weights[slots[best]] = ratio[best]

    share = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    sample = labelled.where(share < settings.sample_rows / (n_clean + n_toxic)).select("text", "toxic")
    known = weights != 0

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, last in text_slices(texts):
                rows, found = known_slots(texts[first:last], settings, known)
                cuts = np.searchsorted(rows, np.arange(1, last - first))
                yield pa.record_batch({"toxic": batch["toxic"][first:last], "slots": pa.array(
                    [part.astype(np.int32) for part in np.split(found, cuts)], pa.list_(pa.int32()))})

    rows = sample.mapInArrow(sparse, "toxic int, slots array<int>").toArrow()
    slots_of = rows["slots"].combine_chunks()
    fitted, bias = _fit(np.diff(slots_of.offsets.to_numpy()), slots_of.flatten().to_numpy(),
                        rows["toxic"].to_numpy().astype(float), weights, settings)
    return ToxicityModel(settings, fitted, bias)


def _fit(lengths: np.ndarray, slots: np.ndarray, labels: np.ndarray, ratios: np.ndarray, settings: ToxicitySettings
         ) -> tuple[np.ndarray, float]:
    """Logistic regression with a squared penalty by accelerated gradient steps; returns weights per slot.

    ``slots`` has the slots of all texts one after the other, ``lengths`` how many each text has.
    """
    out = np.zeros(len(ratios))
    if not len(labels):
        return ratios.copy(), 0.0
    rows = np.repeat(np.arange(len(lengths)), lengths)
    used, place = np.unique(slots, return_inverse=True)
    values = ratios[used][place]

    def margins(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * w[:-1][place], minlength=len(lengths)) + w[-1]

    def slopes(error: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(place, values * error[rows], minlength=len(used)), error.sum())

    # The steepest curvature, by power iteration, bounds the step that is safe.
    v = np.ones(len(used) + 1)
    for _ in range(12):
        v = slopes(margins(v / np.linalg.norm(v)))
    rate = 1 / (0.3 * np.linalg.norm(v) + settings.penalty)
    prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    x = np.append(np.zeros(len(used)), np.log(prior / (1 - prior)))
    y, momentum = x.copy(), 1.0
    for _ in range(settings.steps):
        error = 1 / (1 + np.exp(-np.clip(margins(y), -30, 30))) - labels
        new = y - rate * (slopes(error) + settings.penalty * np.append(y[:-1], 0))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    out[used] = x[:-1] * ratios[used]
    return out, float(x[-1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": shared.value.scores(texts)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, least_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``least_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores([t or "" for t in batch["text"].to_pylist()])
            yield batch.filter(pa.array(scores < least_score))

    return docs.mapInArrow(rows, docs.schema)


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that have a toxicity label, as ``train`` takes them."""
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
