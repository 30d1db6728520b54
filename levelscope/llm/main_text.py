"""The main text of web pages, by a linear-chain conditional random field.

A page is a sequence of leaf blocks. Each block is described by the elements it
stands in (their tags and the words of their classes, ids and roles) and by the
shape of its text; the field learns from labelled pages what each of these says
about a block, and how main and other blocks follow each other. The Viterbi
algorithm then labels all blocks of a page together.

Defined cases: a null page counts as empty and has an empty text, like a page
without a main block; broken markup is read as far as it makes sense; repeated
pages each get their text; an empty table gives no rows, and no labelled pages at
all make every block main text. Other columns are kept by the caller.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from levelscope.llm.page_blocks import PageBlock, page_blocks

#: Labelled pages learned from, at most; and pages a feature must occur in.
TRAINING_PAGES = 3000
LEAST_PAGES = 3


@lru_cache(maxsize=100_000)
def path_features(path: tuple[str, ...]) -> frozenset[str]:
    """The tags and words around a block, and what stands closest to it."""
    words = {word for name in path for word in name.split()}
    return frozenset(words | {f"in {word}" for word in (path[-1].split() if path else ())})


def text_features(block: PageBlock) -> tuple[str, ...]:
    """The shape of a block's text: size, share of links, how it ends."""
    n = len(block.text)
    return (f"size {min(n, 2000).bit_length()}", f"links {round(4 * min(1.0, block.linked / n))}",
            "sentence" if block.text[-1] in ".!?\"'”»…" else "no sentence",
            "copyright" if "©" in block.text[:200] or "(c)" in block.text[:200].lower() else "no copyright")


@dataclass
class MainTextModel:
    """``weights`` say how much a feature speaks for main text; ``steps[a, b]`` how well ``b`` follows ``a``.

    A page's first block has no weight of its own: it is mostly a menu, which its elements say already, and a page
    that starts with its article would lose the beginning. Between equally likely labels a block is main text.
    """

    weights: dict[str, float]
    steps: np.ndarray
    _paths: dict[tuple[str, ...], float] = field(default_factory=dict)

    def _score(self, block: PageBlock) -> float:
        found = self._paths.get(block.path)
        if found is None:
            found = sum(self.weights.get(f, 0.0) for f in path_features(block.path))
            if len(self._paths) < 100_000:
                self._paths[block.path] = found
        return found + sum(self.weights.get(f, 0.0) for f in text_features(block))

    def labels(self, blocks: Sequence[PageBlock]) -> list[bool]:
        """The most likely labels of all blocks together."""
        if not blocks:
            return []
        (oo, om), (mo, mm) = self.steps.tolist()
        other, main = 0.0, self._score(blocks[0])
        back: list[tuple[bool, bool]] = []
        for block in blocks[1:]:
            score = self._score(block)
            back.append((main + mo >= other + oo, main + mm >= other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
        out = [main >= other]
        for from_main in reversed(back):
            out.append(from_main[out[-1]])
        return out[::-1]

    def text(self, html: str | None) -> str:
        blocks = page_blocks(html or "")
        return "\n".join(b.text for b, main in zip(blocks, self.labels(blocks), strict=True) if main)


def train(pages: DataFrame, steps: int = 200, penalty: float = 0.5) -> MainTextModel:
    """Learns from pages with ``html`` and ``main_text``, the lines of which are the page's main blocks."""
    examples: list[tuple[list[PageBlock], list[bool]]] = []
    for row in pages.select("html", "main_text").limit(TRAINING_PAGES).toLocalIterator():
        blocks, lines = page_blocks(row.html or ""), Counter((row.main_text or "").split("\n"))
        if blocks:
            examples.append((blocks, [lines[b.text] > 0 for b in blocks]))
    return fit(examples, steps, penalty)


def fit(examples: Sequence[tuple[list[PageBlock], list[bool]]], steps: int, penalty: float) -> MainTextModel:
    """Maximises the likelihood of the labels by gradient steps; all pages advance together, block by block."""
    if not examples:
        return MainTextModel({}, np.zeros((2, 2)))
    features = [[[*path_features(b.path), *text_features(b)] for b in blocks] for blocks, _ in examples]
    counts = Counter(f for page in features for f in {f for block in page for f in block})
    names = sorted(f for f, n in counts.items() if n >= min(LEAST_PAGES, len(examples)))
    number = {f: i for i, f in enumerate(names)}
    n, longest = len(examples), max(len(page) for page in features)
    shown, gold = np.zeros((longest, n), bool), np.zeros((longest, n), int)
    cells, columns = [], []
    for p, (page, (_, labels)) in enumerate(zip(features, examples, strict=True)):
        shown[: len(page), p], gold[: len(page), p] = True, labels
        for t, block in enumerate(page):
            known = [number[f] for f in block if f in number]
            columns += known
            cells += [t * n + p] * len(known)
    cell, column = np.array(cells, int), np.array(columns, int)
    follows = shown[1:]
    seen = np.array([[np.sum(follows & (gold[:-1] == a) & (gold[1:] == b)) for b in (0, 1)] for a in (0, 1)], float)

    x = np.zeros(len(names) + 4)
    size, speed = np.zeros_like(x), np.zeros_like(x)
    for k in range(1, steps + 1):
        score = np.bincount(cell, x[:-4][column], minlength=longest * n).reshape(longest, n)
        moves = x[-4:].reshape(2, 2)
        # Forward and backward sums, in logarithms; after a page's end the backward sum stays 0.
        ahead, behind = np.zeros((longest, 2, n)), np.zeros((longest, 2, n))
        ahead[0, 1] = score[0]
        for t in range(1, longest):
            for b in (0, 1):
                ahead[t, b] = np.logaddexp(ahead[t - 1, 0] + moves[0, b], ahead[t - 1, 1] + moves[1, b]) + b * score[t]
        for t in range(longest - 2, -1, -1):
            for a in (0, 1):
                after = np.logaddexp(moves[a, 0] + behind[t + 1, 0], moves[a, 1] + behind[t + 1, 1] + score[t + 1])
                behind[t, a] = np.where(shown[t + 1], after, 0)
        total = np.logaddexp(ahead[0, 0] + behind[0, 0], ahead[0, 1] + behind[0, 1])
        main = np.where(shown, np.exp(ahead[:, 1] + behind[:, 1] - total), 0)
        expected = np.array([[np.sum(np.exp(np.where(
            follows, ahead[:-1, a] + moves[a, b] + b * score[1:] + behind[1:, b] - total, -np.inf))) for b in (0, 1)]
            for a in (0, 1)])
        error = np.where(shown, gold - main, 0)
        slope = np.concatenate([np.bincount(column, error.ravel()[cell], minlength=len(names)),
                                (seen - expected).ravel()]) - penalty * x
        # Adam's steps: each weight moves by its own scale.
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        x += 0.1 * (speed / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
    return MainTextModel(dict(zip(names, x[:-4].tolist(), strict=True)), x[-4:].reshape(2, 2))


def extract(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; ``n_chars`` counts the text's code points."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        rows, "page_id long, url string, text string, n_chars long")
