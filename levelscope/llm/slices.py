"""Handling many texts at once in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

#: Characters per run.
SLICE_CHARS = 400_000


def text_slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts of about SLICE_CHARS characters; a longer text is a run of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
