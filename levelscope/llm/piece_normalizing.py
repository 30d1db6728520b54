"""Text normalisation by a SentencePiece model's compiled character map, with the source of every byte.

The map is a trie of character sequences and what to replace them with. From each
place in the text the longest sequence that the trie holds is replaced; other
characters stay. Every byte of the result keeps the span of source bytes it comes
from, so whatever is found in the normalised text can be traced back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Stands for a space in the pieces of a vocabulary.
SPACE = "▁"


@dataclass(frozen=True)
class Normalised:
    """Normalised text, and per byte of its UTF-8 form the bounds of the source bytes behind it."""

    text: str
    begins: np.ndarray
    ends: np.ndarray


def replacements(compiled: bytes) -> dict[str, str]:
    """All entries of a compiled character map: a double-array trie, then the replacements, each ended by a zero byte."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4), compiled[4 + size:]
    labels = np.arange(1, 256)

    def children(unit: int) -> int:
        """Where the children of a node start: an offset that the node's own place is combined with."""
        return (unit >> 10) << ((unit & 0x200) >> 6)

    found, open_nodes = {}, [(b"", children(int(units[0])))]
    while open_nodes:
        prefix, place = open_nodes.pop()
        places = place ^ labels
        inside = places < len(units)
        # A unit belongs to the node if it carries the label that leads to it.
        for label in labels[inside][(units[places[inside]] & 0x800000FF) == labels[inside]].tolist():
            unit = int(units[place ^ label])
            below = place ^ label ^ children(unit)
            if unit & 0x100:
                at = int(units[below]) & 0x7FFFFFFF
                found[(prefix + bytes([label])).decode()] = texts[at: texts.index(0, at)].decode()
            open_nodes.append((prefix + bytes([label]), below))
    return found


class Normalizer:
    """Normalises as the model's own library does; ``spec`` is the normaliser part of the model."""

    def __init__(self, spec):
        if not spec.escape_whitespaces:
            raise ValueError("the model keeps spaces as they are, which is not supported")
        self._map = replacements(spec.precompiled_charsmap)
        self._one_space, self._prefix = spec.remove_extra_whitespaces, SPACE if spec.add_dummy_prefix else ""
        lengths: dict[str, set[int]] = {}
        for sequence in self._map:
            lengths.setdefault(sequence[0], set()).add(len(sequence))
        self._lengths = {first: sorted(found, reverse=True) for first, found in lengths.items()}

    def __call__(self, text: str) -> Normalised:
        size = np.frombuffer(text.encode("utf-32-le"), "<u4")
        size = 1 + (size > 0x7F) + (size > 0x7FF) + (size > 0xFFFF)
        ends = np.cumsum(size)
        begins = ends - size
        if self._map:
            text, begins, ends = self._mapped(text, begins, ends)
        if self._one_space:
            text, begins, ends = _single_spaces(text, begins, ends)
        if not text:
            return Normalised("", begins[:0], ends[:0])
        text = self._prefix + text.replace(" ", SPACE)
        if self._prefix:
            begins, ends = np.append(begins[0], begins), np.append(begins[0], ends)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        size = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        return Normalised(text, np.repeat(begins, size), np.repeat(ends, size))

    def _mapped(self, text: str, begins: np.ndarray, ends: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
        """The text with the longest known sequence replaced from each place on, and the source of each character."""
        parts, first, last = [], [], []
        at = 0
        while at < len(text):
            for length in self._lengths.get(text[at], ()):
                new = self._map.get(text[at: at + length])
                if new is not None and at + length <= len(text):
                    break
            else:
                new, length = text[at], 1
            parts.append(new)
            first += [at] * len(new)
            last += [at + length - 1] * len(new)
            at += length
        return "".join(parts), begins[np.array(first, int)], ends[np.array(last, int)]


def _single_spaces(text: str, begins: np.ndarray, ends: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """Without spaces at either end or after another space."""
    text = text.rstrip(" " + SPACE)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    space = codes == 0x20
    kept = np.flatnonzero(~(space & np.append(True, space[:-1])[: len(space)]))
    return codes[kept].tobytes().decode("utf-32-le"), begins[kept], ends[kept]
