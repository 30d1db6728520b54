"""Range asymmetric numeral coding of token ids with static tables, in numpy.

A block is coded by many interleaved lanes: lane ``k`` codes the tokens at
positions ``k, k + lanes, k + 2 * lanes, ...``, so one numpy step codes one
token of every lane. The encoder walks backwards; whenever it passes a
checkpoint it notes the lane states and how many words it has emitted, and a
decoder can start from any of these notes.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies are scaled to sum to this power of two.
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


@dataclass(frozen=True)
class FrequencyTable:
    """Scaled frequencies of the ids that occur; ``symbols`` ascend."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        symbols, counts = np.unique(ids, return_counts=True)
        total = 1 << SCALE_BITS
        if len(symbols) > total:
            raise ValueError(f"more than {total} different ids in one segment")
        # Every id keeps at least one slot; the rest is shared out in proportion.
        scaled = 1 + (counts * ((total - len(symbols)) / max(1, counts.sum()))).astype(np.int64)
        if len(scaled):
            scaled[np.argmax(scaled)] += total - scaled.sum()
        return cls(symbols.astype("<u4"), scaled.astype("<u4"))

    def to_bytes(self) -> bytes:
        gaps = np.diff(self.symbols, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(gaps.tobytes() + self.frequencies.tobytes(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        gaps, frequencies = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(gaps, dtype=np.uint32), frequencies)

    def starts(self) -> np.ndarray:
        return (np.cumsum(self.frequencies, dtype=np.uint64) - self.frequencies).astype(np.uint64)


@dataclass(frozen=True)
class Block:
    """One coded block: ``checkpoints`` holds, per restart point, the word offset and the lane states."""

    n_tokens: int
    lanes: int
    steps_per_checkpoint: int
    crc32: int
    checkpoints: bytes
    payload: bytes


def encode(ids: np.ndarray, table: FrequencyTable, lanes: int = 1024, steps_per_checkpoint: int = 512) -> Block:
    """Codes ``ids``, all of which must occur in ``table``."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    lanes = max(1, min(lanes, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    place = np.zeros(int(table.symbols[-1]) + 1 if len(table.symbols) else 1, dtype=np.uint32)
    place[table.symbols] = np.arange(len(table.symbols), dtype=np.uint32)
    index = place[ids]
    frequency, start = table.frequencies.astype(np.uint64)[index], table.starts()[index]
    limit = frequency << np.uint64(63 - SCALE_BITS)
    states = np.full(lanes, _LOW, dtype=np.uint64)
    emitted: list[np.ndarray] = []
    n_words = 0
    notes: list[np.ndarray] = []
    for step in range(steps - 1, -1, -1):
        part = slice(step * lanes, min((step + 1) * lanes, len(ids)))
        x, f = states[: part.stop - part.start], frequency[part]
        full = x >= limit[part]
        if full.any():
            words = x[full].astype(np.uint32)
            emitted.append(words)
            n_words += len(words)
            x[full] >>= _WORD
        quotient = x // f
        x[:] = (quotient << _SCALE) + (x - quotient * f) + start[part]
        if step % steps_per_checkpoint == 0:
            notes.append(np.concatenate([np.array([n_words], np.uint64), states]))
    payload = np.concatenate(emitted).astype("<u4").tobytes() if emitted else b""
    checkpoints = np.concatenate(notes[::-1]).astype("<u8").tobytes() if notes else b""
    return Block(len(ids), lanes, steps_per_checkpoint, zlib.crc32(ids.tobytes()), checkpoints, payload)


class Decoder:
    """Decodes the blocks coded with one table."""

    def __init__(self, table: FrequencyTable):
        self._symbols = table.symbols
        self._frequencies = table.frequencies.astype(np.uint64)
        self._starts = table.starts()
        self._slots = np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.frequencies)

    def section(self, block: Block, number: int) -> np.ndarray:
        """The ids from checkpoint ``number`` up to the next one, without decoding what lies before."""
        words = np.frombuffer(block.payload, "<u4")
        note = np.frombuffer(block.checkpoints, "<u8").reshape(-1, block.lanes + 1)[number]
        position, states = int(note[0]), note[1:].astype(np.uint64)
        first = number * block.steps_per_checkpoint * block.lanes
        last = min(first + block.steps_per_checkpoint * block.lanes, block.n_tokens)
        out = np.empty(last - first, dtype=np.uint32)
        for at in range(0, last - first, block.lanes):
            x = states[: min(block.lanes, last - first - at)]
            slot = x & _MASK
            index = self._slots[slot]
            out[at: at + len(x)] = index
            x[:] = self._frequencies[index] * (x >> _SCALE) + slot - self._starts[index]
            low = x < _LOW
            n = int(np.count_nonzero(low))
            if n:
                x[low] = (x[low] << _WORD) | words[position - n: position]
                position -= n
        return self._symbols[out]

    def block(self, block: Block) -> np.ndarray:
        """All ids of a block; a block that does not match its checksum is an error."""
        sections = -(-block.n_tokens // (block.steps_per_checkpoint * block.lanes))
        parts = [self.section(block, k) for k in range(sections)]
        ids = np.concatenate(parts).astype("<u4") if parts else np.empty(0, "<u4")
        if zlib.crc32(ids.tobytes()) != block.crc32:
            raise ValueError("a block of token ids does not match its checksum")
        return ids
