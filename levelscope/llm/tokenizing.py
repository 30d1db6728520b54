"""Token ids of texts from a tokenizer file, with the ids of seen words kept.

The tokenizer splits at white space before it merges, so a text's ids are the
ids of its words one after the other. Natural text repeats its words, which
makes looking them up several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Sequence
from functools import lru_cache

_PLAIN = re.compile(r"([a-z]+)([.,;:!?]*)")
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space between words."""

    #: Words whose ids are kept per Python worker (about 120 MB); rarer ones are encoded each time.
    KEPT_WORDS = 600_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._kept: dict[str, bytes] = {}
        if self.whole("a b") != self.whole("a") + self.whole("b"):
            raise ValueError("the tokenizer keeps white space; its words cannot be encoded one by one")

    def whole(self, text: str) -> bytes:
        """The ids of one text, as little-endian unsigned 32-bit integers."""
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        get = self._kept.get
        # The tokenizer doesn't count these separators as white space, but split() does.
        split = [None if _SEPARATORS.search(text) else text.split() for text in texts]
        found = [None if words is None else list(map(get, words)) for words in split]
        missing = {w for words, ids in zip(split, found, strict=True) if ids is not None and None in ids
                   for w, i in zip(words, ids, strict=True) if i is None}
        fresh = self._encode_words(missing)
        out = []
        for text, words, ids in zip(texts, split, found, strict=True):
            if ids is None:
                out.append(self.whole(text))
                continue
            if None in ids:
                ids = [fresh[w] if i is None else i for w, i in zip(words, ids, strict=True)]
            out.append(b"".join(ids))
        return out

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Lower-case ASCII letters are one piece that no normaliser changes, so the merges alone apply to them."""
        ids: dict[str, bytes] = {}
        parts: dict[str, tuple[str, str]] = {}
        other: set[str] = set()
        for word in words:
            if word.isascii() and (plain := _PLAIN.fullmatch(word.lower())):
                parts[word] = plain.groups()
                other.add(plain[2])
            else:
                other.add(word)
        other.discard("")
        rest = sorted(other)
        for word, found in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            ids[word] = _packed(found.ids)
        merge = self._tokenizer.model.tokenize
        for word, (letters, tail) in parts.items():
            found = self._kept.get(letters) or ids.get(letters) or _packed([t.id for t in merge(letters)])
            ids[letters] = found
            ids[word] = found + ids[tail] if tail else found
        if len(self._kept) < self.KEPT_WORDS:
            self._kept.update((w, i) for w, i in ids.items() if len(w) < 64)
        return ids


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, shared by its tasks."""
    return WordTokenizer(path)
