"""Token ids of whole texts, encoded word by word with a bounded cache.

Fits tokenizers that drop white space and never join text across it, so that the ids of a text are the
ids of its words in order. Natural text repeats its words, which makes this several times faster than
encoding every text from scratch.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

SEPARATOR = "|"
BATCH = 2000
TRAILING = ".,!?%$#&*"
#: Python's split() also cuts at these, which tokenizers count as text.
NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordEncoder:
    """Encodes texts to little-endian ids, two bytes each if the vocabulary allows, else four."""

    def __init__(self, path: str, cache_words: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.cache: dict[str, bytes] = {}
        self.cache_words = cache_words
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids

    def _encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add words to the cache. A word and the punctuation after its last letter are encoded apart."""
        cache = self.cache
        parts = {}
        for w in words:
            stem = w.rstrip(TRAILING)
            if not stem or not stem[-1].isalnum():
                stem = w
            parts[w] = (stem.lower() if stem.isascii() else stem, w[len(stem):])
        new = {p for pair in parts.values() for p in pair if p and p not in cache}
        plain = [p for p in new if SEPARATOR not in p] if len(self.separator) == 1 else []
        for i in range(0, len(plain), BATCH):
            chunk = plain[i:i + BATCH]
            ids = np.array(self.tokenizer.encode_batch_fast(
                [f" {SEPARATOR} ".join(chunk)], add_special_tokens=False)[0].ids, self.dtype)
            cuts = np.flatnonzero(ids == self.separator[0]).tolist()
            if len(cuts) != len(chunk) - 1:
                continue  # these are encoded one by one below
            raw, size = ids.tobytes(), self.dtype.itemsize
            for p, a, b in zip(chunk, [-1, *cuts], [*cuts, len(ids)], strict=True):
                cache[p] = raw[(a + 1) * size:b * size]
        for p in new:
            if p not in cache:
                cache[p] = self._encode(p)
        for w, (stem, tail) in parts.items():
            cache[w] = cache[stem] + cache[tail] if tail else cache[stem]

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as bytes of `dtype`; a null text has none."""
        if not text:
            return b""
        words = re.split("[ \t-\r]+", text) if any(c in text for c in NOT_SPACE) else text.split()
        if "" in words[:1] + words[-1:]:
            words = [w for w in words if w]
        try:
            return b"".join([self.cache[w] for w in words])
        except KeyError:
            distinct = set(words)
            missing = distinct.difference(self.cache)
            if len(self.cache) + 2 * len(missing) > self.cache_words:
                self.cache.clear()
                missing = distinct
            self._learn(missing)
            return b"".join([self.cache[w] for w in words])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that its cache serves all of the worker's tasks."""
    return WordEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
