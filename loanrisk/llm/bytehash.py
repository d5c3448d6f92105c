"""Vectorised hashing of byte strings, used inside Arrow batches.

All texts of a batch are laid end to end.  A polynomial prefix sum modulo 2**64
then gives the hash of any slice in constant time, because the base is odd and
so has an inverse: words, word shingles and fixed-length grams of a whole batch
are hashed with a handful of numpy passes and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text hashed at a time, so that the working arrays stay in the processor's cache.
PIECE_BYTES = 1 << 18
#: Bytes from which on a word is hashed by itself.
LONG_WORD = 512

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base; the longest table asked for so far is kept."""
    table = _TABLES.get(base)
    if table is None or len(table) < n:
        out = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        out[0] = 1
        table = _TABLES[base] = np.multiply.accumulate(out)
    return table[:n]


def pieces(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, "Batch"]]:
    """The column cut into runs of whole texts of about PIECE_BYTES, each with the number of its first text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    number = np.cumsum(sizes) // PIECE_BYTES
    cuts = np.r_[0, np.flatnonzero(np.diff(number)) + 1, len(sizes)] if len(sizes) else [0]
    for begin, end in zip(cuts[:-1], cuts[1:]):
        yield int(begin), Batch(texts.slice(begin, end - begin), lower)


class Batch:
    """Texts of one Arrow column as one byte array: `data[starts[i]:starts[i + 1]]` is text i; null is empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        starts = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8) if len(binary) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8, int(starts[-1])) if data is not None and starts[-1] else np.zeros(0, np.uint8)
        self.data = raw[starts[0]:]
        self.starts = starts - starts[0]
        if lower:
            self.data = self.data + ((self.data >= 65) & (self.data <= 90)).astype(np.uint8) * np.uint8(32)
        self._prefix = None

    def __len__(self) -> int:
        return len(self.starts) - 1

    def slice_hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of data[begin:end] for every pair; equal slices hash alike wherever they stand."""
        if self._prefix is None:
            n = len(self.data)
            terms = _BYTE_VALUES[self.data]
            terms *= _powers(_BASE, n)
            self._prefix = np.zeros(n + 1, np.uint64)
            np.cumsum(terms, out=self._prefix[1:])
            self._undo = _powers(_INVERSE, n + 1)
        return mix((self._prefix[end] - self._prefix[begin]) * self._undo[begin])

    def word_hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Like slice_hash, for words of any length.

        Polynomials modulo 2**64 give certain different strings of 1,024 and more
        bytes the same hash, so long words, which are rare, are hashed one by one.
        """
        found = self.slice_hash(begin, end)
        for i in np.flatnonzero(end - begin >= LONG_WORD):
            found[i] = xxhash.xxh3_64_intdigest(self.data[begin[i]:end[i]].tobytes())
        return found

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text number of every maximal run of word bytes; is_word has a flag for each byte value."""
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = is_word[self.data]
        begins, ends = np.flatnonzero((inside[1:] == 1) & (inside[:-1] == 0)), np.flatnonzero((inside[1:] == 0) & (inside[:-1] == 1))
        cuts = self.starts[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(self.data))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a text ends inside a run
        if len(cuts):
            begins, ends = np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))
        return begins, ends, np.searchsorted(self.starts, begins, "right") - 1


def word_bytes(separators: bytes) -> np.ndarray:
    """Flags of the byte values that belong to words, given those that separate them."""
    flags = np.ones(256, bool)
    flags[list(separators)] = False
    return flags


def shingles(word_hash: np.ndarray, text: np.ndarray, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words and their text numbers; a text of fewer words is one run, one without words none."""
    counts = np.bincount(text, minlength=n_texts)
    k = len(word_hash)
    total = np.zeros(max(k - width + 1, 0), np.uint64)
    for i in range(width):
        total += word_hash[i:i + len(total)] * np.uint64(pow(_BASE, i + 1, 2**64))
    whole = text[:len(total)] == text[width - 1:width - 1 + len(total)]
    values, owners = mix(total[whole]), text[:len(total)][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        first = np.searchsorted(text, short)
        extra = np.array([sum(int(h) * pow(_BASE, i + 1, 2**64) for i, h in enumerate(word_hash[f:f + counts[s]])) + int(counts[s])
                          & (2**64 - 1) for f, s in zip(first, short)], np.uint64)
        values, owners = np.concatenate([values, mix(extra ^ np.uint64(0x5BD1E995))]), np.concatenate([owners, short])
    return values, owners
