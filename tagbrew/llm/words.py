"""Words of many texts at once: positions and hashes, found on the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of words between white space, and of words made of letters, digits and everything beyond ASCII.
NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
LETTERS_DIGITS = np.array([b > 127 or bytes([b]).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_ROOT = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


class _Powers:
    """Powers of the hash's base and of its inverse, modulo 2**64, as far as a text has needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, size: int) -> None:
        if len(self.up) < size:
            size = max(size, 2 * len(self.up))
            for name, base in (("up", _ROOT), ("down", pow(_ROOT, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))


_powers = _Powers()


@dataclass
class Words:
    """The words of several texts: ``text`` numbers the text of each word; A to Z are lower-cased."""

    n_texts: int
    data: np.ndarray  # the texts' bytes, one text after the other
    inside: np.ndarray  # whether a byte belongs to a word
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        _powers.grow(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * _powers.up[: len(self.data)], out=sums[1:])
        h = (sums[self.end] - sums[self.start]) * _powers.down[self.start]
        return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The maximal runs of ``word_bytes`` in each text; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * np.dtype(width).itemsize).astype(np.int64)
    size = int(bounds[-1] - bounds[0])
    raw = np.frombuffer(values, np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    data = _LOWER[raw]
    inside = word_bytes[data]
    edge = np.zeros(size + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True  # words end with their text
    at = np.flatnonzero(edge)
    if size == 0:
        return Words(len(texts), data, inside, *[np.zeros(0, np.int64)] * 3)
    word = inside[at[:-1]]
    start, end = at[:-1][word], at[1:][word]
    return Words(len(texts), data, inside, start, end, np.searchsorted(bounds, start, "right") - 1)


def slices(texts: pa.Array | pa.ChunkedArray, size: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The texts in slices of about ``size`` bytes (one longer text by itself), with their first row."""
    first = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        lengths = pc.fill_null(pc.binary_length(chunk), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(chunk):
            before = int(total[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield first + start, chunk.slice(start, stop - start)
            start = stop
        first += len(chunk)


def tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sum of its weights)."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if weights is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights[:0]
