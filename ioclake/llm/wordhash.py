"""Vectorized words and word n-gram hashes of a batch of texts.

Texts are read as one flat byte array straight from their Arrow buffers, so a
batch of thousands of documents costs a fixed number of numpy passes and no
per-word Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers of the rolling polynomials (wrap-around arithmetic).
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
BATCH_BYTES = 1 << 20  # of text that is hashed at a time; the arrays for it take many times as much

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_powers = np.ones(1, np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words of running text: everything but space and the control characters tab to carriage return.
NOT_SPACE = byte_class((0, 8), (14, 31), (33, 255))
# Words for comparing with test items: digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> np.ndarray:
    """BYTE_BASE to the powers 0 to n at least."""
    global _powers
    if len(_powers) <= n:
        grown = np.full(max(n + 1, BATCH_BYTES + 1), BYTE_BASE, np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offset of each text (one more at the end); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``most_bytes``, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """Words of a batch of texts: byte ranges, hashes, and the first word of each text."""

    def __init__(self, texts: pa.Array, wordlike: np.ndarray):
        raw, self.offsets = flat_bytes(texts)
        self.raw = raw
        self.bytes = LOWER_ASCII[raw]
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = wordlike[self.bytes]
        here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(raw))]
        before[cuts], after[cuts - 1] = False, False  # no word runs on into the next text
        self.starts = np.flatnonzero(here & ~before)
        self.ends = np.flatnonzero(here & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)  # of each text; the last entry closes the last text
        power = powers(len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.bytes] * power[:len(raw)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * power[len(raw) - self.starts]
                          * _inverse_power(len(raw)))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def joined(self, start: int, stop: int) -> bytes:
        """The lower-cased words from start to stop, joined by single spaces."""
        return b" ".join(self.bytes[a:b].tobytes() for a, b in zip(self.starts[start:stop], self.ends[start:stop]))

    def grams(self, most: int) -> Iterator[tuple[int, np.ndarray]]:
        """For n from 1 to ``most``: the hash of the n words from each word on.

        The last n - 1 words of a text start n-grams that run into the next
        text; ``whole`` tells which do not.
        """
        total = np.zeros(len(self), np.uint64)
        factor = np.uint64(1)
        for n in range(1, most + 1):
            if n > 1:
                total = total[:-1]
            total = total + self.hashes[n - 1:] * factor
            factor = np.multiply(factor, WORD_BASE)
            yield n, mix(total + np.uint64(n))

    def whole(self, n: int) -> np.ndarray:
        """Whether the n-gram from each word on ends in the same text."""
        texts = np.repeat(np.arange(len(self.first) - 1), self.counts())
        return texts[:len(texts) - n + 1] == texts[n - 1:] if n <= len(texts) else np.zeros(0, bool)


def _inverse_power(n: int) -> np.uint64:
    """Inverse of BYTE_BASE ** n modulo 2 ** 64, which makes hashes independent of the batch length."""
    return np.uint64(pow(int(BYTE_BASE), -n, 1 << 64))
