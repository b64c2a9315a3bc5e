"""Words, lines and word n-grams of whole texts as NumPy arrays.

A batch of texts is one run of UTF-8 bytes, so words are found with byte masks
and named by 64-bit hashes; no Python object is made per word. Two different
words or n-grams share a hash with a chance of about 2^-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\v\f\r"
#: Texts are worked through in pieces of about this many bytes, whole documents at a time.
PIECE_BYTES = 1 << 20
#: Bytes whose running sums are held at once while spans are hashed; the sums take some thirty times as much memory.
HASH_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bytes(*, only_alphanumeric: bool = False) -> np.ndarray:
    """256 flags: which bytes belong to words.

    By default every byte but the blanks; with ``only_alphanumeric`` ASCII
    letters and digits and all bytes of non-ASCII characters.
    """
    if not only_alphanumeric:
        flags = np.ones(256, bool)
        flags[list(BLANKS)] = False
        return flags
    flags = np.zeros(256, bool)
    flags[128:] = True
    flags[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
    return flags


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(lengths, dtype=np.int64) - lengths) // most
        cuts = np.flatnonzero(np.diff(block)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


class Texts:
    """The bytes of a column of texts; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.n = len(column)
        self.bounds = at - at[0]
        self.data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many bytes are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of flagged bytes within one text."""
        edge = np.zeros(len(flags) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], flags])
        after = np.concatenate([flags, [False]])
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends, np.searchsorted(self.bounds[1:], starts, side="right")


class Hasher:
    """Hashes many spans of one byte array at once, from running sums of a polynomial."""

    def __init__(self, lower: bool = False):
        values = np.arange(256, dtype=np.uint64)
        if lower:
            values[65:91] += np.uint64(32)
        self._values = mix(values + np.uint64(1)) | np.uint64(1)
        self._up = self._down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``, fastest where the starts ascend."""
        hashes = np.empty(len(starts), np.uint64)
        cuts = np.flatnonzero(np.diff(starts // HASH_BYTES)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(starts)], strict=True):
            if high > low:
                first, last = starts[low:high].min(), ends[low:high].max()
                hashes[low:high] = self._hash(data[first:last], starts[low:high] - first, ends[low:high] - first)
        return hashes

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._up) <= len(data):
            size = max(len(data), HASH_BYTES) * 5 // 4 + 1
            powers = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                powers.append(np.multiply.accumulate(steps))
            self._up, self._down = powers
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])


def ngrams(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words of one text, and the index of its first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:count] == owner[n - 1 :])
    total = np.full(len(first), n, np.uint64)
    for k in range(n):
        total = mix(total * np.uint64(_BASE) + words[first + k])
    return total, first


def pack(ordered: np.ndarray) -> bytes:
    """Ascending 64-bit integers as Zstandard-compressed differences, low bytes first."""
    import zstandard

    steps = np.diff(ordered, prepend=np.uint64(0)).astype("<u8")
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    """The integers that ``pack`` was given."""
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)
