"""Rabin-Karp hashes of words and word windows, computed for whole batches of texts in numpy.

A span's hash is the difference of two running sums, shifted to the origin, so
equal runs of values hash alike wherever they stand.  All arithmetic is modulo
2**64; hashes are mixed afterwards, which makes all their bits usable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text hashed at a time.
BLOCK = 1 << 20

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
PLAIN = np.arange(1, 257, dtype=np.uint64)
#: The same codes with A-Z read as a-z.
FOLDED = PLAIN.copy()
FOLDED[ord("A") : ord("Z") + 1] = PLAIN[ord("a") : ord("z") + 1]


_tables: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """The first powers of a base; the longest table so far is kept, and grows by doubling."""
    if len(_tables.get(base, ())) < size:
        _tables.pop(base, None)
        factors = np.full(1 << max(18, (size - 1).bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        _tables[base] = np.cumprod(factors, out=factors)
    return _tables[base][:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each span."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values) + 1)[:-1], out=sums[1:])
    found = (sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts]
    found += (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return mixed(found)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each text begins and the last ends; NULL is empty."""
    texts = texts.fill_null(b"") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _block_end(data: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """Where a block that begins at ``start`` ends: at a text's end or at white space, never inside a word."""
    end = start + BLOCK
    while end < len(data):
        edge = int(offsets[np.searchsorted(offsets, end)])
        gaps = np.flatnonzero(SPACE[data[end : min(edge, end + BLOCK)]])
        if len(gaps):
            return end + int(gaps[0])
        if edge <= end + BLOCK:
            return edge
        end += BLOCK
    return len(data)


def word_hashes(texts: pa.Array, codes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words before each text and before the end.

    Words are runs of bytes other than the six ASCII white-space characters.
    """
    data, offsets = bytes_of(texts)
    hashes, places, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while start < len(data):
        end = _block_end(data, offsets, start)
        block = data[start:end]
        solid = ~SPACE[block]
        edges = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, end)] - start
        before, after = np.zeros(len(block), bool), np.zeros(len(block), bool)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        before[edges], after[edges - 1] = False, False
        first = np.flatnonzero(solid & ~before)
        hashes.append(span_hashes(codes[block], first, np.flatnonzero(solid & ~after) + 1))
        places.append(first + start)
        start = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    starts = np.arange(first[-1])
    starts = starts[starts + size <= np.repeat(first[1:], np.diff(first))]
    return starts, span_hashes(hashes, starts, starts + size)


def packed(values: np.ndarray) -> bytes:
    """Ascending values as bytes that compress well: steps between them, byte by byte."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type = np.uint64) -> np.ndarray:
    """The values that ``packed`` was given."""
    size = np.dtype(kind).itemsize
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel(), dtype=kind)
