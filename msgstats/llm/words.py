"""Words of whole texts as numpy arrays: positions and 64-bit hashes, one Arrow batch at a time.

Splitting and hashing every word in Python loops would dominate any corpus pass,
so texts are read as one byte buffer. All separators used here are ASCII, hence
cutting UTF-8 at them never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once: bounds the temporary arrays to a few times this size.
CHUNK_BYTES = 2 << 20
#: Spans longer than this are hashed one by one; shorter ones eight bytes at a time, together.
LONG_SPAN = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _table(member) -> np.ndarray:
    return np.array([member(b) for b in range(256)], dtype=bool)


#: Word bytes of ``[^\x20\x09-\x0D]+``: everything but ASCII white space.
SPACED = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Word bytes of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after lower-casing: digits, a-z, all non-ASCII.
ALPHANUMERIC = _table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)


@dataclass
class Words:
    """Words of several texts. Text i holds the words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, member: np.ndarray, lower: bool) -> Words:
    """Words of every text: maximal runs of bytes in ``member``, after lower-casing A-Z if ``lower``."""
    data, offsets = text_buffer(column)
    if lower:
        data = _LOWER[data]
    starts, ends = runs_of(member[data], offsets)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def runs_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of True; a run never crosses one of the offsets."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, the same wherever the span stands."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    out = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    todo = np.flatnonzero(lengths <= LONG_SPAN) if len(lengths) and lengths.max() > LONG_SPAN else None
    at, left = (starts, lengths) if todo is None else (starts[todo], lengths[todo])
    acc = out if todo is None else out[todo]
    live = None  # positions in acc still reading, None for all
    while len(at):
        value = eights[at]
        short = np.clip(8 - left, 0, 8).astype(np.uint64) * np.uint64(8)
        value = np.where(short >= 64, np.uint64(0), (value << (short % np.uint64(64))))
        if live is None:
            acc = mix(acc ^ value)
            live = np.flatnonzero(left > 8)
            at, left = at[live] + 8, left[live] - 8
        else:
            acc[live] = mix(acc[live] ^ value)
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
    if todo is None:
        return acc
    out[todo] = acc
    body = data.tobytes()
    for i in np.flatnonzero(lengths > LONG_SPAN):
        out[i] = xxhash.xxh3_64_intdigest(body[starts[i] : ends[i]])
    return out


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    acc = hashes[:n].copy()
    for k in range(1, size):
        acc = mix(acc + np.uint64(0x9E3779B97F4A7C15)) ^ hashes[k : k + n]
    inside = np.ones(n, dtype=bool)
    for k in range(1, size):  # a run may not cross the first word of a later text
        cut = bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    first = np.flatnonzero(inside)
    return mix(acc[first]), first


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``size`` bytes; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(a, b - a)
    # A worker waits for its next task with what it holds; give freed batches back first.
    pa.default_memory_pool().release_unused()
