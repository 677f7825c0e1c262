"""Words of whole Arrow batches as 64-bit hashes, without a Python string for each word.

A word is a longest run of bytes outside the ASCII white space 0x20 and 0x09 to 0x0D.
All functions take whole texts; long batches are worked through in slices so that the
memory a task needs is set by ``SLICE_BYTES`` and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time.
SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_U64 = (1 << 64) - 1


class Words(NamedTuple):
    """Words of several texts: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte offsets within ``data``
    ends: np.ndarray
    data: np.ndarray
    texts: np.ndarray  # byte offsets of the texts within ``data``


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits may be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


_POWERS = _powers(_MULTIPLIER, SLICE_BYTES)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64), SLICE_BYTES)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWERED = _BYTES.copy()
_LOWERED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text, one row at least."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).cumsum()
    at = 0
    while at < batch.num_rows:
        done = int(size[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(size, done + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's offsets in them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word; ``lower`` treats A-Z as a-z (other letters keep their case)."""
    data, at = raw_text(texts)
    # White space of one byte stands between texts, so that no word reaches into the next.
    edge = np.ones(len(data) + 1, bool)
    edge[:-1] = _IS_SPACE[data]
    inside = ~edge[:-1]
    begins = inside.copy()
    begins[1:] &= edge[:-2]
    cut = at[:-1][at[:-1] < len(data)]
    begins[cut] = inside[cut]
    ends = inside & edge[1:]
    last = at[1:][at[1:] > 0] - 1
    ends[last] |= inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    table = _LOWERED if lower else _BYTES
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # each round takes the words that end within one slice
        base = starts[done]
        upto = int(np.searchsorted(ends, base + SLICE_BYTES, "right"))
        if upto == done:  # a single word longer than a slice
            hashes[done] = _long_word(table[data[base:ends[done]]])
            done += 1
            continue
        sums = np.zeros(ends[upto - 1] - base + 1, np.uint64)
        part = table[data[base:ends[upto - 1]]]
        part *= _POWERS[:len(part)]
        np.cumsum(part, out=sums[1:])
        s, e = starts[done:upto] - base, ends[done:upto] - base
        hashes[done:upto] = (sums[e] - sums[s]) * _INVERSES[s]
        done = upto
    return Words(mix(hashes), np.searchsorted(starts, at), starts, ends, data, at)


def _long_word(values: np.ndarray) -> np.uint64:
    total = 0
    for i in range(0, len(values), SLICE_BYTES):
        part = values[i:i + SLICE_BYTES]
        total = (total * 31 + int((part * _POWERS[:len(part)]).sum(dtype=np.uint64))) & _U64
    return np.uint64(total)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n consecutive values of one text; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[i:i + count]
    return mix(out)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles of a text; its whole sequence if it has fewer words."""
    return np.unique(windows(hashes, min(n, len(hashes)))) if len(hashes) else hashes
