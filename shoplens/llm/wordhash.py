"""Hashes of all words of many texts at once, with numpy over the UTF-8 buffer of an Arrow column.

Words are runs of characters other than space and the control characters tab
to carriage return, with A-Z folded to a-z.  A word's hash is the sum of its
bytes' values times a random number for each place, modulo 2^64, read off a
running sum, so a text costs a few array passes however many words it has.
Unlike powers of one base, random numbers leave no pattern of letters whose
sums agree.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; text i is bytes[offsets[i]:offsets[i + 1]], NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def spans(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(first - before, lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=1)
def _weights(n: int) -> np.ndarray:
    """Random odd numbers, one per place in a word; the same on every machine, and for every ``n``."""
    return np.random.Generator(np.random.PCG64(20_240_630)).integers(0, 1 << 64, n, np.uint64, endpoint=False) | np.uint64(1)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The hash of each byte span data[starts:ends]; spans ascend and don't overlap."""
    if not len(starts):
        return np.empty(0, np.uint64)
    room = np.diff(starts, append=len(data))
    # An array of numbers is eight times the text, so no more than three are held at once.
    place = np.arange(int(starts[0]), len(data))
    place -= np.repeat(starts, room)
    values = _weights(1 << max(12, int(room.max()).bit_length()))[place]
    del place
    values *= _byte_values(fold_case)[data[starts[0]:]]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=total[starts[0] + 1:])
    return mix(total[ends] - total[starts] + (ends - starts).astype(np.uint64) * _GOLDEN)


#: Bytes that are part of a word; the others part them.
VISIBLE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def words(data: np.ndarray, offsets: np.ndarray, of_word: np.ndarray = VISIBLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the word spans of all texts; text i has words first[i] to first[i + 1]."""
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = of_word[data]
    here = inside[1:-1]
    starts, ends = here & ~inside[:-2], here & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = here[edges]
    ends[edges - 1] = here[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, of_word: np.ndarray = VISIBLE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the folded word hashes of all texts, text i's at first[i] to first[i + 1]."""
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets, of_word)
    return span_hashes(data, starts, ends, fold_case=True), first


def pieces(batch: pa.RecordBatch, column: str, limit: int = 2 << 20):
    """``batch`` in slices of about ``limit`` text bytes at most, so that long texts don't add up in memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
