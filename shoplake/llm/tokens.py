"""Word hashes of whole Arrow text columns, computed with numpy.

A column's UTF-8 bytes are handled as one array, a few megabytes at a time, so
there is no Python call per word and memory stays bounded however many rows a
batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_TOP = np.uint64(32)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> _TOP)) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> _TOP)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> _TOP)


class WordKind:
    """Which bytes belong to words; A-Z count as a-z where ``fold`` is set."""

    def __init__(self, is_word: Callable[[int], bool], fold: bool = True):
        self.inside = np.array([is_word(b) for b in range(256)])
        rows = np.arange(8 * 256, dtype=np.uint64).reshape(8, 256)
        table = mix64(rows + np.uint64(1))
        if fold:
            table[:, 65:91] = table[:, 97:123]
        table[:, ~self.inside] = 0
        self.table = table.ravel()


VISIBLE = WordKind(lambda b: b not in (9, 10, 11, 12, 13, 32))
ALNUM = WordKind(lambda b: b >= 128 or chr(b).isalnum())


@dataclass
class Words:
    """The words of some consecutive rows of a text column."""

    row: int              # first row
    data: np.ndarray      # their UTF-8 bytes
    hashes: np.ndarray    # per word
    starts: np.ndarray    # per word: its first byte in ``data``
    ends: np.ndarray      # per word: the byte after it
    bounds: np.ndarray    # per row: its first word; one more entry at the end
    offsets: np.ndarray   # per row: its first byte; one more entry at the end


def words_of(texts: pa.Array, kind: WordKind, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Go through a text column in runs of rows of about ``slice_bytes``; a
    longer row stands alone.  NULL has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield _words(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], kind)
        row = stop


def _words(row: int, data: np.ndarray, offsets: np.ndarray, kind: WordKind) -> Words:
    n = len(data)
    inside = kind.inside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < n]
    first[begins] = inside[begins]  # a word never runs on into the next row
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(row, data, np.zeros(0, np.uint64), starts, ends, bounds, offsets)
    # a byte's share of the hash depends on its place: a table for each of
    # eight places, and a power of an odd number for every eight bytes
    data_in = data[starts[0]:]
    place = np.arange(starts[0], n, dtype=np.int64) - np.repeat(starts, np.diff(starts, append=n))
    share = kind.table[((place & 7) << 8) | data_in]
    far = np.flatnonzero(place >= 8)
    with np.errstate(over="ignore"):
        if len(far):
            powers = np.cumprod(np.full(int(place.max() >> 3) + 1, 0x9E3779B97F4A7C15, np.uint64))
            share[far] *= powers[(place[far] >> 3) - 1]
        hashes = np.add.reduceat(share, starts - starts[0])
    return Words(row, data, mix64(hashes + (ends - starts).astype(np.uint64)), starts, ends, bounds, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, row after row, and where each
    row's begin.  A row with fewer words, but not none, has one: all of them."""
    h, counts = words.hashes, np.diff(words.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(begins[-1]) + np.repeat(words.bounds[:-1] - begins[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    out = np.zeros(begins[-1], np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            there = length > k
            nth = h[np.minimum(at + k, max(len(h) - 1, 0))] if len(h) else h
            out = np.where(there, mix64(out + nth + np.uint64(k + 1)), out)
    return out, begins
