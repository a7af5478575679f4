"""Words of whole texts as 64-bit hashes, for a column of texts at a time.

A text column arrives in Python tasks as one buffer of UTF-8 bytes. Words are
found and hashed in that buffer with array operations, so a task needs a few
nanoseconds per byte and no Python object per word. Long columns and long
texts are worked through in blocks of ``BLOCK`` bytes, cut between words.

A word's hash is a polynomial of its bytes modulo 2**64, taken as a
difference of running sums and mixed afterwards. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_SPACE = _bytes_in((0x09, 0x0D), (0x20, 0x20))
#: All ASCII but digits and letters part words.
NOT_ALPHANUMERIC = _bytes_in((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK, 1 << (n - 1).bit_length())
    if size not in _powers:
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
        up[0] = down[0] = 1
        tables = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size > BLOCK:  # a block without a single break is rare; its tables aren't kept
            return tables
        _powers[size] = tables
    return _powers[size]


class Words(NamedTuple):
    """Words of a column of texts, in order."""

    hashes: np.ndarray  #: uint64, one for each word
    starts: np.ndarray  #: byte position of each word in ``data``
    first: np.ndarray  #: for each text the index of its first word, then the number of words
    data: np.ndarray  #: the bytes of all texts
    at: np.ndarray  #: where each text begins in ``data``, then its length


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, and where each text begins; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def _blocks(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    low, size = 0, BLOCK
    while low < len(data):
        high = min(low + size, len(data))
        if high < len(data):
            gaps = np.flatnonzero(breaks[data[low:high]])
            if not len(gaps):
                size *= 2
                continue
            high = low + int(gaps[-1]) + 1
        yield low, high
        low, size = high, BLOCK


def words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Hash every word of every text; ``breaks`` says which bytes part words."""
    data, at = text_bytes(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _blocks(data, breaks):
        block = data[low:high]
        inside = ~breaks[block]
        edges = at[np.searchsorted(at, low, "right"):np.searchsorted(at, high)] - low
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[edges] = False
        after[edges - 1] = False
        begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        up, down = _powers_up_to(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * up[:len(block)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * down[begin]))
        starts.append(begin + low)
    all_starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), all_starts, np.searchsorted(all_starts, at), data, at)


def hash_words(phrase: str, breaks: np.ndarray = NOT_ALPHANUMERIC) -> np.ndarray:
    """The hashes of the words of one phrase."""
    return words(pa.array([phrase]), breaks).hashes
