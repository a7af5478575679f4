"""Sets of word shingles, and parity sketches that bound how far two sets differ.

A parity sketch deals the shingles of a set into parts by their hash and
keeps the exclusive or of each part. Changing one shingle changes one part at
most, so the number of parts in which two sketches differ is never more than
the number of shingles in which the sets differ. If at most k shingles may
differ, then of more than k parts at least one is equal: sets that are similar
enough share a (part, value) key, and only sets with a common key need to be
compared.

How many shingles may differ depends on the sizes of both sets, so sizes are
cut into bands, each with its own number of parts. A set gives keys for the
band of its own size and, as the smaller partner, for the next one.

There are somewhat more parts than needed, so similar sets share several keys.
Each set can then leave out its most common keys, those that come from
passages which many texts share, and still meets every similar set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marquee.llm.words import mix, words

_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct runs of ``width`` words of each text as sorted hashes.

    A text with fewer words has one shingle, all its words; one without words,
    or null, has none.
    """
    found = words(texts)
    n = len(found.hashes)
    padded = np.concatenate((found.hashes, np.zeros(width, np.uint64)))
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs += padded[i:i + n] * _WEIGHTS[i]
    runs = mix(runs)
    sets = []
    for low, high in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if 0 < high - low < width:
            whole = (found.hashes[low:high] * _WEIGHTS[:high - low]).sum(keepdims=True)
            sets.append(mix(whole + np.uint64(high - low)))
        else:
            sets.append(_distinct(runs[low:max(low, high - width + 1)]))
    return sets


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit for each residue of the hashes: whether an odd number of shingles has it.

    The number of bits is the power of two from twice to four times the size of
    the set, at least 512. Half as many bits are the exclusive or of both halves.
    """
    count = max(512, 2 << len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(count - 1)).astype(np.int64), minlength=count) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


class SizeBands:
    """The bands of set sizes for one least similarity, in percent."""

    def __init__(self, percent: int) -> None:
        if not 50 <= percent <= 100:
            raise ValueError("the least similarity must be from 50 to 100 percent")
        self.percent, bounds = percent, [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
        self.bounds = np.array(bounds)

    def most_different(self, total: int) -> int:
        """How many shingles may differ between similar sets with so many in all."""
        return (100 - self.percent) * total // (100 + self.percent)

    def band(self, size: int) -> int:
        return int(np.searchsorted(self.bounds, size, "right")) - 1

    def keys(self, shingles: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The keys of which similar sets share at least one, and how many more than one.

        Keys of even bands are even and those of odd bands odd; the second result
        has a number for either. A set can do without so many of its keys if every
        set leaves out those that come first in one common order.
        """
        n, spare = len(shingles), [0, 0]
        if not n:
            return np.zeros(0, np.uint64), spare
        band = self.band(n)
        found = []
        for b in (band, band + 1) if 100 * n >= self.percent * int(self.bounds[band + 1]) else (band,):
            keys, spare[b & 1] = self._band_keys(shingles, b)
            found.append(keys)
        return np.concatenate(found), spare

    def _band_keys(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        different = self.most_different(2 * (int(self.bounds[band + 1]) - 1))
        parts = different + 1 + (different and 2 + different // 6)
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        number, value = part[begin], np.bitwise_xor.reduceat(shingles, begin)
        spare = len(begin) - different - 1
        if spare < 0:
            # Too few parts hold anything: the equal part may be an empty one.
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), number)
            number, value = np.concatenate((number, empty)), np.concatenate((value, np.zeros(len(empty), np.uint64)))
        keys = mix(value + _WEIGHTS[1] * (number + np.uint64(band << 32)))
        return keys & ~np.uint64(1) | np.uint64(band & 1), max(0, spare)
