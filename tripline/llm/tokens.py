"""Words of UTF-8 texts as 64-bit hashes, worked out for many documents at once.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tripline.llm.blocks import MIX

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(raw: np.ndarray, solid: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the solid bytes from each start to the next."""
    raw, solid, starts = raw[starts[0] :], solid[starts[0] :], starts - starts[0]
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    powers = np.full(int(place.max()) + 2, _STEP, np.uint64)
    powers[0] = 1
    value = _BYTES[raw] * np.multiply.accumulate(powers)[place]
    value[~solid] = 0
    return mixed(np.add.reduceat(value, starts))


def word_starts(raw: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and where each word starts; ``gap`` marks the bytes between words."""
    solid = ~gap[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    starts_of_docs = offsets[:-1][np.diff(offsets) > 0]
    begins[starts_of_docs] = solid[starts_of_docs]
    return solid, np.flatnonzero(begins)


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each document's words begin (one more at the end)."""
    solid, starts = word_starts(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return hashes(LOWER[raw], solid, starts), np.searchsorted(starts, offsets)


def strings(raw: np.ndarray, solid: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The word that begins at each start, as text."""
    ends = np.append(np.cumsum(solid, dtype=np.int64)[starts] - 1, np.count_nonzero(solid)) if len(starts) else np.zeros(1, np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(raw[solid]))
