"""Static binary-fuse filters: about nine bits per key, three reads per question, no false negatives.

Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022).
Each key owns one slot in three neighbouring segments; the filter stores one
byte per slot so that the three bytes of every key XOR to its fingerprint.
Building peels all keys that are alone in some slot, wave by wave, and fills the
slots in the opposite order; every wave is a few numpy operations.
"""

from __future__ import annotations

import math
import struct

import numpy as np

from loanrisk.llm.bytehash import mix

_HEAD = struct.Struct("<QII")


def _places(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots (3 x keys) and fingerprints of the keys."""
    a = mix(keys + np.uint64(seed))
    b = mix(a + np.uint64(1))
    first = ((a >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inner = [b & np.uint64(length - 1), (b >> np.uint64(20)) & np.uint64(length - 1), (b >> np.uint64(40)) & np.uint64(length - 1)]
    slots = np.stack([(first + np.uint64(i)) * np.uint64(length) + inner[i] for i in range(3)]).astype(np.int64)
    return slots, (a & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of 64-bit keys, as bytes to store beside the snapshot."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    length = 1 << min(18, max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    spread = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    seed = 0
    while True:
        segments = max(1, math.ceil(n * spread / length) - 2)
        slots, prints = _places(keys, seed, length, segments)
        order = _peel(slots, (segments + 2) * length)
        if order is not None:
            break
        seed += 1
        spread *= 1.02
    cells = np.zeros((segments + 2) * length, np.uint8)
    for owners, at in reversed(order):
        own = slots[:, owners]
        cells[at] = 0
        cells[at] = prints[owners] ^ cells[own[0]] ^ cells[own[1]] ^ cells[own[2]]
    return _HEAD.pack(seed, length, segments) + cells.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of (keys, the slot in which each was alone), or None where some keys always share all their slots."""
    n = slots.shape[1]
    flat, ids = slots.ravel(), np.tile(np.arange(n, dtype=np.float64), 3)
    count, total = np.bincount(flat, minlength=size), np.bincount(flat, ids, size)
    waves, left = [], n
    while left:
        alone = np.flatnonzero(count == 1)
        if not len(alone):
            return None
        owners, which = np.unique(total[alone].astype(np.int64), return_index=True)
        waves.append((owners, alone[which]))
        for row in slots[:, owners]:
            np.subtract.at(count, row, 1)
            np.subtract.at(total, row, owners)
        left -= len(owners)
    return waves


def may_contain(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """False where a key is certainly not in the set; one in 256 strangers passes."""
    seed, length, segments = _HEAD.unpack_from(stored)
    cells = np.frombuffer(stored, np.uint8, offset=_HEAD.size)
    slots, prints = _places(keys.astype(np.uint64), seed, length, segments)
    return (cells[slots[0]] ^ cells[slots[1]] ^ cells[slots[2]]) == prints
