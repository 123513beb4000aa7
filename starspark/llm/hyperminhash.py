"""HyperMinHash signatures of hash sets: each bucket keeps the leading-zero count and the first
mantissa bits of its smallest hash, in 16 bits."""

from __future__ import annotations

import numpy as np

from starspark.llm.words import mix

MANTISSA_BITS = 10


def compress(smallest: np.ndarray) -> np.ndarray:
    """Leading-zero count (6 bits) and the 10 bits after the first one bit, as one 16-bit register."""
    value = smallest | np.uint64(1)
    zeros = np.zeros(value.shape, np.uint64)
    for step in (32, 16, 8, 4, 2, 1):
        low = value < np.uint64(1) << np.uint64(64 - step)
        value = np.where(low, value << np.uint64(step), value)
        zeros += np.where(low, np.uint64(step), np.uint64(0))
    mantissa = (value << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def signatures(values: np.ndarray, firsts: np.ndarray, buckets: int) -> np.ndarray:
    """One row of registers per set; the set ``i`` is ``values[firsts[i]:firsts[i + 1]]``.

    A bucket that no element falls into takes the smallest value of the whole set under a hash
    function of its own, so small sets also give ``buckets`` comparable registers. The registers
    of an empty set mean nothing.
    """
    sets = len(firsts) - 1
    smallest = np.full(sets * buckets, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(firsts))
    cell = owner * buckets + (values % np.uint64(buckets)).astype(np.int64)
    np.minimum.at(smallest, cell, mix(values))
    filled = np.zeros(sets * buckets, bool)
    filled[cell] = True
    smallest, filled = smallest.reshape(sets, buckets), filled.reshape(sets, buckets)
    seeds = mix(np.arange(1, buckets + 1, dtype=np.uint64))
    for i in np.flatnonzero(~filled.all(axis=1) & (np.diff(firsts) > 0)):
        empty = np.flatnonzero(~filled[i])
        own = values[firsts[i]:firsts[i + 1]]
        smallest[i, empty] = mix(own[None, :] ^ seeds[empty][:, None]).min(axis=1)
    return compress(smallest)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each run of ``rows`` registers; equal keys make two sets candidates."""
    bands = registers.shape[1] // rows
    parts = registers[:, : bands * rows].reshape(len(registers), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def estimated_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of set pairs from their registers, less the matches chance alone makes.

    Registers of different values agree when both the leading-zero count and the mantissa do;
    for equally sized sets the zero counts agree with probability 1/3.
    """
    chance = 1 / (3 * (1 << MANTISSA_BITS))
    return np.clip(((left == right).mean(axis=-1) - chance) / (1 - chance), 0, 1)
