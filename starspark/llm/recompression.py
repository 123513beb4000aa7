"""A run-length grammar of a sequence, made by recompression, and longest common extensions from it.

Two steps alternate until one symbol is left. Block compression names each maximal stretch of one
symbol; pair compression deals the symbols into left and right ones and names each left symbol
with the right one after it. Equal stretches are thereby cut alike but for their ends, so two
positions are compared in a number of steps that grows with the logarithm of the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starspark.llm.words import mix

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Level:
    """Symbols of one level, and how the next level groups them into phrases."""

    names: np.ndarray
    heads: np.ndarray  # each phrase's first symbol, and the number of symbols at the end
    phrase: np.ndarray  # each symbol's phrase
    blocks: bool  # phrases are stretches of one symbol, not pairs


def _group(names: np.ndarray, step: int) -> tuple[Level, np.ndarray]:
    """One compression step: the level with its phrases, and the phrases' names (equal for equal phrases only)."""
    blocks = step % 2 == 0
    begins = np.ones(len(names), bool)
    if blocks:
        begins[1:] = names[1:] != names[:-1]
    else:
        right = (mix(names + np.uint64(step)) & np.uint64(1)).astype(bool)
        begins[1:] = right[:-1] | ~right[1:]
    heads = np.append(np.flatnonzero(begins), len(names))
    length = np.diff(heads)
    named, long = names[heads[:-1]], length > 1
    first = heads[:-1][long]
    second = length[long].astype(np.uint64) if blocks else names[first + 1]
    named[long] = mix(mix(names[first] * _FACTOR + np.uint64(step)) + second)
    return Level(names, heads, np.cumsum(begins) - 1, blocks), named


class Grammar:
    """The grammar of ``symbols``, 64-bit values of which the last occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        step = 0
        while len(symbols) > 1:
            level, symbols = _group(symbols, step)
            self.levels.append(level)
            step += 1
        self.top = symbols

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of different positions, how many symbols from there on agree."""
        i, j = left.copy(), right.copy()
        mismatch = np.full(len(i), len(self.levels))  # the level at which a pair was found to differ
        going = np.arange(len(i))
        for number, level in enumerate(self.levels):
            same = level.names[i[going]] == level.names[j[going]]
            mismatch[going[~same]] = number
            going = going[same]
            a, b = i[going], j[going]
            # Symbols inside a phrase are passed first, so that both positions begin a phrase.
            inside = (level.heads[level.phrase[a]] != a) | (level.heads[level.phrase[b]] != b)
            step = np.where(inside, np.minimum(level.heads[level.phrase[a] + 1] - a, level.heads[level.phrase[b] + 1] - b), 0)
            a, b = a + step, b + step
            begin = (level.heads[level.phrase[a]] == a) & (level.heads[level.phrase[b]] == b)
            i[going], j[going] = np.where(begin, level.phrase[a], a), np.where(begin, level.phrase[b], b)
            mismatch[going[~begin]] = number
            going = going[begin]
        for number in range(len(self.levels) - 1, -1, -1):
            level = self.levels[number]
            down = np.flatnonzero(mismatch > number)
            x, y = i[down], j[down]
            a, b = level.heads[x], level.heads[y]
            both = np.minimum(level.heads[x + 1] - a, level.heads[y + 1] - b) if level.blocks else 1
            step = np.where(level.names[a] == level.names[b], both, 0)
            i[down], j[down] = a + step, b + step
        return i - left
