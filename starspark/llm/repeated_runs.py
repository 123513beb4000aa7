"""Stretches of words that repeat with a period, such as looping generated text or copied menus.

A run is a stretch with smallest period q (words q apart are equal) that repeats at least
``repeats`` times, has at least ``shortest`` words and can't be extended on either side. A run of
r periods covers r neighbouring points of the grid 0, q, 2q, ..., so only grid points that begin r
equal ones are candidates. Longest common extensions, forwards and backwards, then give the run's
exact ends. They come from grammars of the texts that have candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from starspark.llm.documents import map_texts
from starspark.llm.recompression import Grammar
from starspark.llm.words import groups, hash_words, mix

SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class Runs:
    """Which repetitions count as runs."""

    repeats: int = 4
    shortest: int = 6


def _candidates(symbols: np.ndarray, before: np.ndarray, longest: int, repeats: int) -> np.ndarray:
    """Rows of first position, last position and period: grid points that each begin ``repeats`` equal ones.

    ``before`` has the position before each text.
    """
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, longest // repeats + 1):
        grid = symbols[::period]
        same = grid[1:] == grid[:-1]
        hit = same[: len(same) - repeats + 2]
        for k in range(1, repeats - 1):
            hit = hit & same[k: len(hit) + k]
        if not hit.any():
            continue
        at = np.flatnonzero(hit)
        # Grid points can step over the border between two texts.
        at = at[np.searchsorted(before, at * period) == np.searchsorted(before, (at + repeats - 1) * period)]
        if len(at):
            first = at[np.diff(at, prepend=-2) > 1]
            last = at[np.diff(at, append=len(symbols) + 1) > 1]
            found.append(np.stack([first * period, last * period, np.full(len(first), period)], axis=1))
    return np.concatenate(found)


def _extended(symbols: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Rows of start, end and period: the longest stretches with their period around the candidates' grid points."""
    forwards, backwards, last = Grammar(symbols), Grammar(symbols[::-1]), len(symbols) - 1
    found = [np.zeros((0, 3), np.int64)]
    while len(candidates):
        at, until, period = candidates.T
        ends = at + forwards.extensions(at, at + period)
        starts = at - backwards.extensions(last - at + 1, last - at - period + 1)
        found.append(np.stack([starts, ends + period, period], axis=1))
        # Grid points after the mismatch at ``ends`` belong to other stretches.
        candidates = np.stack([at + ((ends - at) // period + 1) * period, until, period], axis=1)
        candidates = candidates[candidates[:, 0] <= until]
    return np.concatenate(found)


def runs_of(hashes: np.ndarray, bounds: np.ndarray, how: Runs = Runs()) -> np.ndarray:
    """Rows of text number, start, length and period of all runs, sorted; text t has the words ``bounds[t]`` to ``bounds[t + 1]``."""
    sizes = np.diff(bounds)
    # A symbol of its own before each text and after the last one keeps runs within texts.
    owner = np.repeat(np.arange(len(sizes)), sizes)
    symbols = mix(np.arange(len(hashes) + len(sizes) + 1, dtype=np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    symbols[np.arange(len(hashes)) + owner + 1] = hashes
    before = bounds + np.arange(len(sizes) + 1)
    candidates = _candidates(symbols, before, int(sizes.max(initial=0)), how.repeats)
    with_runs = np.zeros(len(sizes) + 1, bool)
    with_runs[np.searchsorted(before, candidates[:, 0]) - 1] = with_runs[-1] = True
    kept = np.repeat(with_runs, np.append(sizes + 1, 1))
    moved = (np.arange(len(symbols)) - np.cumsum(kept) + 1)[candidates[:, 0]]
    found = _extended(symbols[kept], candidates - np.stack([moved, moved, np.zeros_like(moved)], axis=1))
    start, length, period = np.flatnonzero(kept)[found[:, 0]], found[:, 1] - found[:, 0], found[:, 2]
    text = np.searchsorted(before, start) - 1
    found = np.stack([text, start - before[text] - 1, length, period], axis=1)
    found = found[length >= np.maximum(how.shortest, how.repeats * period)]
    found = found[np.lexsort(found.T[::-1])]
    # A stretch is also found with multiples of its smallest period, which comes first.
    return found[np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))[: len(found)]]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words that no run holds after its first period, joined by one space."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def find_runs(docs: DataFrame, how: Runs = Runs()) -> DataFrame:
    """``doc_id``, the text's ``runs`` by start and period, and the text ``collapsed`` to the first period of each.

    Words are separated by spaces and the control characters from tab to carriage return, and
    numbered from 0. A text without words (null, empty) has no runs and collapses to an empty
    text. Repeated rows each give a row, and a null id stays null. A text may be of any length;
    the work grows with its number of words times their logarithm.
    """

    def score(texts: list[str]) -> dict:
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        runs, collapsed = [], []
        for first, last in groups(data):
            found = runs_of(*hash_words(data[first:last]), how)
            ends = np.searchsorted(found[:, 0], np.arange(last - first + 1))
            for k, text in enumerate(data[first:last]):
                own = found[ends[k]:ends[k + 1], 1:]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
                collapsed.append(_collapsed(text.split(), own))
        return {"runs": runs, "collapsed": collapsed}

    return map_texts(docs, score, SCHEMA)
