"""Token ids of texts whose pieces are encoded once and then looked up."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np

#: Beyond this many pieces a cache forgets its older half, which bounds a worker's memory.
MAX_PIECES = 300_000


class PieceCache:
    """Remembers the ids of pieces.

    ``encode`` gets new pieces, all distinct. It returns them in an order of its choice, with
    all their ids in that order in one array, and the number of ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]], most: int = MAX_PIECES):
        self.encode, self.most = encode, most
        self.places: dict[str, int] = {}
        self.firsts, self.sizes, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _forget_half(self) -> None:
        half = len(self.places) // 2
        self.places = {piece: place - half for piece, place in self.places.items() if place >= half}
        self.flat = self.flat[self.firsts[half]:].copy()
        self.firsts, self.sizes = self.firsts[half:] - self.firsts[half], self.sizes[half:].copy()

    def ids(self, pieces: list[str], counts: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each; the texts have ``counts`` of the pieces each."""
        if len(self.places) > self.most:
            self._forget_half()
        at = np.fromiter(map(self.places.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            unseen = [pieces[i] for i in missing.tolist()]
            new, ids, sizes = self.encode(list(set(unseen)))
            self.places.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new)), strict=True))
            self.firsts = np.concatenate([self.firsts, len(self.flat) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.flat = np.concatenate([self.flat, ids.astype(np.uint32)])
            at[missing] = np.fromiter(map(self.places.__getitem__, unseen), np.int64, len(unseen))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.flat[np.repeat(self.firsts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        upto = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        return ids, np.diff(upto)
