"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search walks over a text once. For every end position it keeps a back-pointer to the last
piece of the best segmentation up to there. Only positions within the longest piece's reach can
still be continued, so the window is that long, and ids are final as soon as the paths from all
its positions meet at one boundary.

In a model trained by merging pairs (BPE), the best segmentation is the one that the merges
lead to. It can be searched the same way: a sequence of pieces is what merging yields exactly if
that holds for each two neighbours, so a path may only grow by a piece that stands beside its last one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starspark.llm.documents import map_texts
from starspark.llm.piece_cache import PieceCache
from starspark.llm.words import groups

SPACE = "▁"

#: Pairs of characters are told apart by a hash below this; those that share one are only cut less often.
_PAIRS = 1 << 22


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _pair_hashes(characters: np.ndarray) -> np.ndarray:
    """A hash of each character and the next one."""
    return (characters[:-1] * np.uint32(2_654_435_761) + characters[1:] * np.uint32(40_503)) % np.uint32(_PAIRS)


class PieceModel:
    """Encoder and decoder for a BPE model file with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        reader = SentencePieceProcessor(model_file=path)
        self.pieces = [reader.id_to_piece(i) for i in range(reader.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: reader.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(len(self.pieces)) if reader.is_byte(i)}
        self.longest = max(map(len, self.ids), default=1)
        self.beside: dict[tuple[str, str], bool] = {}
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no byte fallback")
        if reader.normalize("ﬁ  a") != f"{SPACE}ﬁ{SPACE}{SPACE}a":
            raise ValueError(f"{path} normalises texts")

    def merged(self, text: str) -> list[str]:
        """The pieces that merging neighbours, best score first, makes of a short text."""
        parts = list(text)
        while True:
            found = [(-self.scores[m], i) for i in range(len(parts) - 1) if (m := parts[i] + parts[i + 1]) in self.scores]
            if not found:
                return parts
            _, i = min(found)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def stand_together(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` as they are when they are neighbours."""
        known = self.beside.get((left, right))
        if known is None:
            if len(self.beside) > 1 << 20:
                self.beside.clear()
            known = self.beside[left, right] = self.merged(left + right) == [left, right]
        return known

    @cached_property
    def sizes(self) -> dict[str, list[int]]:
        """The sizes of the pieces that end in two given characters, longest first."""
        found: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                found.setdefault(piece[-2:], set()).add(len(piece))
        return {ending: sorted(sizes, reverse=True) for ending, sizes in found.items()}

    def _extend(self, last: list[str], text: str, done: int, end: int) -> None:
        """Continues a search up to position ``end``.

        ``last`` holds, for each position from the final boundary ``done`` on, the last piece of the
        segmentation up to there.
        """
        ids, beside, sizes = self.ids, self.beside, self.sizes
        for at in range(done + len(last), end + 1):
            for size in sizes.get(text[at - 2:at], ()) if at > 1 else ():
                start = at - size
                if start >= done and (piece := text[start:at]) in ids:
                    if not start:
                        break
                    fits = beside.get((last[start - done], piece))
                    if self.stand_together(last[start - done], piece) if fits is None else fits:
                        break
            else:
                piece = text[at - 1]
            last.append(piece)

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of a text in which spaces are already marked; characters without a piece come alone."""
        last, done, end = [""], 0, 0
        while end < len(text):
            end = min(end + 8 * self.longest, len(text))
            self._extend(last, text, done, end)
            if end < len(text) and (boundary := self._meeting_point(last)):
                yield from _path(last, boundary)
                last, done = last[boundary:], done + boundary
        yield from _path(last, len(last) - 1)

    def _meeting_point(self, last: list[str]) -> int:
        """The last boundary that the paths from all positions that can still be continued share."""
        live = set(range(max(0, len(last) - self.longest), len(last)))
        while len(live) > 1:
            furthest = max(live)
            live.remove(furthest)
            live.add(furthest - len(last[furthest]))
        return live.pop()

    def _ids(self, pieces: Iterable[str]) -> list[int]:
        """Ids of pieces; a character without one becomes its bytes."""
        ids: list[int] = []
        for piece in pieces:
            known = self.ids.get(piece)
            if known is None:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            else:
                ids.append(known)
        return ids

    def encode_marked(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text, in which spaces are already marked.

        A search depends only on what came before a position. In sorted order it goes on from the
        beginning that a text shares with the one before it.
        """
        before, last = "", [""]
        for text in texts:
            if len(text) > 8 * self.longest:
                yield self._ids(self.segments(text))
                continue
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            self._extend(last, text, 0, len(text))
            before = text
            yield self._ids(_path(last, len(text)))

    @cached_property
    def neighbours(self) -> np.ndarray:
        """Marks the hashes of characters that stand side by side in a piece."""
        marks = np.zeros(_PAIRS, bool)
        marks[_pair_hashes(_characters("".join(chain.from_iterable((p[i:i + 2] for i in range(len(p) - 1)) for p in self.ids))))[::2]] = True
        return marks

    def _searched(self, new: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        new.sort()
        ids = list(self.encode_marked(new))
        return new, np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _cut(self, new: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The ids of new words, which are cut between characters that no piece holds side by side: all paths meet there."""
        text = "".join(new)
        begins = np.ones(len(text) + 1, bool)
        begins[1:-1] = ~self.neighbours[_pair_hashes(_characters(text))]
        words = np.concatenate([[0], np.cumsum(list(map(len, new)))])
        begins[words] = True
        cuts = np.flatnonzero(begins)
        edges = cuts.tolist()
        parts = [text[a:b] for a, b in zip(edges, edges[1:])]
        return new, *self.parts.ids(parts, np.diff(np.searchsorted(cuts, words)))

    @cached_property
    def parts(self) -> PieceCache:
        return PieceCache(self._searched)

    @cached_property
    def cache(self) -> PieceCache:
        return PieceCache(self._cut)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the number of ids of each text.

        No piece holds a space after another character, so all paths meet before such a space:
        texts are cut there, and each distinct part is searched once.
        """
        parts = [_parts(t) for t in texts]
        return self.cache.ids(list(chain.from_iterable(parts)), list(map(len, parts)))

    @cached_property
    def _spelled(self) -> list[bytes]:
        spelled = [p.encode() for p in self.pieces]
        for value, i in self.bytes.items():
            spelled[i] = bytes([value])
        for i in range(len(spelled)):
            if self.pieces[i] not in self.ids and i not in self.bytes.values():
                spelled[i] = b""
        return spelled

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` got, except that a literal space mark comes back as a space."""
        return b"".join(map(self._spelled.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _path(last: list[str], end: int) -> list[str]:
    """The pieces that lead to a position, in order."""
    path = []
    while end:
        path.append(last[end])
        end -= len(last[end])
    return path[::-1]


def _parts(text: str) -> list[str]:
    """A text with marked spaces, cut before each space that follows another character."""
    if not text:
        return []
    parts, run = [], ""
    for word in text.replace(SPACE, " ").split(" "):
        run += SPACE
        if word:
            parts.append(run + word)
            run = ""
    return [*parts, run] if run else parts


_MODELS: dict[str, PieceModel] = {}


def load(path: str) -> PieceModel:
    """The model of a file, read once per process."""
    return _MODELS.get(path) or _MODELS.setdefault(path, PieceModel(path))


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and ``exact`` of every document.

    ``exact`` tells whether decoding the ids gives the text back. Null texts count as empty and
    have no ids; repeated rows each give a row. ``model`` is a file that every executor has.
    """

    def encode(texts: list[str]) -> dict:
        pieces, counts, ids, exact = load(model), [], [], []
        for first, last in groups(texts):
            flat, sizes = pieces.encode(texts[first:last])
            each = np.split(flat.astype(np.int32), np.cumsum(sizes)[:-1])
            counts.append(sizes)
            ids += each
            exact += [pieces.decode(i) == t for i, t in zip(each, texts[first:last], strict=True)]
        return {"n_tokens": np.concatenate(counts), "token_ids": ids, "exact": exact}

    return map_texts(docs, encode, "n_tokens bigint, token_ids array<int>, exact boolean")


def model_file(folder: str | None = None) -> str:
    """The 32,000-piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
