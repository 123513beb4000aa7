"""Vectorised hashing of the words and word shingles of many texts at once.

Words are runs of bytes other than space and the control characters tab to carriage return.
A word's 64-bit hash is a polynomial over random byte weights, taken from prefix sums over the
whole buffer, so a text costs a few array operations and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_RANDOM = np.random.default_rng(7)
_WEIGHT = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Texts are hashed in groups of about this many bytes and at most this many texts, which bounds
#: the working arrays.
GROUP_BYTES = 1 << 20
GROUP_TEXTS = 2048


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, GROUP_BYTES + 1), _powers(_INVERSE, GROUP_BYTES + 1)


def groups(texts: Sequence[bytes], group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most about ``group_bytes`` bytes; a longer text is alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and (size + len(text) >= group_bytes or i - first == GROUP_TEXTS):
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def hash_words(texts: Sequence[bytes], in_word: np.ndarray = _IN_WORD, beginnings: Sequence[int] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words of the texts in order, and each text's first word (one more at the end).

    ``in_word`` tells for each byte value whether it belongs to words. For each number of bytes in
    ``beginnings`` another array follows, with the hashes of the words' first so many bytes.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = in_word[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_WEIGHT[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    begun = [mix((sums[np.minimum(starts + n, ends)] - sums[starts]) * down[starts]) for n in beginnings]
    return hashes, np.searchsorted(starts, offsets), *begun


def hash_shingles(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words within each text, and each text's first run.

    A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    firsts = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=firsts[1:])
    at = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], runs)
    left = np.repeat(np.minimum(counts, words), runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(words):
        more = left > k
        if more.all():
            out = mix(out * np.uint64(_BASE) + hashes[at + k])
        else:
            out[more] = mix(out[more] * np.uint64(_BASE) + hashes[at[more] + k])
    return out, firsts


def distinct_per_text(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, sorted, and each text's first one."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(firsts)))


def shingle_sets(texts: Sequence[str], words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of texts: the first one's position, their distinct shingle hashes and where each text's begin.

    Letters A to Z count as lower case.
    """
    data = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    for first, last in groups(data):
        yield first, *distinct_per_text(*hash_shingles(*hash_words(data[first:last]), words))
