"""Benchmark passages in documents, by SimHash of windows as long as the benchmark items.

A window of a document is worth a fingerprint only if it shares a word shingle with an item, so
windows are laid where shared shingles line up and where a run of them begins. A window's
fingerprint is compared with those of all items, and for items within 80 of 256 bits the weighted
shingle similarity decides.

Fingerprints count a shingle's second occurrence as another shingle. However often words repeat,
two texts at a similarity of 0.8 then differ in each bit with a probability of at most 0.19, and
are further apart than 80 bits with one of less than 0.000001.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starspark.llm.words import groups, hash_shingles, hash_words, mix

WORDS = 5
SIMILARITY = 0.8
RADIUS = 80
#: A pass over the documents takes at most about this many items, so the index that goes to all tasks is small.
ITEMS_PER_PASS = 20_000

#: Beyond ASCII: all but letters and digits. Accents and vowel signs are among these, but belong to words.
_OTHER = re.compile(r"[^\w\x00-\x7f]")
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Each gives 64 bits of a fingerprint.
_SALTS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def _spaced(text: str) -> str:
    """``text`` with a space for each quote, dash, space or other sign beyond ASCII that isn't part of a word."""
    return text if text.isascii() else _OTHER.sub(lambda m: m[0] if unicodedata.category(m[0])[0] == "M" else " ", text)


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words are runs of letters and digits, in lower case."""
    return hash_words([_spaced(t.lower()).encode("utf-8", "surrogatepass") for t in texts], _LETTERS)


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """SimHash of a window: each of 256 bits is the majority of that bit among the hashes of its numbered shingles."""
    ordered = np.sort(shingles)
    number = (np.arange(len(ordered)) - np.searchsorted(ordered, ordered)).astype(np.uint64)
    hashes = mix(mix(ordered + number)[:, None] ^ _SALTS).view(np.uint8)
    ones = sum(np.unpackbits(hashes[k:k + 4096], axis=1).sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), 4096))
    return np.packbits(2 * ones >= len(shingles)).view(np.uint64)


def weighted_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Common shingles over all shingles, each with the number of times it occurs."""
    values, counts = np.unique(np.concatenate([left, right]), return_counts=True)
    own = np.bincount(np.searchsorted(values, left), minlength=len(values))
    return float(np.minimum(own, counts - own).sum() / max(np.maximum(own, counts - own).sum(), 1))


class BenchmarkIndex:
    """Shingles and fingerprints of benchmark items. Items without words are left out."""

    def __init__(self, item_ids: list, texts: list[str]):
        words, bounds = _word_hashes(texts)
        shingles, firsts = hash_shingles(words, bounds, WORDS)
        self.item_ids = item_ids
        self.sizes = np.diff(bounds)
        self.items = [np.sort(shingles[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        order = np.argsort(shingles, kind="stable")
        owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
        self.shingles, self.owner = shingles[order], owner[order]
        self.place = (np.arange(len(shingles)) - firsts[owner])[order]
        self.known = np.zeros(1 << 20, bool)
        self.known[(shingles >> np.uint64(44)).astype(np.int64)] = True
        self.short = sorted({int(n) for n in self.sizes if 0 < n < WORDS})
        used = np.flatnonzero(self.sizes)
        self.prints = np.array([fingerprint(self.items[i]) for i in used], np.uint64).reshape(-1, len(_SALTS)).T.copy()
        self.used = used

    def within_radius(self, window: np.ndarray) -> np.ndarray:
        """All items whose fingerprint differs from ``window`` in at most ``RADIUS`` bits."""
        return self.used[np.bitwise_count(self.prints ^ window[:, None]).sum(axis=0, dtype=np.uint16) <= RADIUS]

    def windows(self, runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Distinct (text, first word, size) of the windows that share a shingle with an item.

        They begin where the shingle is at the same place in both, or with the first of successive
        shared shingles, which matters if words were cut off before and put in after it.
        """
        laid = []
        for shingles, firsts in runs:
            at = np.flatnonzero(self.known[(shingles >> np.uint64(44)).astype(np.int64)])
            starts, ends = np.searchsorted(self.shingles, shingles[at], "left"), np.searchsorted(self.shingles, shingles[at], "right")
            at, starts, counts = at[ends > starts], starts[ends > starts], (ends - starts)[ends > starts]
            entry = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
            at = np.repeat(at, counts)
            text = np.searchsorted(firsts, at, "right") - 1
            size = self.sizes[self.owner[entry]]
            first = at - firsts[text]
            laid.append(np.column_stack([text, np.maximum(first - self.place[entry], 0), size]))
            shared = self.owner[entry] * (len(shingles) + 1) + at
            begins = (first == 0) | ~np.isin(shared - 1, shared)
            laid.append(np.column_stack([text, first, size])[begins])
        return np.unique(np.concatenate(laid), axis=0)

    def search(self, texts: list[str]) -> Iterator[tuple[int, object, int, int, float]]:
        """For each text and item that it holds: the text, the item, the best window's first word and size, and the similarity."""
        words, bounds = _word_hashes(texts)
        runs = [hash_shingles(words, bounds, length) for length in (*self.short, WORDS)]
        all_shingles, firsts = runs[-1]
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text, first, size in self.windows(runs).tolist():
            size = min(size, int(bounds[text + 1] - bounds[text]) - first)
            if size < WORDS:
                begin = bounds[text] + first
                shingles, _ = hash_shingles(words[begin:begin + size], np.array([0, size]), WORDS)
            else:
                begin = firsts[text] + first
                shingles = all_shingles[begin:begin + size - WORDS + 1]
            for item in self.within_radius(fingerprint(shingles)).tolist():
                similarity = weighted_similarity(shingles, self.items[item])
                if similarity >= SIMILARITY:
                    best[text, item] = max(best.get((text, item), (0.0, 0, 0)), (similarity, -first, size))
        for (text, item), (similarity, first, size) in best.items():
            yield text, self.item_ids[item], -first, size, similarity


def _indexes(benchmark: DataFrame) -> list[BenchmarkIndex]:
    """Indexes of bounded size that together hold all items with a text; at least one."""
    items = benchmark.where("text is not null").select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = []
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        found.append(BenchmarkIndex([r["item_id"] for r in rows], [r["text"] for r in rows]))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold, as ``doc_id``, ``item_id``, ``first_word``, ``words`` and ``similarity``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Items are matched in passes of bounded
    size over all documents. Documents without a passage, null texts and empty items give no rows;
    repeated items and documents give a row each.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id bigint, item_id {item_type}, first_word bigint, words bigint, similarity double"
    texts = docs.where("text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def matched(index: BenchmarkIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                some = batch["text"].to_pylist()
                for first, last in groups(some):
                    if found := list(index.search(some[first:last])):
                        text, *columns = zip(*found, strict=True)
                        doc_ids = batch["doc_id"].take(pa.array([first + t for t in text]))
                        yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:], strict=True))], schema=arrow)

        return texts.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(matched, _indexes(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; the columns stay."""

    def clean(index: BenchmarkIndex):
        @F.pandas_udf("boolean")
        def holds_none(text: pd.Series) -> pd.Series:
            some, free = text.tolist(), np.ones(len(text), bool)
            for first, last in groups(some):
                free[[first + found[0] for found in index.search(some[first:last])]] = False
            return pd.Series(free)

        return holds_none(F.coalesce("text", F.lit("")))

    return reduce(lambda rows, index: rows.where(clean(index)), _indexes(benchmark), docs)
