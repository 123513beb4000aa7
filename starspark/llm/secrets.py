"""Secrets in texts: fixed patterns, and character Markov models that tell random strings from identifiers."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.documents import bounded_sample, map_texts

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may be secrets: long, of one alphabet, with letters and digits.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_IDENTIFIER = re.compile(r"[A-Za-z0-9_-]{6,}")
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CODE = np.full(128, len(_ALPHABET), np.int64)
_CODE[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))
_STATES = len(_ALPHABET) + 1  # any other character, which also stands before the first


class Span(NamedTuple):
    """A stretch of text in code points, ``end`` excluded."""

    kind: str
    start: int
    end: int


def fixed_patterns(text: str) -> Iterator[Span]:
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield Span("assign", *m.span())
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            yield Span("access", *m.span())
    for m in _HEX.finditer(text):
        yield Span("hex", *m.span())


def transitions(string: str) -> np.ndarray:
    """Each character's transition from the one before it, as one number."""
    codes = _CODE[np.minimum(np.frombuffer(string.encode("latin-1", "replace"), np.uint8), 127)]
    return np.concatenate([[len(_ALPHABET)], codes[:-1]]) * _STATES + codes


@dataclass
class RandomnessModel:
    """Log-likelihood ratio per transition between random strings and ordinary identifiers."""

    ratio: np.ndarray
    threshold: float = 0.6  # mean ratio per character

    def score(self, string: str) -> float:
        return float(self.ratio[transitions(string)].mean()) if string else 0.0


def labelled_strings(text: str) -> Iterator[tuple[str, int]]:
    """Samples for the model: values that the fixed patterns catch (1), and words beside them (0)."""
    spans = sorted(fixed_patterns(text), key=lambda s: s.start)
    for span in spans:
        value = re.split(r"""[:=]\x20*["']?""", text[span.start:span.end], maxsplit=1)[-1] if span.kind == "assign" else text[span.start:span.end]
        if any(c.isdigit() for c in value):
            yield value, 1
    cut = 0
    for start, end in [*((s.start, s.end) for s in spans), (len(text), len(text))]:
        for m in _IDENTIFIER.finditer(text, cut, max(cut, start)):
            yield m[0], 0
        cut = max(cut, end)


def fit(docs: DataFrame, max_documents: int = 20_000, smoothing: float = 0.5) -> RandomnessModel:
    """Counts the transitions of labelled strings in about ``max_documents`` documents.

    Without samples of both kinds the ratio is 0 everywhere, and no string counts as random.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, _STATES * _STATES), np.int64)
        for batch in batches:
            for text in batch["text"]:
                strings: tuple[list[str], list[str]] = ([], [])
                for string, label in labelled_strings(text):
                    strings[label].append(string)
                for label in (0, 1):
                    if strings[label]:
                        totals[label] += np.bincount(transitions("\x7f".join(strings[label])), minlength=_STATES * _STATES)
        label, cell = np.nonzero(totals)
        yield pd.DataFrame({"label": label, "cell": cell, "n": totals[label, cell]})

    texts = bounded_sample(docs.where("text is not null").select("doc_id", "text"), max_documents).select("text")
    rows = texts.mapInPandas(count, "label int, cell int, n bigint").groupBy("label", "cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, _STATES * _STATES))
    counts[rows["label"], rows["cell"]] = rows["n"]
    if not counts.sum(axis=1).all():
        return RandomnessModel(np.zeros(_STATES * _STATES))
    by_state = counts.reshape(2, _STATES, _STATES) + smoothing
    log = np.log(by_state / by_state.sum(axis=2, keepdims=True))
    return RandomnessModel((log[1] - log[0]).ravel())


def find(text: str, model: RandomnessModel) -> list[Span]:
    """All secrets, by start, then kind as in ``KINDS``. A random string that a fixed pattern holds isn't repeated."""
    spans = list(fixed_patterns(text))
    taken = sorted((s.start, s.end) for s in spans)
    starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    for m in _CANDIDATE.finditer(text):
        string = m[0]
        if not (string.isalpha() or string.isdigit()) and any(c.isdigit() for c in string) and model.score(string) >= model.threshold:
            before = bisect_left(starts, m.end())
            if not before or reach[before - 1] <= m.start():
                spans.append(Span("random", *m.span()))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """``doc_id`` and ``found``, an array of (kind, start, end), for every document; empty for null texts."""
    return map_texts(docs, lambda texts: {"found": [find(t, model) for t in texts]},
                     "found array<struct<kind:string,start:bigint,end:bigint>>")
