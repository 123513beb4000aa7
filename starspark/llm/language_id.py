"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.documents import bounded_sample, map_texts

UNDETERMINED = "und"
_PIECE = 1 << 18


def ngram_counts(text: str, buckets: int, orders: tuple[int, ...] = (1, 2, 3)) -> np.ndarray:
    """How often each hashed character n-gram of the lower-cased text occurs, white space as one space."""
    counts = np.zeros(buckets, np.int64)
    text = " " + " ".join(text.lower().split()) + " "
    for start in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[start:start + _PIECE + max(orders) - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        last = len(codes) if start + _PIECE >= len(text) else _PIECE
        for n in orders:
            hashed = np.full(max(0, min(last, len(codes) - n + 1)), n, np.uint32)
            for k in range(n):
                hashed = (hashed ^ codes[k:k + len(hashed)]) * np.uint32(0x9E3779B1)
                hashed ^= hashed >> np.uint32(15)
            counts += np.bincount(hashed % np.uint32(buckets), minlength=buckets)
    return counts


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets per language, and the log-shares of the languages."""

    languages: list[str]
    log_likelihood: np.ndarray  # buckets x languages
    log_prior: np.ndarray

    def predict(self, texts: list[str]) -> dict:
        """The most likely language of each text and its probability; ``und`` and 0 without letters."""
        names, scores = [], np.zeros(len(texts))
        for i, text in enumerate(texts):
            if not self.languages or not any(map(str.isalpha, text)):
                names.append(UNDETERMINED)
                continue
            counts = ngram_counts(text, len(self.log_likelihood))
            seen = np.flatnonzero(counts)
            log = self.log_prior + counts[seen] @ self.log_likelihood[seen]
            best = int(np.argmax(log))
            names.append(self.languages[best])
            scores[i] = 1 / np.exp(log - log[best]).sum()
        return {"lang_pred": names, "score": scores}


def fit(labelled: DataFrame, max_documents: int = 20_000, buckets: int = 1 << 14, smoothing: float = 0.5) -> LanguageModel:
    """Learns from the columns ``doc_id``, ``text`` and ``lang`` of about ``max_documents`` rows.

    Rows without a text or language teach nothing. An empty table gives a model that answers ``und``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text, buckets)
                documents[lang] = documents.get(lang, 0) + 1
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(seen, -1), "n": np.append(counts[seen], documents[lang])})

    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = (bounded_sample(known, max_documents).select("text", "lang").mapInPandas(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(rows["lang"]))
    column = {lang: k for k, lang in enumerate(languages)}
    counts = np.zeros((buckets, len(languages)))
    shares = np.ones(len(languages))
    for lang, bucket, n in rows.itertuples(index=False):
        if bucket < 0:
            shares[column[lang]] = n
        else:
            counts[bucket, column[lang]] = n
    counts += smoothing
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(shares / shares.sum()))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text."""
    return map_texts(docs, model.predict, "lang_pred string, score double")
