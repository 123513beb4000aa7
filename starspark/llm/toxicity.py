"""Toxicity by weak supervision: voters, a label model of their accuracies and correlations, a linear classifier.

1. Half of the labelled documents supply lexicons: words and word beginnings that make up far more
   of the words of toxic documents than of others. Beginnings catch inflected forms that no
   labelled document shows.
2. Each lexicon, a short list of common insults and some patterns vote on the other half: by how
   much of a text they hit, as a long clean text may hold any word once.
3. The label model estimates by expectation maximisation how often each voter errs, and counts
   voters that err together as fewer voices. It gives each document a probability of being toxic.
4. A logistic regression on the voters' hits learns these probabilities and scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.documents import labelled_texts, map_texts, materialized
from starspark.llm.words import groups, hash_words

#: From this score on a document counts as toxic.
REJECT = 0.5
#: Common insults: a first lexicon that needs no labels.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "dumb", "jerk", "fool",
           "dummkopf", "abschaum", "trottel", "imbécile", "crétin", "ordure", "imbécil", "estúpido", "escoria")
#: Lengths in bytes of the word beginnings that lexicons hold; whole words form a kind of their own.
BEGINNINGS = (4, 5, 6, 7)
#: Lexicons of one kind hold the terms that are at least so many times as frequent in toxic documents.
RATIOS = (15, 60)
#: A lexicon votes for toxic if it hits at least this part of a text's words.
DENSE = 0.008
PATTERNS = ("exclamations", "capitals")

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MARK, _UPPER = np.zeros(256, bool), np.zeros(256, bool)
_MARK[ord("!")] = True
_UPPER[65:91] = True


def _lower(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass")


def _terms(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of each word and of its beginnings, one array per kind, and each text's first word.

    A word repeated at once within its text counts once, so that junk doesn't pass for emphasis.
    """
    words, bounds, *begun = hash_words(texts, _LETTERS, BEGINNINGS)
    fresh = np.ones(len(words), bool)
    fresh[1:] = words[1:] != words[:-1]
    fresh[bounds[bounds < len(words)]] = True
    return [kind[fresh] for kind in (words, *begun)], np.concatenate([[0], np.cumsum(fresh)])[bounds]


@dataclass
class ToxicityModel:
    """Lexicons as sorted term hashes with their voter, and the classifier's weights."""

    terms: list[np.ndarray]  # by kind
    voter: list[np.ndarray]
    weights: np.ndarray

    @property
    def lexicons(self) -> int:
        return len(self.terms) * len(RATIOS) + 1

    def hits(self, texts: list[str]) -> np.ndarray:
        """How many words each voter hits in each text; the last column is the number of words."""
        out = np.zeros((len(texts), self.lexicons + len(PATTERNS) + 1))
        data = [_lower(t) for t in texts]
        for first, last in groups(data):
            kinds, bounds = _terms(data[first:last])
            out[first:last, -1] = np.diff(bounds)
            for hashes, terms, voter in zip(kinds, self.terms, self.voter, strict=True):
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                    found = np.flatnonzero(terms[at] == hashes)
                    np.add.at(out, (first + np.searchsorted(bounds, found, "right") - 1, voter[at[found]]), 1)
        for k in range(0, len(self.terms) * len(RATIOS), len(RATIOS)):  # what is frequent enough for a higher ratio is so for a lower one
            out[:, k:k + len(RATIOS)] = np.cumsum(out[:, k:k + len(RATIOS)][:, ::-1], axis=1)[:, ::-1]
        for i, text in enumerate(texts):
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            out[i, -3] = out[i, -1] * (_MARK[raw].sum() > 0.01 * len(raw))
            out[i, -2] = out[i, -1] * (_UPPER[raw].sum() > 0.3 * len(raw))
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return _logistic(_inputs(self.hits(texts)) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _shares(hits: np.ndarray) -> np.ndarray:
    """The part of a text's words that each voter hits."""
    return hits[:, :-1] / np.maximum(hits[:, -1:], 1)


def _inputs(hits: np.ndarray) -> np.ndarray:
    """Per voter its share in hundredths, up to 3, and whether it hit once or more often."""
    return np.column_stack([np.minimum(100 * _shares(hits), 3), np.minimum(hits[:, :-1], 2) / 2, np.ones(len(hits))])


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each document is toxic, given boolean votes and first guesses.

    Each voter has a rate of votes among toxic documents and one among others. Its evidence is
    divided by the number of voices that it shares, from the correlations left within the classes.
    """
    p, votes = np.clip(start, 0.01, 0.99), votes.astype(float)
    for _ in range(rounds):
        share = (p.sum() + 1) / (len(p) + 2)
        rates = np.stack([((w @ votes) + 0.1) / (w.sum() + 0.2 + 0.1 * (k == 0) * len(p) ** 0.5) for k, w in enumerate((1 - p, p))])
        left = votes - np.outer(1 - p, rates[0]) - np.outer(p, rates[1])
        spread = np.sqrt((left ** 2).mean(axis=0)) + 1e-9
        voices = np.maximum((left.T @ left) / len(left) / np.outer(spread, spread), 0)
        np.fill_diagonal(voices, 1)
        yes, no = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        evidence = (votes * yes + (1 - votes) * no) @ (1 / voices.sum(axis=1))
        new = _logistic(np.log(share / (1 - share)) + evidence)
        if np.abs(new - p).max() < 1e-4:
            return new
        p = new
    return p


def _logistic_regression(x: np.ndarray, target: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights that predict the target probabilities, by Newton's method."""
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - target) + penalty @ weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _mined_terms(texts: DataFrame, min_documents: int) -> pd.DataFrame:
    """Terms (``kind``, ``term``) that at least ``min_documents`` toxic documents use, and their ``ratio``.

    The ratio is that of a term's share of all words in toxic documents to that in others.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data, toxic = [_lower(t) for t in batch["text"]], batch["label"].to_numpy() == 1
            for first, last in groups(data):
                kinds, bounds = _terms(data[first:last])
                words = np.diff(bounds)
                label = np.repeat(toxic[first:last], words)
                yield pd.DataFrame({"kind": -1, "term": 0, "documents": 0, "toxic": [label.sum()], "other": [(~label).sum()]})
                for kind, hashes in enumerate(kinds):
                    terms, at = np.unique(hashes, return_inverse=True)
                    in_toxic = np.bincount(at[label], minlength=len(terms))
                    own = np.unique(np.column_stack([at[label], np.repeat(np.arange(len(words)), words)[label]]), axis=0)[:, 0]
                    yield pd.DataFrame({"kind": kind, "term": terms.view(np.int64), "documents": np.bincount(own, minlength=len(terms)),
                                        "toxic": in_toxic, "other": np.bincount(at, minlength=len(terms)) - in_toxic})

    sums = ("documents", "toxic", "other")
    counts = materialized(texts.mapInPandas(count, "kind int, term bigint, documents bigint, toxic bigint, other bigint")
                          .groupBy("kind", "term").agg(*(F.sum(c).alias(c) for c in sums)))
    total = counts.where("kind = -1").first()
    if not total or not total["toxic"]:
        return pd.DataFrame({"kind": [], "term": [], "ratio": []})
    ratio = F.col("toxic") / total["toxic"] / ((F.col("other") + 1) / (total["other"] + 1))
    return (counts.where(F.col("documents") >= min_documents).withColumn("ratio", ratio).where(F.col("ratio") >= RATIOS[0])
            .orderBy("kind", "term").select("kind", "term", "ratio").toPandas())


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, min_documents: int = 4) -> ToxicityModel:
    """Learns from about ``max_documents`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    A term enters the lexicons from ``min_documents`` toxic documents on. Without toxic labels only
    the list of insults and the patterns vote.
    """
    labelled = labelled_texts(docs, labels, "toxic", max_documents)
    half = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2))
    mined = _mined_terms(labelled.where(half == 0), min_documents)
    insults = np.unique(_terms([w.encode() for w in INSULTS])[0][0])
    terms, voter = [], []
    for kind in range(len(BEGINNINGS) + 1):
        own = mined[mined["kind"] == kind]
        found = own["term"].to_numpy(np.int64).view(np.uint64)
        votes = len(RATIOS) * kind + np.searchsorted(RATIOS, own["ratio"].to_numpy(float), "right") - 1
        if kind == 0:
            fresh = ~np.isin(found, insults)
            found, votes = np.append(found[fresh], insults), np.append(votes[fresh], np.full(len(insults), len(RATIOS) * (len(BEGINNINGS) + 1)))
        order = np.argsort(found)
        terms.append(found[order])
        voter.append(votes[order])
    model = ToxicityModel(terms, voter, np.zeros(0))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "hits": list(model.hits(batch["text"].tolist()))})

    rows = labelled.where(half == 1).mapInPandas(vote, "doc_id bigint, label int, hits array<double>").orderBy("doc_id").toPandas()
    # Made-up texts of 50 words keep the classifier defined without labels: one in which all lexicons
    # hit two words, one in which only the insults do, and one without hits.
    voter = np.arange(model.lexicons + len(PATTERNS))
    hits = [[*np.where(on, 2, 0), 50] for on in (voter < model.lexicons, voter == model.lexicons - 1, voter < 0)]
    hits = np.array([*rows["hits"].tolist(), *hits], float)
    start = np.append(rows["label"].to_numpy(float), [1, 1, 0])
    target = label_model(_shares(hits) >= DENSE, start) if len(rows) else start
    model.weights = _logistic_regression(_inputs(hits), target)
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document; null texts count as empty."""
    return map_texts(docs, lambda texts: {"score": model.score(texts)}, "score double")
