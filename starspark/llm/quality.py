"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.documents import labelled_texts, map_texts
from starspark.llm.words import groups, hash_words

#: From this score on a document counts as good.
ACCEPT = 0.3

_CLASSES = {
    "letter": [*range(65, 91), *range(97, 123), *range(128, 256)],
    "upper": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "space": [9, 10, 11, 12, 13, 32],
    "line": [10],
    "sentence": [ord(c) for c in ".,;:'\"()-?"],
    "exclamation": [ord("!")],
}
_CLASSES["symbol"] = sorted({*range(33, 127)}.difference(*(_CLASSES[k] for k in ("letter", "digit", "sentence", "exclamation"))))
_IN_CLASS = np.zeros((256, len(_CLASSES)))
for _k, _codes in enumerate(_CLASSES.values()):
    _IN_CLASS[_codes, _k] = 1

STATISTICS = ("size", "words", "letters", "upper", "digits", "lines", "sentence_marks", "exclamations", "symbols", "word_length", "distinct", "repeated")


def statistics(texts: list[str]) -> np.ndarray:
    """One row per text of the transformed ``STATISTICS``: logarithms of counts, square roots of shares.

    Texts without bytes or words have zeros for what can't be computed.
    """
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    rows = []
    for first, last in groups(data):
        some = data[first:last]
        sizes = np.array([len(t) for t in some])
        owner = np.repeat(np.arange(len(some)), sizes)
        counts = np.bincount(owner * 256 + np.frombuffer(b"".join(some), np.uint8), minlength=256 * len(some)).reshape(-1, 256) @ _IN_CLASS
        of = dict(zip(_CLASSES, counts.T, strict=True))
        hashes, bounds = hash_words(some)
        words = np.diff(bounds)
        again = np.zeros(len(hashes) + 1)
        again[2:] = np.cumsum(hashes[1:] == hashes[:-1])
        repeated = again[bounds[1:]] - again[np.minimum(bounds[:-1] + 1, bounds[1:])]
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        dark, some_words = np.maximum(sizes - of["space"], 1), np.maximum(words, 1)
        # The vocabulary of a text grows more slowly than the text; the exponent takes most of that out.
        rows.append(np.column_stack([
            np.log1p(sizes), np.log1p(words), np.sqrt(of["letter"] / dark), np.sqrt(of["upper"] / np.maximum(of["letter"], 1)), np.sqrt(of["digit"] / dark),
            np.sqrt(of["line"] / some_words), np.sqrt(of["sentence"] / some_words), np.sqrt(of["exclamation"] / some_words), np.sqrt(of["symbol"] / dark),
            np.log1p(dark / some_words), np.log1p(distinct) / np.log1p(some_words), np.sqrt(repeated / some_words)]))
    return np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))


@dataclass
class QualityModel:
    """Class means, inverse Cholesky factors and log-determinants, and the scale of the final logistic."""

    means: np.ndarray  # class x statistic
    whiten: np.ndarray  # class x statistic x statistic
    log_determinants: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log-density of the good class less that of the bad one."""
        density = [-0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1) - 0.5 * d for m, w, d in zip(self.means, self.whiten, self.log_determinants, strict=True)]
        return density[1] - density[0]

    def score(self, texts: list[str]) -> np.ndarray:
        return _logistic(self.slope * _damped(self.difference(statistics(texts))) + self.offset)


def _damped(x: np.ndarray) -> np.ndarray:
    return np.sign(x) * np.log1p(np.abs(x))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, shrinkage: float = 0.1) -> QualityModel:
    """Learns from about ``max_documents`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Each class covariance is shrunk towards the diagonal of the pooled one. With fewer than two
    classes every score is the share of good documents, or 0.5 without labels.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "x": list(statistics(batch["text"].tolist()))})

    rows = (labelled_texts(docs, labels, "quality", max_documents)
            .mapInPandas(measure, "doc_id bigint, label int, x array<double>").orderBy("doc_id").toPandas())
    good = rows["label"].to_numpy() == 1
    k = len(STATISTICS)
    if not good.any() or good.all():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros((2, k)), np.zeros((2, k, k)), np.zeros(2), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    x = np.array(rows["x"].tolist())
    parts = [x[~good], x[good]]
    means = np.array([p.mean(axis=0) for p in parts])
    scatter = [(p - m).T @ (p - m) for p, m in zip(parts, means, strict=True)]
    pooled = np.diag(np.diag(sum(scatter)) / len(x)) + 1e-6 * np.eye(k)
    factors = [np.linalg.cholesky((1 - shrinkage) * s / len(p) + shrinkage * pooled) for s, p in zip(scatter, parts, strict=True)]
    model = QualityModel(means, np.array([np.linalg.inv(f) for f in factors]), np.array([2 * np.log(np.diag(f)).sum() for f in factors]))
    model.slope, model.offset = _calibrated(_damped(model.difference(x)), good)
    return model


def _calibrated(x: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and offset that turn ``x`` into the probability of the label, by Newton's method."""
    rows, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = _logistic(rows @ weights)
        slope = rows.T @ (p - label) + ridge * weights
        weights -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document; null texts count as empty."""
    return map_texts(docs, lambda texts: {"score": model.score(texts)}, "score double")


def drop_poor(docs: DataFrame, model: QualityModel, accept: float = ACCEPT) -> DataFrame:
    """``docs`` without the documents that score below ``accept``; the columns stay."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(text.tolist()))

    return docs.where(score(F.coalesce("text", F.lit(""))) >= accept)
