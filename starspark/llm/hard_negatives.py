"""Hard negatives: for an anchor and each of its closest relatives, the most similar vectors of other labels.

Vectors are sorted by length into buckets of bounded size. A bucket holds a sorted list of values
for each coordinate of its vectors, made unit length. For a vector to reach a score with an
anchor, its value in each coordinate must lie in a range that follows from the angle between
them, so the ranges of the anchor's largest coordinates are cut from the sorted lists and
intersected before any score is computed. Each bucket answers for itself, and the answers are
merged. Anchors pass the buckets as a stream, so no task holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starspark.llm.documents import materialized

_FOUND = "anchor_id bigint, wanted bigint, wanted_score bigint, found_id bigint, score bigint"


@dataclass(frozen=True)
class Mining:
    """How many vectors are sought, and the share of a positive's score (in per cent) that its negatives reach."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95
    scale: int = 256  # components are multiplied by this and rounded down, so scores are exact integers
    focus: int = 4  # coordinates whose ranges are intersected
    probes: int = 256  # vectors of a bucket that are scored first, to know which scores are worth finding
    bucket_rows: int = 1 << 15
    least_buckets: int = 32  # small tables too are searched in parallel


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; missing components at the end count as 0."""
    sizes = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width), np.int64)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


class Bucket:
    """Vectors with a sorted list of values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, how: Mining):
        self.ids, self.labels, self.how = ids, labels, how
        exact = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2 ** 52
        self.vectors = vectors.astype(float) if exact else vectors
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        self.longest = lengths.max(initial=0)
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def scores(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        vectors = self.vectors[rows]
        exact = vectors.dtype == float and np.abs(anchor).max(initial=0) ** 2 * len(anchor) < 2 ** 52
        return (vectors @ anchor.astype(float) if exact else vectors.astype(np.int64) @ anchor).astype(np.int64)

    def feasible(self, unit: np.ndarray, length: float, score: float) -> np.ndarray | slice:
        """Rows that can reach ``score`` with the anchor of this direction and length."""
        if score <= 0 or not len(unit):
            return slice(None)
        if score > length * self.longest * (1 + 1e-9):
            return slice(0, 0)
        # The angle to a coordinate's axis differs by at most the angle between the two vectors.
        widest = np.arccos(min(1.0, score / (length * self.longest)))
        focus = np.argsort(-np.abs(unit))[: self.how.focus]
        angle = np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(angle + widest, np.pi)) - 1e-9
        high = np.cos(np.maximum(angle - widest, 0)) + 1e-9
        first = [np.searchsorted(self.sorted[:, f], v) for f, v in zip(focus, low, strict=True)]
        last = [np.searchsorted(self.sorted[:, f], v, "right") for f, v in zip(focus, high, strict=True)]
        narrow = int(np.argmin(np.subtract(last, first)))
        if 2 * (last[narrow] - first[narrow]) > len(self.ids):
            return slice(None)
        rows = self.order[first[narrow]:last[narrow], focus[narrow]]
        near = self.unit[rows[:, None], focus]
        return rows[((near >= low) & (near <= high)).all(axis=1)]

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, windows: list[dict], count: int, same_label: bool) -> Iterator[tuple]:
        """For each window of scores, the ``count`` best other rows of the anchor's label, or of other labels, within it."""
        length = float(np.linalg.norm(anchor.astype(float)))
        unit = anchor / max(length, 1e-300)
        strongest = int(np.argmax(np.abs(unit))) if len(unit) else 0
        ends = self.order[:, strongest] if len(unit) else np.arange(len(self.ids))
        probes = ends[-self.how.probes:] if len(unit) and unit[strongest] > 0 else ends[: self.how.probes]

        def eligible(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
            ids, scores = self.ids[rows], self.scores(anchor, rows)
            fits = ((self.labels[rows] == label) == same_label) & (ids != anchor_id)
            return ids[fits], scores[fits]

        _, probed = eligible(probes)
        floors = []
        for window in windows:
            within = probed[(probed >= window["low"]) & (probed <= window["high"])]
            floors.append(np.partition(within, -count)[-count] if len(within) >= count else window["low"])
        ids, scores = eligible(self.feasible(unit, length, float(min(floors))))
        for window, floor in zip(windows, floors, strict=True):
            rows = np.flatnonzero((scores >= floor) & (scores <= window["high"]))
            for k in rows[np.lexsort((ids[rows], -scores[rows]))[:count]]:
                yield anchor_id, window["id"], window["score"], ids[k], scores[k]


def _search(stored: DataFrame, requests: DataFrame, width: int, buckets: int, count: int, same_label: bool, how: Mining) -> DataFrame:
    """The ``count`` best rows of ``stored`` for each anchor and window of ``requests``."""
    schema = to_arrow_schema(StructType.fromDDL(_FOUND))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, bucket = [], None
        for batch in batches:
            asked = int(np.searchsorted(batch["asks"].to_numpy(zero_copy_only=False), True))
            for rows, asks in ((batch.slice(0, asked), False), (batch.slice(asked), True)):
                if not len(rows):
                    continue
                ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)
                if not asks:
                    parts.append((ids, labels, vectors))
                elif parts:
                    bucket = bucket or Bucket(*(np.concatenate(p) for p in zip(*parts, strict=True)), how)
                    found = [f for i, one, v, w in zip(ids, labels, vectors, rows["windows"].to_pylist(), strict=True)
                             for f in bucket.search(i, one, v, w, count, same_label)]
                    columns = zip(*found, strict=True) if found else [[]] * len(schema)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    everywhere = requests.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    columns = ["bucket", "vec_id", "label", "vector"]
    rows = stored.select(*columns, F.expr("cast(null AS array<struct<id: bigint, score: bigint, low: bigint, high: bigint>>) AS windows"), F.lit(False).alias("asks"))
    rows = rows.unionAll(everywhere.select(*columns, "windows", F.lit(True)))
    found = rows.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("asks").drop("bucket").mapInArrow(run, _FOUND)
    best = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, how: Mining = Mining()) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds: one row per anchor, positive and negative.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner product of two
    scaled vectors; the higher one comes first, then the smaller id. An anchor's positives are the
    best other rows of its label. A negative has another label and a score from ``least`` to
    ``most`` per cent of the positive's; ``rank`` counts them from 1. A positive of negative score
    has none.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Rows
    of one id count once, with the smallest label and vector. Of vectors of different sizes the
    shorter ones are filled with zeros. Scores must fit 64-bit integers.
    """
    named = vectors.selectExpr("cast(vec_id AS bigint) AS vec_id", "cast(label AS bigint) AS label", "cast(embedding AS array<double>) AS x")
    usable = named.where("vec_id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL AND forall(x, c -> coalesce(abs(c) < double('infinity'), false))")
    scaled = usable.select("vec_id", "label", F.expr(f"transform(x, c -> floor({how.scale}D * c))").alias("vector"))
    once = scaled.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows, width = scaled.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    length = F.expr("aggregate(vector, 0D, (sum, c) -> sum + double(c) * c)")
    buckets = max(how.least_buckets, -(-rows // how.bucket_rows))
    stored = materialized(once.repartitionByRange(buckets, length.desc(), "vec_id").withColumn("bucket", F.spark_partition_id()))
    buckets = 1 + (stored.agg(F.max("bucket")).first()[0] or 0)

    asking = stored.where(anchors).drop("bucket")
    most = (1 << 63) - 1
    every_score = F.expr(f"array(named_struct('id', 0L, 'score', 0L, 'low', {-most}L, 'high', {most}L))")
    positives = materialized(_search(stored, asking.withColumn("windows", every_score), width, buckets, how.positives, True, how))
    window = F.expr(f"named_struct('id', found_id, 'score', score, 'low', ({how.least} * score + 99) div 100, 'high', {how.most} * score div 100)")
    windows = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    negatives = _search(stored, asking.join(windows, "vec_id"), width, buckets, how.negatives, False, how)
    return negatives.selectExpr("anchor_id", "wanted AS positive_id", "rank", "found_id AS negative_id", "wanted_score AS positive_score", "score AS negative_score")
