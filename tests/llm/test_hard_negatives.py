import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starspark.llm.hard_negatives import Bucket, Mining, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string, windows int"


def brute_force(rows, every, how):
    """All pairs of anchors and rows."""
    usable = {}
    for i, label, x, *_ in rows:
        if None not in (i, label, x) and all(c is not None and math.isfinite(c) for c in x):
            row = (label, [math.floor(how.scale * float(np.float32(c))) for c in x])
            usable[i] = min(usable.get(i, row), row)
    found = set()
    for a, (label, x) in usable.items():
        if a % every:
            continue
        score = {i: sum(p * q for p, q in zip(x, y, strict=False)) for i, (_, y) in usable.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label][: how.positives]:
            near = [i for i in order if usable[i][0] != label and how.least * score[p] <= 100 * score[i] <= how.most * score[p]]
            found |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near[: how.negatives])}
    return found


def made_up_vectors(rng, size):
    centres = rng.normal(size=(6, 8))
    x = centres[rng.integers(0, 6, size)] + rng.normal(size=(size, 8)) * 0.3
    x *= rng.choice([0.2, 1, 5], size)[:, None]
    x[::9] = x[0]
    rows = [(i, int(i % 4), x[i].tolist(), "a", 0) for i in range(size)]
    odd = [(None, 1, [1.0] * 8), (1000, None, [1.0] * 8), (1001, 1, None), (1002, 1, [None] + [1.0] * 7), (1003, 1, [float("nan")] * 8),
           (1005, 2, [float("inf")] * 8), (1010, 2, [0.0] * 8), (1015, 2, [1.0, 2.0]), (1020, 3, []), (10, 3, [9.0] * 8)]
    return rows + [(*r, None, None) for r in odd] + rows[:20]


@pytest.mark.parametrize("how", [Mining(least_buckets=3), Mining(positives=2, negatives=7, least=10, most=100, probes=8, least_buckets=1)])
def test_negatives_equal_those_of_all_pairs(spark, how):
    rows = made_up_vectors(np.random.default_rng(how.negatives), 300)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, how)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == brute_force(rows, 5, how)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_ranges_cut_candidates_but_no_row_that_reaches_the_score():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(4000, 6)) * 100).astype(np.int64)
    bucket = Bucket(np.arange(4000), np.zeros(4000), vectors, Mining())
    cut = 0
    for anchor in vectors[:50]:
        scores, length = vectors @ anchor, np.linalg.norm(anchor)
        limit = 0.9 * length * bucket.longest
        rows = np.arange(4000)[bucket.feasible(anchor / length, length, limit)]
        assert set(np.flatnonzero(scores >= limit)) <= set(rows)
        cut += len(rows) < 2000
    assert cut > 40
