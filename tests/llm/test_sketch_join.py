import random
from itertools import combinations

import numpy as np
import pytest

from starspark.llm import components
from starspark.llm.sketch_join import FOLD, SketchJoin, _folded, _sketches, join_similar
from starspark.llm.words import shingle_sets


def brute_force(rows, how):
    """Sizes and components from comparing all pairs."""
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i:i + how.words]) for i in range(max(1, len(found) - how.words + 1))} if found else set()

    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= how.percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def made_up_rows(rng):
    """Families of texts whose members are up to a few edits apart, so that chains and near misses occur."""
    rows = [None, "", " \t\n", "one", "ONE", "one two", "one  two\x0b", "é two", "É two", "long " * 5000]
    for size in (9, 10, 11, 12, 14, 21, 22, 40, 41, 80, 200, 500):
        text = [str(rng.random()) for _ in range(size + 2)]
        for _ in range(12):
            rows.append(" ".join(text))
            text = text[:]
            for _ in range(rng.randint(0, max(1, size // 40))):
                text[rng.randrange(len(text))] = str(rng.random())
            if rng.random() < 0.3:
                text = text[1:] if rng.random() < 0.5 else [*text, "end"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("how", [SketchJoin(), SketchJoin(piece=3), SketchJoin(words=1, percent=80)])
def test_components_equal_those_of_all_pairs(table, how):
    rows = made_up_rows(random.Random(how.piece + how.words))
    found = join_similar(table(rows), how).collect()
    expected = brute_force(rows, how)
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert 20 < len({c for _, c in expected.values()}) < len(rows) - 30


def test_sketches_differ_in_no_more_bits_than_the_sets_and_linked_sets_share_a_block():
    how, rng = SketchJoin(words=1), random.Random(4)
    for size in (10, 30, 100, 1000):
        left = [str(i) for i in range(size)]
        for changed in range(0, size // 15 + 2):
            right = left[:]
            for i in rng.sample(range(size), changed):
                right[i] = f"x{i}"
            (_, values, firsts), = shingle_sets([" ".join(left), " ".join(right)], 1)
            owner, band, begins, blocks = _sketches(values, firsts, how)
            one, two = (blocks[begins[k]:begins[k + 1]] for k in (int(np.argmax(owner == 0)), int(np.argmax(owner == 1))))
            assert band[0] == band[int(np.argmax(owner == 1))]
            assert np.bitwise_count(one ^ two).sum() <= 2 * changed
            if 100 * (size - changed) >= 90 * (size + changed):
                assert (one == two).any()


def test_empty_table_and_rows_without_an_id(table):
    assert join_similar(table([])).collect() == []
    assert [tuple(r) for r in join_similar(table([(None, "a"), (5, "a")])).collect()] == [(5, 1, 5)]


def test_folded_sketches_are_smaller_and_differ_in_no_more_bits_than_the_sets():
    how, rng = SketchJoin(words=1), random.Random(5)
    for size in (10, 30, 100, 1000):
        texts = [" ".join(f"x{i}" if i in changed else str(i) for i in range(size)) for changed in ((), rng.sample(range(size), size // 10))]
        (_, values, firsts), = shingle_sets(texts, 1)
        owner, _, begins, blocks = _sketches(values, firsts, how)
        at, bits = _folded(begins, blocks)
        assert np.array_equal(np.diff(at), -(-np.diff(begins) // FOLD))
        one, two = (bits[at[k]:at[k + 1]] for k in (int(np.argmax(owner == 0)), int(np.argmax(owner == 1))))
        assert 0 < np.bitwise_count(one ^ two).sum() <= 2 * (size // 10)


def test_a_graph_of_stars_takes_no_rounds(spark, monkeypatch):
    monkeypatch.setattr(components, "_large_star", None)
    edges = spark.createDataFrame([(1, 2), (3, 1), (3, 1), (7, 5), (9, 9)], "a bigint, b bigint")
    assert sorted(map(tuple, components.connected_components(edges).collect())) == [(1, 1), (2, 1), (3, 1), (5, 5), (7, 5)]
