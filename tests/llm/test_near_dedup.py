import random
from itertools import combinations

import numpy as np
import pytest

from starspark.llm.components import connected_components
from starspark.llm.hyperminhash import estimated_jaccard, signatures
from starspark.llm.near_dedup import NearDuplicates, drop_near_duplicates, find_near_duplicates


def shingles(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words):
    """Sizes and components from comparing all pairs."""
    sets = {i: shingles(t, words) for i, t in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def edited(rng, words, share):
    return " ".join(rng.choice("abcdefghij") * 3 if rng.random() < share else w for w in words)


def made_up_rows(rng):
    base = [["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(3, 120))] for _ in range(12)]
    rows = [edited(rng, b, share) for b in base for share in (0, 0, 0.02, 0.05, 0.1, 0.2)]
    rows += [None, "", " \t\n", "one", "ONE", "one two", "one  two\x0b", "é two", "É two", "long " * 5000]
    return list(enumerate(rows))


@pytest.mark.parametrize("words,block", [(2, 1000), (2, 3), (5, 1000)])
def test_components_equal_those_of_all_pairs(table, words, block):
    rows = made_up_rows(random.Random(words))
    found = find_near_duplicates(table(rows), NearDuplicates(words=words, block=block)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute_force(rows, words)


def test_empty_table(table):
    assert find_near_duplicates(table([])).collect() == []


def test_dropping_keeps_columns_and_one_document_of_each_group(table):
    text = " ".join(map(str, range(100)))
    kept = drop_near_duplicates(table([(3, text), (5, text + " more"), (9, text), (10, None)]))
    assert kept.columns == ["doc_id", "text", "size", "component"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 10]


def test_documents_without_an_id_are_dropped_only_as_near_duplicates(table):
    one, two, three = (" ".join(map(str, range(k, k + 100))) for k in (0, 1000, 2000))
    kept = drop_near_duplicates(table([(None, one), (3, one + " more"), (None, two), (None, two + " more"), (None, three), (None, None)]))
    assert sorted(((r["text"] or "").removesuffix(" more"), r["doc_id"]) for r in kept.collect()) == [("", None), (one, 3), (two, None), (three, None)]


def test_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(1)
    common, left, right = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (6000, 1000, 1000))
    registers = signatures(np.concatenate([common, left, common, right]), np.array([0, 7000, 14000]), 2400)
    assert abs(estimated_jaccard(registers[0], registers[1]) - 0.75) < 0.04


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(1, k) for k in range(2, 40)] + [(50, 50), (60, 61), (61, 60)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 131)}, **{k: 1 for k in range(1, 40)}, 60: 60, 61: 60}
