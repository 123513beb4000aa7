import random

import numpy as np
import pytest

from starspark.llm.recompression import Grammar
from starspark.llm.repeated_runs import Runs, find_runs


def brute_force(words, repeats=4, shortest=6):
    """Runs found by trying every period at every position."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(shortest, repeats * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def test_extensions_equal_a_direct_comparison():
    rng = np.random.default_rng(3)
    for symbols in (2, 3, 50):
        text = np.append(rng.integers(0, symbols, 400), 99).astype(np.uint64)
        text[100:200] = text[:100]
        text[250:350] = 1
        left, right = np.triu_indices(len(text), 1)
        agree = np.zeros((len(text) + 1, len(text) + 1), int)
        for i in range(len(text) - 1, -1, -1):
            agree[i, :-1] = np.where(text[i] == text, agree[i + 1, 1:] + 1, 0)
        assert (Grammar(text).extensions(left, right) == agree[left, right]).all()


def looping_texts(rng):
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "é\x0bé  é é é\té x", "long " * 30000]
    for _ in range(150):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 40))
        unit = rng.choices("abc", k=rng.randint(1, 12))
        texts.append(" ".join(words + unit * rng.randint(1, 9) + unit[: rng.randint(0, len(unit))] + words[::-1]))
    return texts


@pytest.mark.parametrize("how", [Runs(), Runs(repeats=2, shortest=2), Runs(repeats=3, shortest=10)])
def test_runs_equal_those_of_all_positions(table, how):
    rows = list(enumerate(looping_texts(random.Random(5))))
    found = {r["doc_id"]: r for r in find_runs(table(rows).repartition(3), how).collect()}
    for i, text in rows:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        expected = brute_force(words, how.repeats, how.shortest) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in found[i]["runs"]] == expected
        if len(words) < 1000:
            assert found[i]["collapsed"] == collapsed(words, expected)


def test_short_texts_beside_a_long_one(table):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("ab", k=rng.choice([1, 2, 3, 5, 900])))) for i in range(300)]
    found = find_runs(table(rows).coalesce(1)).collect()
    assert {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in found} == {i: brute_force(t.split()) for i, t in rows}


def test_ids_stay_exact_beside_a_missing_one_and_rows_repeat(table):
    large = (1 << 60) + 1
    found = find_runs(table([(large, "x " * 6), (None, "y"), (large, "x " * 6)])).collect()
    assert sorted((r["doc_id"] or 0, len(r["runs"]), r["collapsed"]) for r in found) == [(0, 0, "y"), (large, 1, "x"), (large, 1, "x")]


def test_empty_table(table):
    assert find_runs(table([])).collect() == []
