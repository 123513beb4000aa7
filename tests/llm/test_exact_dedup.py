import hashlib
from collections import defaultdict

from starspark.llm.exact_dedup import drop_copies, find_copies


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def test_copies_equal_those_of_a_dictionary(table):
    long = "0123456789abcdef" * 40_000
    texts = [None, "", "a", "A", "a", "a ", "é", "é", long, long[:-1] + "x", long, "x" + long[1:], long[:32] + "1", long[:32] + "2", long[:32] + "1"]
    rows = list(enumerate(texts + ["copy"] * 300))
    assert {tuple(r) for r in find_copies(table(rows)).collect()} == expected(rows)


def test_empty_table(table):
    assert find_copies(table([])).collect() == []


def test_dropping_keeps_columns_and_the_largest_id(table):
    kept = drop_copies(table([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "")]))
    assert kept.columns == ["doc_id", "text", "size", "component"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5]


def test_documents_without_an_id_are_dropped_only_as_copies(table):
    kept = drop_copies(table([(None, "a"), (None, "a"), (None, "b"), (1, "b"), (2, "c"), (None, "d"), (None, None)]))
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept.collect()) == [("", None), ("a", None), ("b", 1), ("c", 2), ("d", None)]


def test_different_texts_under_one_repeated_id_stay_apart(table):
    start = "x" * 40
    rows = [(1, "a" + start), (7, "a" + start), (2, "b" + start), (7, "b" + start)]
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in find_copies(table(rows)).collect()) == [(1, 7, 2), (2, 7, 2), (7, 7, 2), (7, 7, 2)]
