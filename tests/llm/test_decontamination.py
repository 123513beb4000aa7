import random
from collections import Counter

import numpy as np
import pytest

from starspark.llm import decontamination
from starspark.llm.decontamination import BenchmarkIndex, drop_contaminated, find_passages, fingerprint

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ane", "ilo", "urt", "eck", "ost")]


def made_up_text(rng, words):
    return " ".join(rng.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(4)
    return [(k, made_up_text(rng, rng.randint(20, 60))) for k in range(30)] + [(30, "Three short words"), (31, None), (32, " ")]


def test_passages_are_found_and_clean_documents_are_not(spark, table, items):
    rng = random.Random(8)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows, expected = [], set()
    for i in range(60):
        before, after, (item, text) = made_up_text(rng, rng.randint(0, 200)), made_up_text(rng, 50), items[i % 30]
        if i % 2:
            text = text.upper().replace(" ", ", ") if i % 4 == 1 else text + " " + rng.choice(WORDS)
            expected.add((i, item))
        else:
            text = " ".join(text.split()[: len(text.split()) // 2])  # half an item is no copy of it
        rows.append((i, f"{before} {text} {after}"))
    rows += [(100, None), (101, ""), (102, "with three short words inside")]
    found = find_passages(table(rows), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected | {(102, 30)}
    clean = drop_contaminated(table(rows), benchmark)
    assert clean.columns == ["doc_id", "text", "size", "component"]
    assert {r["doc_id"] for r in clean.collect()} == {i for i, _ in rows} - {i for i, _ in expected} - {102}


@pytest.mark.parametrize("quoted", ["„{}“", "«\u00a0{}\u00a0»", "so—{}—so", "“{}”…"])
def test_short_items_are_found_in_typographic_signs(quoted):
    words = made_up_text(random.Random(5), 14).split() + ["größte", "cafe\u0301s"]
    index = BenchmarkIndex([7], [" ".join(words)])
    text = f"before {quoted.format(' '.join(words[:8]) + '\u00a0' + ' '.join(words[8:]))} after"
    assert [(item, size, similarity) for _, item, _, size, similarity in index.search([text])] == [(7, 16, 1.0)]


def test_all_fingerprints_within_the_radius_are_found(items):
    index = BenchmarkIndex([i for i, t in items if t], [t for i, t in items if t])
    rng = random.Random(1)

    def flipped(own, flips):
        bits = np.unpackbits(own.view(np.uint8))
        bits[rng.sample(range(len(bits)), flips)] ^= 1
        return np.packbits(bits).view(np.uint64)

    for item, own in zip(index.used.tolist(), index.prints.T.copy(), strict=True):
        for flips in (0, 5, decontamination.RADIUS):
            assert item in index.within_radius(flipped(own, flips))
        assert item not in index.within_radius(flipped(own, decontamination.RADIUS + 1))


def all_windows(text, item):
    """The highest similarity of any window as long as the item, from comparing them all."""
    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    words, own = text.split(), item.split()
    found = [shingles(words[i:i + len(own)]) for i in range(len(words))]
    return max((s & shingles(own)).total() / (s | shingles(own)).total() for s in found)


@pytest.mark.parametrize("repeated", [False, True])
def test_trimmed_and_edited_items_are_found_as_by_comparing_all_windows(repeated):
    rng = random.Random(12)
    items = [made_up_text(rng, rng.randint(15, 150)) for _ in range(60)]
    index = BenchmarkIndex(list(range(60)), items)
    texts, expected = [], set()
    for i, item in enumerate(items):
        words = item.split()
        for kind in ("start", "end", "inside"):
            most = (len(words) - 4) // 9  # trimmed by this much, an item is just above 0.8
            if kind == "inside":
                a, b, c = (rng.randint(0, most // 2) for _ in range(3))
                middle = len(words) // 2
                kept = words[a:middle] + rng.choices(WORDS, k=c) + words[middle:len(words) - b]
            else:
                kept = words[most:] if kind == "start" else words[:len(words) - most]
            around = ["again"] * 80 if repeated else rng.choices(WORDS, k=80)
            texts.append(" ".join(around[:40] + kept + around[40:]))
            if all_windows(texts[-1], item) >= 0.8:
                expected.add((len(texts) - 1, i))
    assert len(expected) > 120
    assert {(text, item) for text, item, *_ in index.search(texts)} == expected


def test_passes_of_few_items_find_the_same(spark, table, items, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 7)
    found = find_passages(table([(i, t) for i, t in items if t]), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(31)}


def test_empty_benchmark(spark, table):
    assert find_passages(table([(1, "text")]), spark.createDataFrame([], "item_id int, text string")).collect() == []


def test_fingerprints_of_similar_texts_are_close():
    words = np.random.default_rng(3).integers(0, 1 << 63, 50, dtype=np.uint64)
    assert np.bitwise_count(fingerprint(words) ^ fingerprint(words[1:])).sum() <= 4 * 6
