"""Joins documents whose word shingles are similar, through parity sketches that lose no pair.

1. Each document becomes its distinct word shingles; documents with equal sets form one class.
2. Sets fall into bands by size. A band allows linked sets ``r`` different shingles at most, so its
   sketches have ``r + 1`` blocks of 64 bits. A shingle flips one bit of one block. The bits in
   which two sketches differ never outnumber the shingles in which the sets differ, and linked
   sets have at least one block in common.
3. Classes that share a block are a group. Their sketches are compared with that of the group's
   smallest id; only groups that this leaves apart are compared further, in pieces of bounded size.
   For comparisons four blocks are folded into one, which keeps the bound on differing bits.
4. The full sets decide the pairs that sketches allow, as many as connect all that can be connected.
   Where they refuse one, the groups it came from look for others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.components import connected_components
from starspark.llm.documents import materialized
from starspark.llm.words import mix, shingle_sets

#: As many ids may be sent to all executors. Spark's driver builds their hash table, some 100 bytes an id.
BROADCAST_IDS = 1 << 18

#: So many blocks are folded into one for comparisons.
FOLD = 4

#: The lowest bits of a group's key are its band, of which there are fewer than 128.
BAND_BITS = 7

_SIGNED = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                     ("sketches", pa.list_(pa.struct([("band", pa.int32()), ("keys", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])))])


@dataclass(frozen=True)
class SketchJoin:
    """Documents are linked if ``percent`` (from 70) per cent of all their shingles of ``words`` words are common."""

    words: int = 3
    percent: int = 90
    piece: int = 4096

    def most_different(self, sizes: int) -> int:
        """In how many shingles two linked sets differ at most, by the sum of their sizes."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def bands(self) -> np.ndarray:
        """The largest size of each band. Sets of the first one are linked only if equal."""
        tops = [1]
        while self.most_different(2 * tops[0] + 2) == 0:
            tops[0] += 1
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, tops[-1] * 3 // 2))
        return np.array(tops)


def _sketches(values: np.ndarray, firsts: np.ndarray, how: SketchJoin) -> tuple[np.ndarray, ...]:
    """Sketches of each set in its own band and, if it can be linked to a set there, the next one.

    Returns each sketch's set and band, where its blocks begin, and all blocks.
    """
    tops, sizes = how.bands(), np.diff(firsts)
    own = np.searchsorted(tops, sizes)
    next_too = np.flatnonzero((100 * sizes >= how.percent * (tops[own] + 1)) & (sizes > 0))
    above = np.flatnonzero(own > 0)
    owner, band = np.concatenate([above, next_too]), np.concatenate([own[above], own[next_too] + 1])
    order = np.argsort(owner, kind="stable")
    owner, band = owner[order], band[order]
    length = np.array([how.most_different(2 * int(tops[b])) + 1 for b in band], np.int64)
    begins = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    blocks = np.zeros(begins[-1], np.uint64)
    each = sizes[owner]
    at = np.arange(each.sum()) + np.repeat(firsts[owner] - np.cumsum(each) + each, each)
    shingles = values[at]
    block = np.repeat(begins[:-1], each) + (shingles % np.repeat(length, each).astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(blocks, block, np.uint64(1) << (mix(shingles) >> np.uint64(58)))
    return owner, band, begins, blocks


def _keys(band: np.ndarray, begins: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """A key for each block, equal for equal blocks at the same place of sketches of one band."""
    length = np.diff(begins)
    place = np.arange(len(blocks)) - np.repeat(begins[:-1], length)
    band = np.repeat(band, length).astype(np.uint64)
    hashes = mix(blocks ^ mix((place.astype(np.uint64) << np.uint64(BAND_BITS) | band) + np.uint64(1)))
    return hashes << np.uint64(BAND_BITS) | band


def _folded(begins: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketches with ``FOLD`` blocks in one, and where each begins. A shingle still flips one bit."""
    length = -(-np.diff(begins) // FOLD)
    firsts = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    at = np.repeat(begins[:-1] - FOLD * firsts[:-1], length) + FOLD * np.arange(firsts[-1])
    return firsts, np.bitwise_xor.reduceat(blocks, at) if len(at) else blocks


def _signed(texts: DataFrame, how: SketchJoin) -> DataFrame:
    """Size and 128-bit identity of each document's shingle set, and its sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, firsts in shingle_sets(batch["text"].to_pylist(), how.words):
                size = np.diff(firsts)
                sums = np.zeros((2, len(values) + 1), np.uint64)
                np.cumsum(mix(values), out=sums[0, 1:])
                np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
                low, high = (sums[:, firsts[1:]] - sums[:, firsts[:-1]]).view(np.int64)
                owner, band, begins, blocks = _sketches(values, firsts, how)
                keys, bits = (pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))
                              for at, values in ((begins, _keys(band, begins, blocks)), _folded(begins, blocks)))
                sketches = pa.StructArray.from_arrays([pa.array(band, pa.int32()), keys, bits], ["band", "keys", "bits"])
                of_set = pa.array(np.searchsorted(owner, np.arange(len(size) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:first + len(size)], pa.array(size), pa.array(low), pa.array(high),
                                                  pa.ListArray.from_arrays(of_set, sketches)], schema=_SIGNED)

    return texts.mapInArrow(run, "doc_id bigint, size bigint, low bigint, high bigint, sketches array<struct<band: int, keys: array<bigint>, bits: array<bigint>>>")


def _groups(sketches: DataFrame) -> DataFrame:
    """``band``, ``key``, ``doc_id`` and ``hub``, the smallest id, for all classes that share a block with another."""
    # Dealt out by key once, for both the groups and their members: the filter keeps joins from adding one to either.
    keyed = sketches.select("doc_id", F.explode("keys").alias("key")).where("doc_id IS NOT NULL AND key IS NOT NULL").repartition("key")
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("size")).where("size > 1").select("key", "hub")
    return keyed.join(shared, "key").withColumn("band", F.expr(f"cast(key & {(1 << BAND_BITS) - 1} AS int)"))


def _of_ids(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of documents in ``pairs``. Few ids are sent to the rows, so that those of other documents aren't shuffled."""
    ids = materialized(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id")


def _possible(pairs: DataFrame, sketches: DataFrame, how: SketchJoin) -> DataFrame:
    """The pairs ``a``, ``b`` of a ``band`` that may be linked by their sketches."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), "band", F.col("size").alias(f"size_{name}"), F.col("bits").alias(f"bits_{name}"))
    differing = F.expr("aggregate(zip_with(bits_a, bits_b, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)")
    both = pairs.join(side("b"), ["b", "band"]).join(side("a"), ["a", "band"])
    return both.where(differing * (100 + how.percent) <= (F.col("size_a") + F.col("size_b")) * (100 - how.percent)).select("a", "b")


def _decided(texts: DataFrame, pairs: DataFrame, how: SketchJoin) -> DataFrame:
    """The pairs ``a``, ``b`` with ``linked``, decided on the full shingle sets.

    The set of a document with many partners is sent to several tasks, each with a part of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, firsts in shingle_sets(batch["text"].to_pylist(), how.words):
                sets = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:first + len(firsts) - 1], sets], ["doc_id", "shingles"])

    pairs = materialized(pairs.distinct())
    spread = pairs.groupBy("a").agg(F.ceil(F.count("*") / 256).alias("parts"))
    sets = materialized(_of_ids(texts, pairs).select("doc_id", "text").mapInArrow(run, "doc_id bigint, shingles array<bigint>"))
    left = (sets.join(spread, sets["doc_id"] == spread["a"]).select("a", F.col("shingles").alias("set_a"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("part")))
    right = (pairs.join(spread, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts"))
             .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = right.join(left, ["a", "part"]).select("a", "b", F.expr("size(set_a) + size(set_b)").alias("sizes"), F.expr("size(array_intersect(set_a, set_b))").alias("common"))
    return materialized(common.select("a", "b", (100 * F.col("common") >= how.percent * (F.col("sizes") - F.col("common"))).alias("linked")))


def _parts(links: DataFrame) -> DataFrame:
    """Each document that has links, with the smallest id they reach."""
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))


def _apart(groups: DataFrame, sketches: DataFrame, parts: DataFrame, refused: DataFrame, most: int, how: SketchJoin) -> DataFrame:
    """Pairs that may be linked and would connect parts of a group, enough of them to connect all that can be.

    ``parts`` names the part of each document that has links; ``refused`` has the pairs that the
    full sets have ruled out. A document gives ``most`` pairs at most with each part. A large group is cut into pieces, and only documents outside the
    part of its smallest id ask all pieces.
    """
    members = groups.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    state = members.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("size"),
                                       F.expr("bit_xor(xxhash64(doc_id))").alias("low"), F.expr("bit_xor(xxhash64(doc_id, 1))").alias("high"),
                                       F.min(F.struct("doc_id", "part"))["part"].alias("settled"))
    # Similar documents share several blocks; groups of the same members are compared once.
    once = state.where("least < most").groupBy("size", "low", "high").agg(F.min("key").alias("key"), F.first("settled").alias("settled"))
    members = members.join(once, "key").withColumn("asks", F.col("part") != F.col("settled"))
    asking = members.where("asks").groupBy("key").agg(F.ceil(F.count("*") / how.piece).alias("cuts"))
    members = members.join(asking, "key").withColumn("pieces", F.ceil(F.col("size") / how.piece))
    own = "pmod(xxhash64(doc_id), pieces)"
    cut = "pmod(xxhash64(doc_id, 1), cuts)"
    answer = f"transform(sequence(0L, cuts - 1), c -> named_struct('cut', c, 'piece', {own}, 'asks', false))"
    ask = f"transform(sequence(0L, pieces - 1), p -> named_struct('cut', {cut}, 'piece', p, 'asks', true))"
    placed = members.select("key", "band", "doc_id", "part", F.expr(f"explode(if(asks, concat({ask}, {answer}), {answer}))").alias("place"))
    ruled_out = refused.groupBy(F.col("a").alias("doc_id")).agg(F.collect_set("b").alias("refused"))
    sketches = _of_ids(sketches, members.selectExpr("doc_id AS a", "doc_id AS b"))
    rows = placed.join(sketches.select("doc_id", "band", "size", "bits"), ["doc_id", "band"]).join(ruled_out, "doc_id", "left")
    rows = rows.select("key", "place.*", "doc_id", "part", "size", "bits", "refused")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("asks", "descending"), ("doc_id", "ascending")])
        ids, part, size = (table[name].to_numpy() for name in ("doc_id", "part", "size"))
        part = part.copy()
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        found = []
        for i in range(int(table["asks"].to_numpy().sum())):
            near = np.flatnonzero(part != part[i])
            differing = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = near[differing * (100 + how.percent) <= (size[near] + size[i]) * (100 - how.percent)]
            near = near[~np.isin(ids[near], table["refused"][i].as_py() or [])]
            # A few pairs for each part in reach; the parts count as connected from here on.
            near = near[np.argsort(part[near], kind="stable")]
            found += [(ids[i], j) for j in ids[near[np.arange(len(near)) - np.searchsorted(part[near], part[near]) < most]]]
            part[np.isin(part, part[near])] = part[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return rows.groupBy("key", "cut", "piece").applyInArrow(compare, "a bigint, b bigint")


def _candidates(texts: DataFrame, how: SketchJoin) -> tuple[DataFrame, ...]:
    """The class of each document, groups of three and more classes, all pairs with a group's smallest id, and the sketches of these."""
    signed = materialized(_signed(texts, how))
    classes = signed.where("size > 0").groupBy("low", "high", "size").agg(F.min("doc_id").alias("class_id"))
    known = materialized(signed.drop("sketches").join(classes, ["low", "high", "size"], "left")
                         .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("class_id", "doc_id").alias("class_id")))
    # Copies share all blocks with their class's smallest id, so they can be left out of the groups afterwards.
    groups = materialized(_groups(signed.select("doc_id", F.inline("sketches")))
                          .join(known.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi"))
    hubs = materialized(groups.where("hub < doc_id").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"), "band").distinct())
    sketches = _of_ids(signed.select("doc_id", "size", F.inline("sketches")).drop("keys"), hubs).dropDuplicates(["doc_id", "band"])
    # In a group of two, the pair with the smallest id is the only one.
    large = groups.groupBy("key").agg(F.count("*").alias("size")).where("size > 2").select("key")
    return known, materialized(groups.join(large, "key", "left_semi").drop("hub")), hubs, materialized(sketches)


def join_similar(docs: DataFrame, how: SketchJoin = SketchJoin()) -> DataFrame:
    """Every document with ``n_shingles``, the size of its shingle set, and ``component_id``, the smallest id that links reach.

    A text with fewer than ``words`` words is one shingle as a whole; one without words (null,
    empty) has none and no links. Rows without an id are left out. Rows that repeat an id each
    give a row; they must have equal texts.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known, groups, hubs, sketches = _candidates(texts, how)
    links = refused = known.selectExpr("doc_id AS a", "doc_id AS b").limit(0)
    pairs = materialized(_possible(hubs, sketches, how).distinct())
    pairs = materialized(pairs.unionAll(_apart(groups, sketches, _parts(pairs), refused, 2, how)))
    most = 2
    while not pairs.isEmpty():
        decided = _decided(texts, pairs, how)
        most *= 16  # where sketches misled once they may do so often, which must not take a round each
        no = decided.where("NOT linked").select("a", "b")
        if no.isEmpty():
            links = links.unionAll(pairs)
            break
        # Groups were searched as if all pairs were linked, so a refused pair reopens all groups of its part.
        assumed = _parts(links.unionAll(pairs))
        reopened = assumed.join(assumed.join(no.selectExpr("a AS doc_id"), "doc_id").select("part").distinct(), "part", "left_semi")
        open_keys = groups.join(reopened, "doc_id", "left_semi").select("key").distinct()
        links = materialized(links.unionAll(decided.where("linked").select("a", "b")))
        refused = materialized(refused.unionAll(no).unionAll(no.select("b", "a")))
        pairs = materialized(_apart(groups.join(open_keys, "key", "left_semi"), sketches, _parts(links), refused, most, how))
    parts = _parts(links).withColumnRenamed("doc_id", "class_id")
    return known.join(parts, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("part", "class_id").alias("component_id"))
