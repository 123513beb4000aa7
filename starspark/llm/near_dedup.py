"""Near-duplicates by HyperMinHash: banded registers propose groups, full shingle sets confirm links.

1. Each document becomes its distinct word shingles, and these 240 registers of 16 bits.
   Documents with equal sets form one class, so copies cost nothing further.
2. Classes that agree in all six registers of one of 40 bands are candidates. Joining each class
   to the smallest one of its band key connects all candidates without listing pairs.
3. Connected candidates form clusters, which are compared in blocks of bounded size: pairs that
   the registers' collision-corrected estimate leaves open are decided on the full sets. What
   comes back is one row per linked document, never all pairs.

Two documents at a similarity of 0.8 share a band with a probability of 0.999995.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.components import connected_components
from starspark.llm.documents import ROW_ID, materialized, with_row_ids
from starspark.llm.hyperminhash import band_keys, estimated_jaccard, signatures
from starspark.llm.words import distinct_per_text, groups, hash_shingles, hash_words, mix


@dataclass(frozen=True)
class NearDuplicates:
    """How documents are compared: shingles of ``words`` words, linked from ``percent`` per cent similarity."""

    words: int = 5
    percent: int = 80
    registers: int = 240
    band_rows: int = 6
    block: int = 1000

    def sets(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For groups of texts: the first one's position, their distinct shingle hashes and where each text's begin."""
        data = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        for first, last in groups(data):
            yield first, *distinct_per_text(*hash_shingles(*hash_words(data[first:last]), self.words))

    @property
    def open_from(self) -> float:
        """The estimate from which a pair is compared in full: five standard errors below the limit."""
        limit = self.percent / 100
        return limit - 5 * (limit * (1 - limit) / self.registers) ** 0.5


def _signed(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """``doc_id``, the size and a 128-bit identity of its shingle set, and its registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, firsts in how.sets(batch["text"].to_pylist()):
                size = np.diff(firsts)
                sums = np.zeros((2, len(values) + 1), np.uint64)
                np.cumsum(mix(values), out=sums[0, 1:])
                np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
                identity = (sums[:, firsts[1:]] - sums[:, firsts[:-1]]).view(np.int64)
                registers = signatures(values, firsts, how.registers)
                kept = pa.array([r.tobytes() if n else None for r, n in zip(registers, size, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:first + len(size)], *map(pa.array, (size, *identity)), kept],
                                                 ["doc_id", "size", "low", "high", "registers"])

    return docs.mapInArrow(run, "doc_id bigint, size bigint, low bigint, high bigint, registers binary")


def _candidates(classes: DataFrame, how: NearDuplicates) -> DataFrame:
    """Edges that connect all classes with an equal band: each to the smallest class of the band."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch["registers"]), np.uint16).reshape(len(batch), how.registers)
            keys = band_keys(registers, how.band_rows).view(np.int64)
            yield pd.DataFrame({"b": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1]), "band": keys.ravel()})

    banded = classes.select("doc_id", "registers").mapInPandas(run, "b bigint, band bigint")
    hubs = banded.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last").select("band", "a")
    return banded.join(hubs, "band").where("a < b").select("a", "b").distinct()


def _links(left: np.ndarray, sizes: np.ndarray, flat: np.ndarray, firsts: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets in ``flat`` are similar enough to the sorted set ``left``."""
    found = left[np.minimum(np.searchsorted(left, flat), len(left) - 1)] == flat
    common = np.add.reduceat(found.astype(np.int64), firsts)
    return 100 * common >= percent * (len(left) + sizes - common)


def link_block(block: pd.DataFrame, how: NearDuplicates) -> pd.DataFrame:
    """Parts of a block that links connect: each document of a part of two or more, with the part's smallest id.

    Only pairs with an ``open`` document are compared, and only if no earlier link connects them.
    """
    blocks = int(block["blocks"].iloc[0])
    block = block.sort_values(["open", "doc_id"], ascending=[False, True]).drop_duplicates("doc_id", ignore_index=True)
    ids, part = block["doc_id"].to_numpy(), np.arange(len(block))
    sets: list[np.ndarray] = []
    registers = np.zeros((len(block), how.registers), np.uint16)
    for first, values, firsts in how.sets(block["text"].tolist()):
        registers[first:first + len(firsts) - 1] = signatures(values, firsts, how.registers)
        sets += np.split(values, firsts[1:-1])
    size = np.array([len(s) for s in sets])
    for i in range(int(block["open"].sum())):
        near = np.flatnonzero(part != part[i])
        near = near[100 * np.minimum(size[near], size[i]) >= how.percent * np.maximum(size[near], size[i])]
        near = near[estimated_jaccard(registers[near], registers[i]) >= how.open_from]
        if len(near):
            firsts = np.concatenate([[0], np.cumsum(size[near])[:-1]])
            linked = near[_links(sets[i], size[near], np.concatenate([sets[j] for j in near]), firsts, how.percent)]
            part[np.isin(part, part[linked])] = part[i]
    smallest = pd.Series(ids).groupby(part).transform("min").to_numpy()
    joined = np.isin(smallest, smallest[smallest != ids])
    return pd.DataFrame({"node": ids[joined], "root": smallest[joined], "blocks": blocks})


def _compare(rows: DataFrame, keys: list[str], how: NearDuplicates) -> DataFrame:
    rows = rows.select(*keys, "blocks", "doc_id", "text", "open")
    return rows.groupBy(*keys).applyInPandas(lambda block: link_block(block, how), "node bigint, root bigint, blocks bigint")


def _confirmed(texts: DataFrame, clusters: DataFrame, how: NearDuplicates) -> DataFrame:
    """``node`` and ``component`` of all linked documents of the clusters, decided on full shingle sets.

    A cluster of more than ``block`` documents is cut into blocks, and each block also gets the
    cluster's smallest document. What is linked to that one is settled; the rest, which stays
    open, is then compared with all other blocks.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / how.block).alias("blocks"))
    members = texts.join(clusters.withColumnRenamed("node", "doc_id").join(sizes, "component"), "doc_id")
    members = materialized(members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")))
    own = F.explode(F.expr("if(doc_id = component, sequence(0L, blocks - 1), array(block))"))
    within = materialized(_compare(members.withColumns({"block": own, "open": F.lit(True)}), ["component", "block"], how))
    small = within.where("blocks = 1").select("node", F.col("root").alias("component"))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return small
    settled = within.where("blocks > 1").selectExpr("node AS doc_id", "root AS component", "false AS unsettled").distinct()
    state = large.join(settled, ["doc_id", "component"], "left").withColumn("open", F.coalesce("unsettled", F.lit(True)))
    # Open documents are cut anew, as they are few; every block of the cluster meets each of these cuts.
    cuts = state.where("open").groupBy("component").agg(F.ceil(F.count("*") / how.block).alias("cuts"))
    state = state.join(cuts, "component").withColumn("cut", F.pmod(F.xxhash64("doc_id", F.lit(1)), "cuts"))
    # Each row goes to its own block and all cuts, and if it is open, also to its own cut and all blocks.
    place = "named_struct('cut', {}, 'block', {}, 'open', {})"
    met = f"transform(sequence(0L, cuts - 1), c -> {place.format('c', 'block', 'false')})"
    asking = f"transform(sequence(0L, blocks - 1), b -> {place.format('cut', 'b', 'true')})"
    placed = state.select("component", "blocks", "doc_id", "text",
                          F.expr(f"explode(if(open, concat({met}, {asking}), {met}))").alias("place")).select("*", "place.*")
    across = _compare(placed, ["component", "cut", "block"], how)
    links = within.where("blocks > 1").unionAll(across).select(F.col("node").alias("a"), F.col("root").alias("b"))
    return small.unionAll(connected_components(links))


def find_near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Every document with the size of its shingle set, its component and whether it is the one to keep.

    Letters A to Z count as lower case. Documents are linked if 100 times their common shingles
    are at least ``percent`` times all their shingles. ``component_id`` is the smallest id
    reachable over links. A text without words (null, empty) has no shingles and no links. A row
    without an id gets the component of an equal set that has one, or else null, and null for ``kept``.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = materialized(_signed(texts, how))
    classes = signed.where("size > 0").groupBy("low", "high", "size").agg(F.min("doc_id").alias("class_id"))
    known = materialized(signed.join(classes, ["low", "high", "size"], "left")
                         .select("doc_id", "size", F.coalesce("class_id", "doc_id").alias("class_id"),
                                 F.when(F.col("doc_id") == F.col("class_id"), F.col("registers")).alias("registers")))
    clusters = connected_components(_candidates(known.where("registers is not null"), how))
    component = _confirmed(texts, clusters, how).withColumnRenamed("node", "class_id")
    return (known.join(component, "class_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "class_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``docs`` with the document of smallest id of each component; its columns stay.

    Documents with a null id are compared like all others; one of them stays if no document of its component has an id.
    """
    rows = with_row_ids(docs, 1 << 62)
    kept = find_near_duplicates(rows.select(F.col(ROW_ID).alias("doc_id"), "text"), how).where("kept").select(F.col("doc_id").alias("kept_id"))
    return rows.join(kept, rows[ROW_ID] == kept["kept_id"], "left_semi").drop(ROW_ID)
