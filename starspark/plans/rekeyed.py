"""Members that probably got a new id in the source.

The source then drops the old id and delivers the new one in the same extract, so the warehouse
closes one member and opens another under nearly the same name. Pairs are found without comparing
every closed name with every opened one. A name cut into one more part than edits are allowed keeps
at least one part whole, near its old place. Both sides are joined on such parts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.plans import loads
from starspark.plans.warehouse import Warehouse
from starspark.specs import SPECS, DimensionSpec

#: One edit is allowed for so many characters of the longer name.
CHARACTERS_PER_EDIT = 10


def plain_name(name: str) -> str:
    """``name`` in lower case and composed Unicode, with single spaces."""
    return " ".join(unicodedata.normalize("NFC", name.lower()).split())


def _part_lengths(length: int, edits: int) -> Iterator[tuple[int, int]]:
    """Start and length of the ``edits + 1`` nearly equal parts of a name."""
    short, longer = divmod(length, edits + 1)
    start = 0
    for part in range(edits + 1):
        size = short + (part < longer)
        yield start, size
        start += size


def _edits_of(length: int) -> range:
    """How many edits are allowed for pairs in which a name of this length is the shorter one or as long."""
    longest = length
    while longest + 1 - length <= (longest + 1) // CHARACTERS_PER_EDIT:
        longest += 1
    return range(length // CHARACTERS_PER_EDIT, longest // CHARACTERS_PER_EDIT + 1)


def closed_parts(name: str) -> set[str]:
    """Keys of a closed name: its parts for each number of edits it may take part in, with their rough place."""
    edits = {e for shorter in range(len(name) - len(name) // CHARACTERS_PER_EDIT, len(name) + 1) for e in _edits_of(shorter)}
    return {f"{e}:{start // (e + 1)}:{name[start:start + size]}" for e in edits for start, size in _part_lengths(len(name), e)}


def opened_parts(name: str) -> set[str]:
    """Keys of an opened name: every stretch that can be a part of a closed one, with the places it can come from."""
    keys = set()
    for other in range(len(name) - len(name) // CHARACTERS_PER_EDIT, _edits_of(len(name))[-1] + len(name) + 1):
        edits = max(len(name), other) // CHARACTERS_PER_EDIT
        if abs(other - len(name)) <= edits:
            for start, size in _part_lengths(other, edits):
                for at in range(max(0, start - edits), min(len(name) - size, start + edits) + 1):
                    keys.add(f"{edits}:{start // (edits + 1)}:{name[at:at + size]}")
    return keys


def _with_plain(members: DataFrame) -> DataFrame:
    """``members`` (id, extract_no, name) with ``plain``, the name as it is compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pa.array([plain_name(n) for n in batch["name"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, plain], [*batch.schema.names, "plain"])

    return members.select("id", "extract_no", "name").mapInArrow(run, "id bigint, extract_no int, name string, plain string")


def _parts_of_names(members: DataFrame, opened: bool) -> DataFrame:
    """One row per ``extract_no``, different ``plain`` name and ``part``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):  # a long name has thousands of parts
                parts = pa.array(sorted((opened_parts if opened else closed_parts)(batch["plain"][row].as_py())), pa.string())
                at = pa.array([row] * len(parts), pa.int64())
                yield pa.RecordBatch.from_arrays([batch["extract_no"].take(at), batch["plain"].take(at), parts], ["extract_no", "plain", "part"])

    return members.select("extract_no", "plain").distinct().mapInArrow(run, "extract_no int, plain string, part string")


def moved_members(wh: Warehouse, spec: DimensionSpec, times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (id, extract_no, name) that a refresh closed for good, and those that it opened.

    Only refreshes that closed members count: the first one opens nearly all and closes none.
    """
    dim, name = wh.table(spec.table), next(a for a in spec.attributes if a in spec.hashed)
    version = F.struct("valid_from", spec.surrogate_key, "valid_to", F.col(name).alias("name"))
    members = dim.groupBy(F.col(spec.business_key).alias("id")).agg(F.min(version).alias("first"), F.max(version).alias("last"))
    left = members.select("id", "last.name", F.col("last.valid_to").alias("extracted_at")).join(F.broadcast(times), "extracted_at")
    came = members.select("id", "first.name", F.col("first.valid_from").alias("extracted_at")).join(F.broadcast(times), "extracted_at")
    return left, came.join(F.broadcast(left.select("extract_no").distinct()), "extract_no", "left_semi")


def likely_rekeyed(wh: Warehouse, spec: DimensionSpec, times: DataFrame) -> DataFrame:
    """Pairs of one member closed and another one opened at the same refresh, with at most one edit for ten characters.

    ``times`` has the ``extracted_at`` of each ``extract_no``. Different names are compared once,
    however many members have them.
    """
    left, came = map(_with_plain, moved_members(wh, spec, times))
    old, new = (_parts_of_names(side, opened).withColumnRenamed("plain", f"{kind}_plain")
                for kind, side, opened in (("old", left, False), ("new", came, True)))
    pairs = old.join(new, ["extract_no", "part"]).drop("part").distinct()
    allowed = f"greatest(length(old_plain), length(new_plain)) div {CHARACTERS_PER_EDIT}"
    near = pairs.withColumn("edits", F.expr(f"levenshtein(old_plain, new_plain, CAST({allowed} AS INT))")).where("edits >= 0")
    for kind, side in (("old", left), ("new", came)):
        near = near.join(side.select("extract_no", *[F.col(c).alias(f"{kind}_{c}") for c in ("id", "name", "plain")]), ["extract_no", f"{kind}_plain"])
    return near.where("old_id <> new_id").select(F.lit(spec.name).alias("dimension"), "old_id", "new_id", "extract_no", "old_name", "new_name", "edits")


def rekeyed_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of all dimensions who probably continue under a new id."""
    wh, _ = loads.replayed(spark, source_dir)
    times = spark.createDataFrame(loads.extract_clock(spark, source_dir), "extract_no int, extracted_at timestamp_ntz")
    frames = [likely_rekeyed(wh, spec, times) for spec in SPECS]
    return loads.union_all(frames, frames[0])
