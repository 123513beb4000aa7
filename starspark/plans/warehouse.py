"""Warehouse storage: immutable Parquet folders plus a publish log.

Parquet has no multi-table transaction, so a refresh phase writes every table it
changes into new folders and then commits **one** publish-log entry that lists, for
each table, the folders that make it up. Readers take the latest committed entry,
so they see a phase entirely or not at all; a phase that fails (or a job that
dies) leaves only unreferenced folders behind. Folders are never overwritten.

Layout under ``root``::

    _log/<seq>.json                   one JSON entry per phase, renamed into place
    tables/<table>/<phase tag>/...    data folders referenced by entries
    runs/<phase tag>/...              per-phase audit tables (classifications,
                                      rule violations, staged candidates)

A table's folders are grouped in named parts: a dimension keeps its closed
versions (append-only, never rewritten) apart from its current rows (replaced
when they change), the fact table and calendar only append, and the hash log has
one part per dimension. Fact folders also carry their ``order_line_id`` range
(``stats``), so lookups can skip folders. Every entry carries the whole manifest, so the state
after any phase can be read back (``state(seq)``), which the per-extract audits
use. The scheme assumes a single writer and a file system whose job commit
publishes a folder atomically (HDFS, local disks, object stores with a
consistent committer).
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starspark import schemas
from starspark.specs import SPECS

TABLE_PARTS: dict[str, tuple[str, ...]] = {
    **{s.table: ("closed", "current") for s in SPECS},
    "dim_date": ("days",),
    "fact_sales": ("facts",),
    "history_log": tuple(str(s.dim_table) for s in SPECS),
    "pending_lines": ("lines",),
}
ALL_SCHEMAS: dict[str, StructType] = {
    **schemas.WAREHOUSE_SCHEMAS,
    "pending_lines": schemas.PENDING_LINES,
    "quarantined_products": schemas.QUARANTINED_PRODUCTS,
    "arrived_headers": schemas.ORDER_HEADERS,
    "matched_lines": schemas.MATCHED_LINES,
    "order_line_mirror": schemas.ORDER_LINE_MIRROR,
}

COUNTERS = {
    **{s.surrogate_key: 0 for s in SPECS},
    "fact_sales_key": 0,
    "history_log_id": 0,
    "lines_through": 0,
    "order_date_lo": None,
    "order_date_hi": None,
    "last_ts": None,
}


class ConcurrentPublish(RuntimeError):
    """Another writer published an entry with the same sequence number first."""


class PartialWarehouse(RuntimeError):
    """Some but not all warehouse tables exist; nothing is loaded into it."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (scratch forks only)."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


#: Rows that a task sorts in memory, even one with little of it.
SORTED_ROWS = 1 << 18


@contextmanager
def sorting_less(spark: SparkSession, rows: int) -> Iterator[None]:
    """Spares writes of many ``rows`` sorts that would spill: tasks write two partition folders side by side, and
    shuffles are dealt in so many partitions that each fits into memory. Joins sort, as hash tables can't spill."""
    settings = {"spark.sql.maxConcurrentOutputFileWriters": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
                "spark.sql.shuffle.partitions": str(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // SORTED_ROWS)))}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class Warehouse:
    """A warehouse rooted at ``root`` on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[dict] | None = None

    # --- publish log --------------------------------------------------------------

    def entries(self, refresh: bool = False) -> list[dict]:
        """Committed entries in publish order (one per phase, small)."""
        if self._entries is None or refresh:
            fs, log_dir = _hadoop_path(self.spark, f"{self.root}/_log")
            entries = []
            if fs.exists(log_dir):
                io = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
                for status in fs.listStatus(log_dir):
                    name = status.getPath().getName()
                    if not name.endswith(".json") or name.startswith((".", "_")):
                        continue
                    stream = fs.open(status.getPath())
                    try:
                        entries.append(json.loads(io.toString(stream, "UTF-8")))
                    finally:
                        stream.close()
            entries.sort(key=lambda e: e["seq"])
            seqs = [e["seq"] for e in entries]
            if len(seqs) != len(set(seqs)):
                raise RuntimeError(f"{self.root}: two writers published the same entry")
            self._entries = entries
        return self._entries

    def latest(self) -> dict | None:
        entries = self.entries()
        return entries[-1] if entries else None

    def state(self, seq: int | None = None) -> dict:
        """The manifest after entry ``seq`` (default: the latest)."""
        entries = self.entries()
        if not entries:
            raise PartialWarehouse(f"{self.root}: no warehouse tables exist")
        if seq is None:
            return entries[-1]
        found = [e for e in entries if e["seq"] <= seq]
        if not found:
            raise KeyError(seq)
        return found[-1]

    def state_after_extract(self, extract_no: int, before: bool = False) -> dict:
        """The manifest as published after extract ``extract_no``'s refresh.

        With ``before`` the manifest just before that refresh started.
        """
        chosen = None
        for e in self.entries():
            k = e.get("extract_no")
            if k is None or (k < extract_no if before else k <= extract_no):
                chosen = e
            else:
                break
        if chosen is None:
            raise KeyError(extract_no)
        return chosen

    def publish(self, entry: dict) -> dict:
        """Commit ``entry`` as the next manifest; returns it with its ``seq``.

        The entry is written to a hidden file and renamed into place; the rename
        either happens entirely or not at all, and fails if the name is taken.
        """
        latest = self.latest()
        entry = dict(entry)
        entry["seq"] = 0 if latest is None else latest["seq"] + 1
        data = json.dumps(entry, sort_keys=True, default=str).encode("utf-8")
        fs, final = _hadoop_path(self.spark, f"{self.root}/_log/{entry['seq']:010d}.json")
        _, tmp = _hadoop_path(self.spark, f"{self.root}/_log/.{entry['seq']:010d}-{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            fs.delete(tmp, False)
            self.entries(refresh=True)
            raise ConcurrentPublish(f"{self.root}: entry {entry['seq']} was published by another writer")
        self.entries().append(entry)
        return entry

    # --- tables ---------------------------------------------------------------------

    def create(self) -> dict:
        """Create the empty tables (the first entry). Refuses a partial set.

        An empty table is a manifest entry with no data folder; readers get an
        empty DataFrame with the declared schema.
        """
        latest = self.latest()
        if latest is not None:
            self.require_complete(latest)
            return latest
        tables = {name: {p: [] for p in parts} for name, parts in TABLE_PARTS.items()}
        return self.publish({"phase": "create", "extract_no": None, "ok": True, "tables": tables,
                             "counters": dict(COUNTERS), "stats": {}, "report": {}, "audit": {}})

    def missing_tables(self, state: Mapping) -> list[str]:
        """Warehouse tables absent from ``state`` or with a folder gone from storage."""
        missing = []
        for name in schemas.WAREHOUSE_TABLES:
            parts = state["tables"].get(name)
            if parts is None or any(
                not path_exists(self.spark, p) for folders in parts.values() for p in folders
            ):
                missing.append(name)
        return missing

    def require_complete(self, state: Mapping, check_storage: bool = True) -> None:
        """Raise :class:`PartialWarehouse` unless all tables exist (in the manifest and,
        with ``check_storage``, on storage)."""
        if check_storage:
            missing = self.missing_tables(state)
        else:
            missing = [t for t in schemas.WAREHOUSE_TABLES if t not in state["tables"]]
        if missing:
            raise PartialWarehouse(f"{self.root}: missing tables {missing}; refusing to load")

    def folders(self, name: str, state: Mapping | None = None, part: str | None = None) -> list[str]:
        state = state or self.state()
        parts = state["tables"].get(name, {})
        if part is not None:
            return list(parts.get(part, []))
        return [p for folders in parts.values() for p in folders]

    def read(self, paths: list[str], name: str) -> DataFrame:
        schema = ALL_SCHEMAS[name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def table(self, name: str, state: Mapping | None = None, part: str | None = None) -> DataFrame:
        """A table (or one of its parts) as of ``state`` (default: latest)."""
        return self.read(self.folders(name, state, part), name)

    def write(self, df: DataFrame, rel: str, partition_by: str | None = None,
              metrics: Mapping[str, object] | None = None) -> str | tuple[str, dict]:
        """Write ``df`` to a new folder; with ``metrics`` also return observed values."""
        path = f"{self.root}/{rel}"
        obs = None
        if metrics:
            obs = Observation()
            df = df.observe(obs, *[F.expr(f"coalesce({c}, 0) AS {n}") if isinstance(c, str)
                                   else F.coalesce(c, F.lit(0)).alias(n) for n, c in metrics.items()])
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        self.spark.sparkContext.setJobDescription(f"write {rel}")
        try:
            writer.parquet(path)
        finally:
            self.spark.sparkContext.setJobDescription(None)
        if obs is None:
            return path
        return path, {k: int(v) for k, v in obs.get.items()}

    def read_path(self, path: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def count(self, name: str, state: Mapping | None = None) -> int:
        return self.table(name, state).count()

    def fork(self, root: str, state: Mapping | None = None) -> "Warehouse":
        """A scratch warehouse at ``root`` that starts from ``state`` (default: this one's latest).

        It shares this warehouse's folders (read-only) and writes only under its
        own root, so work done in it never changes the published tables.
        """
        other = Warehouse(self.spark, root)
        latest = copy.deepcopy(dict(state or self.state()))
        latest.pop("seq", None)
        latest.update({"phase": "fork", "report": {}, "audit": {}})
        other.publish(latest)
        return other


def new_tag(extract_no: int | None, phase: str) -> str:
    k = "none" if extract_no is None else f"{extract_no:05d}"
    return f"e{k}-{phase}-{uuid.uuid4().hex[:8]}"
