"""Loading a warehouse from a landing folder, and reading back what each phase did.

:func:`replayed` refreshes every extract of a landing folder, in order, into the
warehouse kept for that folder under the session's shared folder. It resumes at
the first unpublished phase, so calling it again is cheap and always yields the
same tables; all the jobs that describe "the warehouse after the refresh" start
from it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.operators.facts import sales_measures
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse, remove_own_folder
from starspark.schemas import WAREHOUSE_TABLES
from starspark.session import shared_folder, warehouse_location
from starspark.sources.extracts import Extracts, extract_times, read_extracts
from starspark.specs import CUSTOMER, SPECS, DimensionSpec

_LOADED: dict[tuple[str, str, str], tuple[Warehouse, Extracts, list]] = {}


def _cached(spark: SparkSession, source_dir: str, variant: str):
    root, files = warehouse_location(spark, source_dir, variant)
    key = (spark.sparkContext.applicationId, root, files)
    return key, _LOADED.get(key)


def replayed(spark: SparkSession, source_dir: str) -> tuple[Warehouse, Extracts]:
    """The warehouse after refreshing every extract of ``source_dir`` in order."""
    return kept_warehouse(spark, source_dir, "replay", lambda wh, refresher: refresher.replay())


def extract_clock(spark: SparkSession, source_dir: str) -> list[tuple[int, dt.datetime]]:
    """(extract_no, extracted_at) of the landing folder, in order."""
    key, hit = _cached(spark, source_dir, "replay")
    if hit:
        return hit[2]
    return extract_times(read_extracts(spark, source_dir))


def kept_warehouse(spark: SparkSession, source_dir: str, variant: str,
                   load: Callable[[Warehouse, Refresher], object], **how) -> tuple[Warehouse, Extracts]:
    """The warehouse kept for the landing folder under ``variant``, brought up to date by ``load``.

    ``how`` goes to the :class:`Refresher`. ``load`` runs once per session and state of the folder;
    it must pick up where an earlier run stopped, as refreshes do.
    """
    key, hit = _cached(spark, source_dir, variant)
    if hit:
        return hit[0], hit[1]
    ex = read_extracts(spark, source_dir)
    wh = Warehouse(spark, key[1])
    refresher = Refresher(spark, wh, ex, **how)
    load(wh, refresher)
    _LOADED[key] = (wh, ex, refresher.times())
    return wh, ex


def latest_only(spark: SparkSession, source_dir: str) -> tuple[Warehouse, Extracts]:
    """An empty warehouse refreshed once, with the latest extract alone."""
    k, ts = extract_clock(spark, source_dir)[-1]
    return kept_warehouse(spark, source_dir, f"latest-only-{k}", lambda wh, refresher: refresher.refresh(k, ts))


def dimension_only(spark: SparkSession, source_dir: str, extract_numbers: Iterable[int],
                   spec: DimensionSpec = CUSTOMER) -> tuple[Warehouse, Extracts]:
    """One dimension (and its log entries) refreshed with the listed extracts only."""
    numbers = sorted(extract_numbers)
    variant = f"{spec.name}-only-" + "-".join(map(str, numbers))
    return kept_warehouse(spark, source_dir, variant, lambda wh, refresher: refresher.replay(numbers), specs=(spec,), facts=False)


def phase_entries(wh: Warehouse, phase: str | None = None, ok: bool | None = None) -> list[dict]:
    """Refresh entries (update/populate) of the publish log, optionally filtered."""
    out = []
    for e in wh.entries():
        if e["phase"] not in ("update", "populate"):
            continue
        if phase is not None and e["phase"] != phase:
            continue
        if ok is not None and bool(e["ok"]) != ok:
            continue
        out.append(e)
    return out


def previous_state(wh: Warehouse, entry: dict) -> dict:
    return wh.state(entry["seq"] - 1)


def added_folders(wh: Warehouse, entry: dict, table: str, part: str) -> list[str]:
    """Folders a published entry added to one part of a table."""
    before = set(wh.folders(table, previous_state(wh, entry), part))
    return [p for p in wh.folders(table, entry, part) if p not in before]


def union_all(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return empty if out is None else out


def changes(wh: Warehouse, entry: dict, spec: DimensionSpec) -> DataFrame:
    """The classification a phase worked from (business key, decisions, label)."""
    return wh.read_path(entry["audit"]["changes"][spec.name])


def _extract_of_file() -> "F.Column":
    # Phase folders are named e<extract_no>-<phase>-<token>.
    return F.regexp_extract(F.input_file_name(), r"/runs/e(\d+)-", 1).cast("int")


def all_changes(wh: Warehouse, entries: list[dict], spec: DimensionSpec) -> DataFrame | None:
    """The classifications of several phases for one dimension, read in one scan.

    Adds ``extract_no`` (from each phase folder's name). A populate phase works
    from its update's classification, so each extract contributes one table.
    """
    paths = sorted({e["audit"]["changes"][spec.name] for e in entries
                    if "changes" in e.get("audit", {}) and not e.get("skipped")})
    if not paths:
        return None
    return wh.spark.read.parquet(*paths).withColumn("extract_no", _extract_of_file())


def staged_candidates(wh: Warehouse, entries: list[dict], loadable: bool) -> DataFrame | None:
    """The fact candidates staged by several populate phases, with ``extract_no`` and their measures."""
    from starspark.plans.warehouse import path_exists

    part = "loadable=true" if loadable else "loadable=false"
    paths = [f"{e['audit']['fact_candidates']}/{part}" for e in entries
             if e.get("audit", {}).get("fact_candidates")]
    paths = [p for p in paths if path_exists(wh.spark, p)]
    if not paths:
        return None
    return sales_measures(wh.spark.read.parquet(*paths).withColumn("extract_no", _extract_of_file()))


def phase_time(entries: list[dict]) -> "F.Column":
    """The timestamp each entry's phase was stamped with, by extract_no."""
    expr = F.lit(None).cast("timestamp_ntz")
    for e in entries:
        expr = F.when(F.col("extract_no") == F.lit(e["extract_no"]),
                      lit_ts(dt.datetime.fromisoformat(e["ts"]))).otherwise(expr)
    return expr


def refresh_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per extract: phase outcomes and what they added or closed."""
    rows = {}
    for e in phase_entries(wh):
        k = e["extract_no"]
        r = rows.setdefault(k, {"extract_no": k, "update_ok": False, "populate_ok": False,
                                "versions_opened": 0, "versions_closed": 0,
                                "facts_loaded": 0, "dates_added": 0})
        rep = e["report"] if e["ok"] else {}
        r[f"{e['phase']}_ok"] = bool(e["ok"])
        r["versions_opened"] += sum(rep.get(f"{s.name}_opened", 0) for s in SPECS)
        r["versions_closed"] += sum(rep.get(f"{s.name}_closed", 0) for s in SPECS)
        r["facts_loaded"] += rep.get("facts_loaded", 0)
        r["dates_added"] += rep.get("dates_added", 0)
    schema = ("extract_no int, update_ok boolean, populate_ok boolean, versions_opened bigint, "
              "versions_closed bigint, facts_loaded bigint, dates_added bigint")
    data = [tuple(r[c] for c in ("extract_no", "update_ok", "populate_ok", "versions_opened",
                                   "versions_closed", "facts_loaded", "dates_added"))
            for _, r in sorted(rows.items())]
    return spark.createDataFrame(data, schema)


def load_report_rows(spark: SparkSession, wh: Warehouse, ex: Extracts) -> DataFrame:
    """Rows each phase inserted or changed per warehouse table."""
    data = []
    for e in phase_entries(wh):
        ok, rep, phase = bool(e["ok"]), e["report"] if e["ok"] else {}, e["phase"]
        for table in WAREHOUSE_TABLES:
            inserted = changed = 0
            spec = next((s for s in SPECS if s.table == table), None)
            if spec is not None:
                inserted = rep.get(f"{spec.name}_opened", 0)
                changed = rep.get(f"{spec.name}_closed", 0)
            elif table == "history_log":
                inserted = sum(rep.get(f"{s.name}_log_inserted", 0) for s in SPECS)
                changed = sum(rep.get(f"{s.name}_log_overwritten", 0) for s in SPECS)
            elif table == "dim_date":
                inserted = rep.get("dates_added", 0)
            elif table == "fact_sales":
                inserted = rep.get("facts_loaded", 0)
            skipped = None
            if table == "fact_sales" and phase == "populate":
                # A phase that did not succeed leaves every unloaded line of its
                # snapshot unloaded; count them against its (unchanged) state.
                skipped = e["report"].get("lines_skipped") if ok else None
                if skipped is None:
                    skipped = unloaded_lines(wh, ex, e)
            data.append((e["extract_no"], phase, table, ok, inserted if ok else 0,
                         changed if ok else 0, skipped))
    schema = ("extract_no int, phase string, table_name string, ok boolean, rows_inserted bigint, "
              "rows_changed bigint, lines_skipped bigint")
    return spark.createDataFrame(data, schema)


def unloaded_lines(wh: Warehouse, ex: Extracts, entry: dict) -> int:
    """Lines of the entry's snapshot with no fact in its published state."""
    from starspark.sources.members import latest_line_versions

    lines = latest_line_versions(ex.order_lines, upto=entry["extract_no"]).select("order_line_id")
    facts = wh.table("fact_sales", entry).select("order_line_id")
    return lines.join(facts, "order_line_id", "left_anti").count()


def table_counts(wh: Warehouse, states: list[dict]) -> dict[int, dict[str, int]]:
    """Row counts of the six tables in each state, counting each folder on storage once.

    A count reads only the footers of a folder's files.
    """
    folders = sorted({(t, p) for s in states for t in WAREHOUSE_TABLES for p in wh.folders(t, s)})
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = dict(zip(folders, pool.map(lambda f: wh.read([f[1]], f[0]).count(), folders), strict=True))
    return {s["seq"]: {t: sum(rows[t, p] for p in wh.folders(t, s)) for t in WAREHOUSE_TABLES} for s in states}


def reload_missing(wh: Warehouse, ex: Extracts, lost: DataFrame, extract_no: int, ts: dt.datetime) -> DataFrame:
    """Staged lines, with current member names, that a refresh would load if the facts of ``lost`` were missing.

    The refresh runs in a scratch fork, removed afterwards; ``wh`` isn't written to. No rows if a phase fails.
    """
    fork = wh.fork(f"{shared_folder(wh.spark)}/starspark/scratch/reload-{uuid.uuid4().hex}")
    try:
        # A refresh looks only for the facts' line ids, so the fork's fact table holds nothing else.
        kept = wh.table("fact_sales").select("order_line_id").join(lost.select("order_line_id").distinct(), "order_line_id", "left_anti")
        state = dict(fork.state())
        state["tables"] = {**state["tables"], "fact_sales": {"facts": [fork.write(kept, "tables/fact_sales/kept")]}}
        fork.publish({**state, "stats": {}})
        _, populate = Refresher(wh.spark, fork, ex, reconcile=True).refresh(extract_no, ts, rerun=True)
        staged = staged_candidates(fork, [populate], loadable=True) if populate["ok"] else None
        rows = staged if staged is not None else wh.spark.createDataFrame(
            [], "order_line_id bigint, date_key int, quantity int, unit_price decimal(18,2), sales decimal(18,2), "
                + ", ".join(f"{s.surrogate_key} bigint" for s in SPECS))
        for spec in SPECS:
            names = fork.table(spec.table, part="current").select(spec.surrogate_key, *spec.attributes)
            rows = rows.join(names, spec.surrogate_key)
        return rows.checkpoint()
    finally:
        remove_own_folder(wh.spark, fork.root)


def count_rows(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def lit_ts(ts: dt.datetime):
    return F.lit(ts).cast("timestamp_ntz")
