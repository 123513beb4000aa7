"""Merging an extract that arrives after later ones were refreshed.

A refresh can't go back in time. Instead the dimensions are brought to the state before the late
extract, in a scratch fork, and refreshed from there with the late extract and all later ones. The
result is the history as if every extract had come in time. It replaces the published one in a
single step, under the old surrogate keys wherever possible, so that facts need not be touched.
"""

from __future__ import annotations

import copy
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.operators.keys import number_rows
from starspark.plans import loads
from starspark.plans.refresh import Refresher, load_lines
from starspark.plans.warehouse import Warehouse, new_tag, remove_own_folder
from starspark.session import shared_folder
from starspark.sources.extracts import Extracts
from starspark.specs import CUSTOMER, SPECS, DimensionSpec

PHASE = "merge"


def _numbered(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``dim`` with ``nth``, which tells versions of one member and start apart."""
    same = Window.partitionBy(spec.business_key, "valid_from").orderBy("valid_to", spec.surrogate_key)
    return dim.withColumn("nth", F.row_number().over(same))


def inherited_keys(old: DataFrame, new: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Which published surrogate keys the versions of a rewritten history take over.

    Returns ``new_key`` (the version's key in ``new``) with ``key``, null for versions that need one
    of their own, and ``gone`` (a key of ``old`` that no version takes over) with the ``new_key`` of
    the version that facts must point at instead. A version keeps the key of the published one
    with the same start. One that starts at another time takes the key of a version it replaces.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    start = [bk, "valid_from", "nth"]
    old = _numbered(old, spec).select(*start, F.col(sk).alias("old_key"))
    new = _numbered(new, spec).select(*start, F.col(sk).alias("new_key"))
    kept = new.join(old, start, "left").select("new_key", "old_key")
    vanished = old.join(new, start, "left_anti").select(bk, F.col("valid_from").alias("began"), "old_key")
    # A vanished version is replaced by the member's version at its start, or else by the first one.
    at = F.struct("valid_from", "nth", "new_key")
    replaced = (vanished.join(new, bk).groupBy("old_key").agg(F.max(F.when(F.col("valid_from") <= F.col("began"), at)).alias("before"), F.min(at).alias("first"))
                .select(F.col("old_key").alias("gone"), F.coalesce("before", "first")["new_key"].alias("new_key")))
    heirs = (replaced.join(kept.where("old_key IS NULL"), "new_key", "left_semi").groupBy("new_key").agg(F.min("gone").alias("heir")))
    keys = kept.join(heirs, "new_key", "left").select("new_key", F.coalesce("old_key", "heir").alias("key"))
    return keys, replaced.join(heirs.select(F.col("heir").alias("gone")), "gone", "left_anti")


def _replace_dimension(wh: Warehouse, fork: Warehouse, spec: DimensionSpec, state: dict, tag: str) -> DataFrame:
    """Puts the fork's versions into ``state``; returns the keys that no version has any more and what replaces them."""
    tables, counters, sk = state["tables"], state["counters"], spec.surrogate_key
    new = fork.table(spec.table)
    keys, gone = inherited_keys(wh.table(spec.table, state), new, spec)
    keys = wh.read_path(wh.write(keys, f"runs/{tag}/keys/{spec.name}"))
    fresh = number_rows(new.join(keys.where("key IS NULL").select(F.col("new_key").alias(sk)), sk, "left_semi").select(spec.business_key, "valid_from", sk),
                        [spec.business_key, "valid_from", sk], "key", counters[sk])
    keys = keys.where("key IS NOT NULL").unionByName(fresh.select(F.col(sk).alias("new_key"), "key"))
    keyed = new.withColumnRenamed(sk, "new_key").join(keys, "new_key").withColumnRenamed("key", sk)
    for part, rows in (("closed", keyed.where("NOT is_current")), ("current", keyed.where("is_current"))):
        path, counts = wh.write(rows.select(*spec.columns).sortWithinPartitions(spec.business_key), f"tables/{spec.table}/{tag}/part={part}",
                                metrics={"n": "count(1)", "top": f"max({sk})"})
        tables[spec.table][part] = [path] if counts["n"] else []
        counters[sk] = max(counters[sk], counts["top"])
    path = wh.write(gone.join(keys, "new_key").select("gone", "key"), f"runs/{tag}/moved/{spec.name}")
    return wh.read_path(path)


def _replace_log(wh: Warehouse, fork: Warehouse, state: dict, tag: str) -> None:
    """Puts the fork's hashes and times into ``state``; entries keep their ids."""
    tables, counters = state["tables"], state["counters"]
    old = wh.table("history_log", state).select("dim_table", "log_id", "history_log_id")
    log = fork.table("history_log").drop("history_log_id").join(old, ["dim_table", "log_id"], "left")
    fresh = number_rows(log.where("history_log_id IS NULL").drop("history_log_id"), ["log_id", "dim_table"], "history_log_id", counters["history_log_id"])
    log = log.where("history_log_id IS NOT NULL").unionByName(fresh)
    columns = [f.name for f in fork.table("history_log").schema]
    for spec in SPECS:
        path, counts = wh.write(log.where(F.col("dim_table") == spec.dim_table).select(*columns), f"tables/history_log/{tag}/dim={spec.dim_table}",
                                metrics={"n": "count(1)", "top": "max(history_log_id)"})
        tables["history_log"][str(spec.dim_table)] = [path] if counts["n"] else []
        counters["history_log_id"] = max(counters["history_log_id"], counts["top"])


def _repoint_facts(wh: Warehouse, moved: dict[str, DataFrame], state: dict, tag: str) -> int:
    """Rewrites the fact folders that hold keys of vanished versions; returns how many there were."""
    folder = F.regexp_extract(F.input_file_name(), r"/tables/fact_sales/([^/]+)/", 1)
    facts = wh.table("fact_sales", state).select(*moved, folder.alias("folder"))
    hit = loads.union_all([facts.join(rows.select(F.col("gone").alias(key)), key, "left_semi").select("folder") for key, rows in moved.items()], facts)
    names = {r[0] for r in hit.distinct().collect()}
    folders = state["tables"]["fact_sales"]["facts"]
    stale = [p for p in folders if p.rsplit("/", 1)[1] in names]
    if stale:
        rows = wh.read(stale, "fact_sales")
        for key, pairs in moved.items():
            rows = rows.join(pairs.select(F.col("gone").alias(key), F.col("key").alias("now")), key, "left").withColumn(key, F.coalesce("now", key)).drop("now")
        path = wh.write(rows.select(*[f.name for f in wh.table("fact_sales", state).schema]), f"tables/fact_sales/{tag}-repointed")
        state["tables"]["fact_sales"]["facts"] = [p for p in folders if p not in stale] + [path]
    return len(stale)


def merge_late_extract(wh: Warehouse, ex: Extracts, extract_no: int) -> dict:
    """Merges extract ``extract_no`` of ``ex`` into a warehouse that was refreshed with later ones.

    Dimensions and hash log become those of a refresh in order; a phase that fails in that order
    changes nothing. Facts keep their values and point at versions of the same members. Order lines
    that the late extract brings or completes are loaded under the current versions, as in any
    load. Everything is published at once; an extract that is already merged isn't merged again.
    """
    done = [e for e in wh.entries() if e["phase"] == PHASE and e["extract_no"] == extract_no]
    if done:
        return done[0]
    refreshed = {e["extract_no"] for e in loads.phase_entries(wh)}
    if extract_no in refreshed or extract_no > max(refreshed, default=0):
        raise ValueError(f"extract {extract_no} isn't late: refresh it, or leave it")
    refresher = Refresher(wh.spark, wh, ex)
    times = dict(refresher.times())
    state, tag = copy.deepcopy(wh.state()), new_tag(extract_no, PHASE)
    fork = wh.fork(f"{shared_folder(wh.spark)}/starspark/scratch/late-{uuid.uuid4().hex}", wh.state_after_extract(extract_no, before=True))
    try:
        replay = Refresher(wh.spark, fork, ex, facts=False)
        for k in sorted(n for n in refreshed | {extract_no} if n >= extract_no):
            replay.refresh(k, times[k])
        moved = {spec.surrogate_key: _replace_dimension(wh, fork, spec, state, tag) for spec in SPECS}
        _replace_log(wh, fork, state, tag)
    finally:
        remove_own_folder(wh.spark, fork.root)
    report = {"folders_repointed": _repoint_facts(wh, moved, state, tag),
              "dates_added": refresher.extend_calendar(extract_no, extract_no - 1, state, tag)}
    audit: dict = {}
    headers = ex.order_headers.where(F.col("extract_no") <= max(refreshed))
    counts = load_lines(wh, ex.order_lines.where(F.col("extract_no") == extract_no), headers, state, tag, audit)
    if counts["violations"]:
        raise ValueError(f"extract {extract_no}: {counts['violations']} fact rows break storage rules")
    report["facts_loaded"], report["lines_skipped"] = counts["loadable"], counts["pending"]
    return wh.publish({"phase": PHASE, "extract_no": extract_no, "ts": times[extract_no].isoformat(), "ok": True, "skipped": False, "reason": None,
                       "tables": state["tables"], "counters": state["counters"], "stats": state.get("stats", {}), "report": report, "audit": audit})


def without_extract(ex: Extracts, extract_no: int) -> Extracts:
    """The extracts as they are before ``extract_no`` has arrived."""
    return replace(ex, **{name: getattr(ex, name).where(F.col("extract_no") != extract_no) for name in ex.__dataclass_fields__})


def merged_late(spark: SparkSession, source_dir: str, extract_no: int) -> Warehouse:
    """The warehouse after refreshing all other extracts in order and then merging ``extract_no``."""
    def load(wh: Warehouse, refresher: Refresher) -> None:
        if not any(e["phase"] == PHASE for e in wh.entries()):
            Refresher(spark, wh, without_extract(refresher.extracts, extract_no)).replay()
        merge_late_extract(wh, refresher.extracts, extract_no)

    return loads.kept_warehouse(spark, source_dir, f"late-{extract_no}", load)[0]


def late_extract_merge(spark: SparkSession, source_dir: str, extract_no: int = 4) -> DataFrame:
    """All member versions after ``extract_no`` came last; ``altered`` marks those that the merge made or changed."""
    wh = merged_late(spark, source_dir, extract_no)
    merge = next(e for e in wh.entries() if e["phase"] == PHASE)
    frames = []
    for spec in SPECS:
        name = next(a for a in spec.attributes if a in spec.hashed)
        category = F.col("customer_category_name") if spec is CUSTOMER else F.lit(None).cast("string")
        same = [F.col(spec.business_key).alias("business_key"), F.col(name).alias("member_name"), category.alias("customer_category_name"), "valid_from", "valid_to"]
        before = wh.table(spec.table, loads.previous_state(wh, merge)).select(*same).distinct().withColumn("known", F.lit(True)).alias("b")
        after = wh.table(spec.table, merge).select(*same, "is_current").alias("a")
        equal = F.expr(" AND ".join(f"a.{c} <=> b.{c}" for c in ("business_key", "member_name", "customer_category_name", "valid_from", "valid_to")))
        frames.append(after.join(before, equal, "left").select(F.lit(spec.name).alias("dimension"), "a.*", F.col("b.known").isNull().alias("altered")))
    return loads.union_all(frames, frames[0])
