"""The scheduled refresh: an update phase, then a populate phase, per extract.

``update`` (stamped ``change_ts``): per dimension, close current versions of
members that changed or left, open versions for changed and restored members,
overwrite changed hashes in the log.

``populate`` (stamped ``load_ts``): open and log first versions for brand-new
members, extend the calendar to the snapshot's orders, and append the order lines
that are not loaded yet and whose customer, salesperson and product all have a
current version.

Each phase is gated by the warehouse's storage rules (not-null and length) on
every row it would write, and by the uniqueness of current members that the fact
key maps rely on. A phase that fails the gate publishes nothing; populate only
runs after a successful update. Every phase, failed or not, leaves a publish-log
entry with its counts and audit tables, so a restarted replay resumes at the first
phase without an entry and reaches the same final tables.

Work per phase is proportional to the dimensions' current rows, the newly landed
extract and the lines still waiting to load: landed order-line versions are read
only once (the lines that could not load yet are kept in ``pending_lines``), and the
fact table is only probed for the ids of candidate lines.
"""

from __future__ import annotations

import copy
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.operators import quality, scd2
from starspark.operators.changes import classify, with_member_hash
from starspark.operators.dates import calendar_attributes, span_days
from starspark.operators.facts import LINE_KEYS, MEASURES, fact_rows
from starspark.plans.warehouse import ConcurrentPublish, Warehouse, new_tag, sorting_less
from starspark.sources.extracts import Extracts, extract_times
from starspark.sources.members import LINE_VALUES, member_source
from starspark.specs import SPECS, DimensionSpec

CLASSIFICATION_METRICS = {
    "members": "in_source",
    "current": "has_current",
    "open_update": "open_update",
    "open_populate": "open_populate",
    "close": "close",
    "log_overwrite": "log_overwrite",
    "log_insert": "log_insert",
}

#: As many keys (1 MB) may be sent to all executors, so that the rows of a lookup needn't be shuffled.
BROADCAST_KEYS = 1 << 17
#: As many members or edited lines (some 100 MB in memory) may be, where every order line would be shuffled instead.
BROADCAST_FOR_LINES = 1 << 22


def phase_checks(spec: DimensionSpec, phase: str) -> list[tuple[str, str, list]]:
    """(table, flag, checks) of the rows a phase writes, read off a classification.

    Update writes opened versions, closed versions and overwritten hashes;
    populate writes first versions and new log entries.
    """
    src = {a: f"src.{a}" for a in spec.attributes}
    cur = {a: f"cur.{a}" for a in spec.attributes}
    src[spec.business_key] = "bk"
    log_row = {"row_hash": "src.row_hash", "log_id": "bk"}
    if phase == "update":
        return [
            (spec.table, "open_update", quality.rule_checks(spec.table, src)),
            (spec.table, "close", quality.rule_checks(spec.table, cur)),
            ("history_log", "log_overwrite", quality.rule_checks("history_log", log_row)),
        ]
    return [
        (spec.table, "open_populate", quality.rule_checks(spec.table, src)),
        ("history_log", "log_insert", quality.rule_checks("history_log", log_row)),
    ]


def classification_violations(cls: DataFrame, spec: DimensionSpec, phase: str) -> DataFrame:
    """Rule violations among the rows ``phase`` would write for one dimension."""
    out = None
    for table, flag, checks in phase_checks(spec, phase):
        rows = quality.violation_rows(cls.filter(flag), table, "bk", checks)
        out = rows if out is None else out.unionByName(rows)
    return out


def fact_checks(measures: dict[str, str] | None = None) -> list[tuple[str, str]]:
    """The fact table's storage rules; ``measures`` derives those values that the rows don't hold."""
    values = {c: c for c in ("date_key", "quantity", "unit_price", "sales", "order_line_id")}
    return quality.rule_checks("fact_sales", values | (measures or {}))


def in_parallel(tasks: list) -> list:
    """Run independent Spark actions concurrently from driver threads.

    Each task submits its own jobs; Spark schedules them side by side, which
    hides per-job latency when the three dimensions are processed together.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


class InvalidTimestamp(ValueError):
    """A phase timestamp earlier than the stored history."""


@dataclass
class Refresher:
    """Runs refresh phases of ``extracts`` into ``warehouse``.

    ``specs`` selects the dimensions to maintain; with ``facts=False`` the
    calendar and the fact table are left alone (a dimension-only refresh).

    Normally a populate phase reads only the line versions landed since the last
    successful populate, plus the kept set of lines still pending. With
    ``reconcile`` it instead matches the complete snapshot against the fact table
    by ``order_line_id``, so a loaded fact that went missing is loaded again; the
    rerun audit uses this, and it can be run now and then to repair a damaged
    fact table.
    """

    spark: SparkSession
    warehouse: Warehouse
    extracts: Extracts
    specs: tuple[DimensionSpec, ...] = SPECS
    facts: bool = True
    reconcile: bool = False
    _times: list[tuple[int, dt.datetime]] | None = field(default=None, repr=False)

    # --- driving ----------------------------------------------------------------------

    def times(self) -> list[tuple[int, dt.datetime]]:
        if self._times is None:
            self._times = extract_times(self.extracts)
        return self._times

    def replay(self, extract_numbers: list[int] | None = None) -> list[dict]:
        """Refresh every extract in order (or the listed ones) at its own time."""
        self.warehouse.create()
        for k, ts in self.times():
            if extract_numbers is None or k in extract_numbers:
                self.refresh(k, ts)
        return self.warehouse.entries()

    def refresh(self, extract_no: int, change_ts: dt.datetime, load_ts: dt.datetime | None = None,
                rerun: bool = False) -> tuple[dict, dict]:
        """Update then populate with extract ``extract_no``; returns both entries.

        Phases already published for this extract are not run again unless
        ``rerun``; the populate phase is skipped (and recorded as such) when the
        update failed.
        """
        load_ts = load_ts or change_ts
        wh = self.warehouse
        wh.create()
        done = {} if rerun else {
            e["phase"]: e for e in wh.entries() if e.get("extract_no") == extract_no
        }
        if "merge" in done:  # it came late and is part of the history already
            return done["merge"], done["merge"]
        update = done.get("update") or self._adopting(
            extract_no, "update", lambda: self.update_phase(extract_no, change_ts), not rerun)
        populate = done.get("populate")
        if populate is None:
            if update["ok"]:
                populate = self._adopting(extract_no, "populate",
                                          lambda: self.populate_phase(extract_no, load_ts, update), not rerun)
            else:
                populate = self._adopting(extract_no, "populate", lambda: self._record_failure(
                    extract_no, "populate", load_ts, "update failed", skipped=True), not rerun)
        return update, populate

    def _published(self, extract_no: int, phase: str, reread: bool) -> dict | None:
        for e in self.warehouse.entries(refresh=reread):
            if e.get("extract_no") == extract_no and e["phase"] == phase:
                return e
        return None

    def _adopting(self, extract_no: int, phase: str, run, check_first: bool) -> dict:
        """Run a phase unless it is published; if another writer publishes it first, use theirs.

        Phases are deterministic, so two processes refreshing one warehouse reach
        the same entries; the loser's folders stay unreferenced.
        """
        if check_first:
            found = self._published(extract_no, phase, reread=True)
            if found is not None:
                return found
        try:
            return run()
        except ConcurrentPublish:
            found = self._published(extract_no, phase, reread=True)
            if found is None:
                raise
            return found

    # --- helpers ----------------------------------------------------------------------

    def _start(self, extract_no: int, phase: str, ts: dt.datetime) -> tuple[dict, str]:
        state = copy.deepcopy(self.warehouse.state())
        self.warehouse.require_complete(state, check_storage=False)
        last = state["counters"].get("last_ts")
        if last is not None and ts < dt.datetime.fromisoformat(last):
            raise InvalidTimestamp(f"{phase} at {ts} is earlier than the stored history ({last})")
        return state, new_tag(extract_no, phase)

    def _members(self, spec: DimensionSpec, extract_no: int) -> DataFrame:
        # Exact repeats collapse in the classification's grouping, so no dedupe here.
        members = member_source(self.extracts, spec, extract_no, dedupe=False).drop("extract_no")
        return with_member_hash(members, spec).drop("payload")

    def _classify(self, spec: DimensionSpec, extract_no: int, state: dict, tag: str) -> tuple[str, dict]:
        """Stage the classification of one dimension; returns its path and counts.

        The counts include the rule violations either phase would meet, so the
        gate costs no extra pass over the data.
        """
        wh = self.warehouse
        cls = classify(
            self._members(spec, extract_no),
            wh.table(spec.table, state, "current"),
            wh.table(spec.table, state, "closed").select(spec.business_key),
            wh.table("history_log", state, str(spec.dim_table)),
            spec,
        )
        metrics = {n: f"count_if({c})" for n, c in CLASSIFICATION_METRICS.items()}
        metrics["duplicate_current"] = "count_if(n_cur > 1)"
        for phase in ("update", "populate"):
            bad = " OR ".join(f"({flag} AND {quality.violating(checks)})"
                              for _, flag, checks in phase_checks(spec, phase))
            metrics[f"violations_{phase}"] = f"count_if({bad})"
        path, counts = wh.write(cls, f"runs/{tag}/changes/{spec.name}", metrics=metrics)
        return path, counts

    def _record_failure(self, extract_no: int, phase: str, ts: dt.datetime, reason: str,
                        skipped: bool = False, audit: dict | None = None,
                        report: dict | None = None) -> dict:
        state = copy.deepcopy(self.warehouse.state())
        return self.warehouse.publish({
            "phase": phase, "extract_no": extract_no, "ts": ts.isoformat(), "ok": False,
            "skipped": skipped, "reason": reason, "tables": state["tables"],
            "counters": state["counters"], "stats": state.get("stats", {}), "report": report or {},
            "audit": audit or {},
        })

    # --- update -----------------------------------------------------------------------

    def update_phase(self, extract_no: int, ts: dt.datetime) -> dict:
        wh = self.warehouse
        state, tag = self._start(extract_no, "update", ts)
        tables, counters = state["tables"], state["counters"]
        report, audit, staged = {}, {"changes": {}, "metrics": {}}, []
        results = in_parallel([lambda s=s: self._classify(s, extract_no, state, tag) for s in self.specs])
        for spec, (path, counts) in zip(self.specs, results):
            audit["changes"][spec.name], audit["metrics"][spec.name] = path, counts
            staged.append((spec, wh.read_path(path), counts))
            report[f"{spec.name}_opened"] = counts["open_update"]
            report[f"{spec.name}_closed"] = counts["close"]
            report[f"{spec.name}_log_overwritten"] = counts["log_overwrite"]
        zero = {k: 0 for k in report}
        dup = sum(c["duplicate_current"] for _, _, c in staged)
        if dup:
            return self._record_failure(extract_no, "update", ts, f"{dup} business keys with two current rows",
                                        audit=audit, report=zero)
        bad = sum(c["violations_update"] for _, _, c in staged)
        if bad:
            return self._record_failure(extract_no, "update", ts, f"{bad} rows break storage rules",
                                        audit=audit, report=zero)

        def write_dimension(spec: DimensionSpec, cls: DataFrame, counts: dict) -> None:
            opened = scd2.keyed_versions(
                scd2.opening_members(cls, spec, "open_update"), spec, ts,
                counters[spec.surrogate_key],
            )
            # Sorted files let a lookup of one member skip most row groups and pages.
            out = (
                scd2.closed_versions(cls, spec, ts).withColumn("part", F.lit("closed"))
                .unionByName(scd2.kept_current(cls, spec).withColumn("part", F.lit("current")))
                .unionByName(opened.withColumn("part", F.lit("current")))
                .sortWithinPartitions("part", spec.business_key)
            )
            base = wh.write(out, f"tables/{spec.table}/{tag}", partition_by="part")
            if counts["close"]:
                tables[spec.table]["closed"].append(f"{base}/part=closed")
            remaining = counts["current"] - counts["close"] + counts["open_update"]
            tables[spec.table]["current"] = [f"{base}/part=current"] if remaining else []

        def write_log(spec: DimensionSpec, cls: DataFrame) -> None:
            path = wh.write(scd2.log_after_update(cls, ts), f"tables/history_log/{tag}/dim={spec.dim_table}")
            tables["history_log"][str(spec.dim_table)] = [path]

        tasks = []
        for spec, cls, counts in staged:
            if counts["open_update"] or counts["close"]:
                tasks.append(lambda a=(spec, cls, counts): write_dimension(*a))
            if counts["log_overwrite"]:
                tasks.append(lambda a=(spec, cls): write_log(*a))
        in_parallel(tasks)
        for spec, _, counts in staged:
            counters[spec.surrogate_key] += counts["open_update"]
        counters["last_ts"] = ts.isoformat()
        return wh.publish({
            "phase": "update", "extract_no": extract_no, "ts": ts.isoformat(), "ok": True,
            "skipped": False, "reason": None, "tables": tables, "counters": counters,
            "stats": state.get("stats", {}), "report": report, "audit": audit,
        })

    # --- populate ---------------------------------------------------------------------

    def populate_phase(self, extract_no: int, ts: dt.datetime, update: dict) -> dict:
        """Populate after the successful ``update`` entry of the same extract.

        The update's classification already tells which members are new: an
        update never logs a member or opens a first version, so it is reused.
        """
        wh = self.warehouse
        state, tag = self._start(extract_no, "populate", ts)
        tables, counters = state["tables"], state["counters"]
        audit = {"changes": dict(update["audit"]["changes"]), "metrics": {}}
        report = self._zero_populate_report()
        metrics = update["audit"]["metrics"]
        bad = sum(metrics[s.name]["violations_populate"] for s in self.specs)
        if bad and not self.facts:
            return self._record_failure(extract_no, "populate", ts, f"{bad} rows break storage rules",
                                        audit=audit, report=report)
        # With facts, the phase is staged to its end, so that faults of members and facts are found together.
        tasks, appends = [], []

        def write_first_versions(spec: DimensionSpec, cls: DataFrame, start: int) -> None:
            rows = scd2.keyed_versions(scd2.opening_members(cls, spec, "open_populate"), spec, ts, start)
            appends.append((spec.table, "current", wh.write(rows, f"tables/{spec.table}/{tag}/part=current")))

        def write_log_inserts(spec: DimensionSpec, cls: DataFrame, start: int) -> None:
            inserts = scd2.keyed_log_inserts(scd2.log_insert_members(cls, spec, ts), start)
            path = wh.write(inserts, f"tables/history_log/{tag}/dim={spec.dim_table}")
            appends.append(("history_log", str(spec.dim_table), path))

        for spec in self.specs:
            cls, counts = wh.read_path(update["audit"]["changes"][spec.name]), metrics[spec.name]
            report[f"{spec.name}_opened"] = counts["open_populate"]
            report[f"{spec.name}_log_inserted"] = counts["log_insert"]
            if counts["open_populate"]:
                a = (spec, cls, counters[spec.surrogate_key])
                tasks.append(lambda a=a: write_first_versions(*a))
                counters[spec.surrogate_key] += counts["open_populate"]
            if counts["log_insert"]:
                a = (spec, cls, counters["history_log_id"])
                tasks.append(lambda a=a: write_log_inserts(*a))
                counters["history_log_id"] += counts["log_insert"]
        staged = {}
        if self.facts:
            through = counters["lines_through"]
            tasks.append(lambda: report.__setitem__(
                "dates_added", self.extend_calendar(extract_no, through, state, tag)))
            tasks.append(lambda: staged.__setitem__(
                "lines", line_candidates(wh, self._arrivals(extract_no, through, state), state)))
        in_parallel(tasks)
        for table, part, path in sorted(appends):
            tables[table][part].append(path)

        if self.facts:
            headers = self.extracts.order_headers.filter(F.col("extract_no") <= F.lit(extract_no))
            fact_counts = resolve_and_append(wh, staged["lines"], headers, state, tag, audit)
            bad += fact_counts["violations"]
            if bad:
                return self._record_failure(extract_no, "populate", ts, f"{bad} rows break storage rules",
                                            audit=audit, report=self._zero_populate_report())
            report["facts_loaded"], report["lines_skipped"] = fact_counts["loadable"], fact_counts["pending"]
            counters["lines_through"] = max(counters["lines_through"], extract_no)
        counters["last_ts"] = ts.isoformat()
        return wh.publish({
            "phase": "populate", "extract_no": extract_no, "ts": ts.isoformat(), "ok": True,
            "skipped": False, "reason": None, "tables": tables, "counters": counters,
            "stats": state.get("stats", {}), "report": report, "audit": audit,
        })

    def _zero_populate_report(self) -> dict:
        report = {}
        for spec in self.specs:
            report[f"{spec.name}_opened"] = 0
            report[f"{spec.name}_log_inserted"] = 0
        if self.facts:
            report.update({"dates_added": 0, "facts_loaded": 0, "lines_skipped": 0})
        return report

    def extend_calendar(self, extract_no: int, through: int, state: dict, tag: str) -> int:
        """Add the days the snapshot's orders need; order-date bounds live in the manifest.

        Only headers landed since the last successful populate are scanned. While the
        bounds stay, only a reconciling refresh looks for lost days.
        """
        wh, counters = self.warehouse, state["counters"]
        headers = self.extracts.order_headers.filter(
            (F.col("extract_no") > F.lit(through)) & (F.col("extract_no") <= F.lit(extract_no))
        )
        new_lo, new_hi = headers.agg(F.min("order_date"), F.max("order_date")).first()
        old_lo, old_hi = counters.get("order_date_lo"), counters.get("order_date_hi")
        old_lo = old_lo and dt.date.fromisoformat(old_lo)
        old_hi = old_hi and dt.date.fromisoformat(old_hi)
        lo = min([d for d in (new_lo, old_lo) if d], default=None)
        hi = max([d for d in (new_hi, old_hi) if d], default=None)
        if lo is None or (lo == old_lo and hi == old_hi and not self.reconcile):
            return 0
        counters["order_date_lo"], counters["order_date_hi"] = lo.isoformat(), hi.isoformat()
        spine = self.spark.range(1).select(F.explode(span_days(F.lit(lo), F.lit(hi))).alias("date"))
        days = calendar_attributes(spine.join(wh.table("dim_date", state).select("date"), "date", "left_anti"))
        path, counts = wh.write(days, f"tables/dim_date/{tag}", metrics={"n": "count(1)"})
        if counts["n"]:
            state["tables"]["dim_date"]["days"].append(path)
        return counts["n"]

    def _arrivals(self, extract_no: int, through: int, state: dict) -> DataFrame:
        """Line versions landed since the last successful populate (all of them when
        reconciling, in which case the pending set is not needed)."""
        lower = 0 if self.reconcile else through
        if self.reconcile:
            state["tables"]["pending_lines"]["lines"] = []
        return self.extracts.order_lines.filter(
            (F.col("extract_no") > F.lit(lower)) & (F.col("extract_no") <= F.lit(extract_no))
        )


def load_lines(wh: Warehouse, arrivals: DataFrame, headers: DataFrame, state: dict, tag: str,
               audit: dict) -> dict:
    """Load newly arrived line versions (plus the pending ones) into ``state``'s facts.

    Shared by the batch refresh and the streaming load. Updates ``state`` in
    place (fact folders, pending set, key counter) and returns the counts
    ``loadable``, ``pending`` and ``violations``; nothing is appended when
    ``violations`` is non-zero.
    """
    return resolve_and_append(wh, line_candidates(wh, arrivals, state), headers, state, tag, audit)


def line_candidates(wh: Warehouse, arrivals: DataFrame, state: dict) -> tuple[DataFrame, dict]:
    """The lines that may load now: pending plus arrived, latest version per line.

    Also returns how many rows they come from and their id ranges, which later let the fact and
    header lookups skip folders and row groups.
    """
    arrivals = arrivals.select("order_line_id", "extract_no", *LINE_VALUES)
    versions = (wh.table("pending_lines", state).withColumn("arrived", F.lit(False))
                .unionByName(arrivals.withColumn("arrived", F.lit(True))))
    # A line that only waited has no fact, so arrivals alone bound the lookup of loaded lines.
    ranges = versions.selectExpr(
        "count(1) AS n", f"count_if(arrived AND {_maybe_loaded(wh, state)}) AS maybe_loaded", "min(if(arrived, order_line_id, NULL)) AS line_lo",
        "max(if(arrived, order_line_id, NULL)) AS line_hi", "min(order_id) AS order_lo", "max(order_id) AS order_hi").first().asDict()
    # Nearly every line has one version, so grouping before the shuffle would only sort each file's rows.
    with sorting_less(wh.spark, ranges["n"]):
        latest = (versions.repartition("order_line_id").groupBy("order_line_id")
                  .agg(F.max(F.struct("extract_no", *LINE_VALUES)).alias("v"))
                  .select("order_line_id", "v.*"))
    return latest, ranges | {"versions": versions}


def _maybe_loaded(wh: Warehouse, state: dict) -> str:
    """SQL that is true for every line with a fact: ids between the least and the greatest one of the fact table."""
    folders, stats = wh.folders("fact_sales", state), state.get("stats", {})
    if not folders:
        return "false"
    if any(f not in stats for f in folders):
        return "true"
    return f"order_line_id BETWEEN {min(stats[f][0] for f in folders)} AND {max(stats[f][1] for f in folders)}"


def _within(col: str, lo: int, hi: int):
    return (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))


def _of_few(rows: DataFrame, keys: DataFrame, n: int, few: int = BROADCAST_KEYS) -> DataFrame:
    """``rows`` that have one of the ``n`` ``keys``, if these are few enough to be sent to them; else all rows."""
    return rows.join(F.broadcast(keys.distinct()), keys.columns, "left_semi") if n <= few else rows


def _current_keys(wh: Warehouse, state: dict) -> dict[str, DataFrame]:
    """Per line column, its members' current surrogate keys, to be sent to the lines unless there are too many."""
    tables = {s.business_key: s.table for s in SPECS}
    maps = {line_col: wh.table(tables[bk], state, "current").select(F.col(bk).alias(line_col), F.col(sk))
            for line_col, (bk, sk) in LINE_KEYS.items()}
    sizes = in_parallel([m.count for m in maps.values()])
    return {c: F.broadcast(m) if n <= BROADCAST_FOR_LINES else m for (c, m), n in zip(maps.items(), sizes, strict=True)}


def resolve_and_append(wh: Warehouse, candidates: tuple[DataFrame, dict], headers: DataFrame, state: dict, tag: str,
                       audit: dict) -> dict:
    """Attach headers and current surrogate keys to the candidates; append the loadable.

    Lines already loaded are dropped first (edits of loaded lines are ignored).
    The fact table is probed only in folders whose recorded id range meets the
    candidates' range, with the range pushed into the scan. The loadable lines are
    appended; the others become the new pending set, since candidates are staged
    split by whether they load.
    """
    tables, counters = state["tables"], state["counters"]
    candidates, ranges = candidates
    versions = ranges["versions"]
    if ranges["maybe_loaded"]:
        line_lo, line_hi = ranges["line_lo"], ranges["line_hi"]
        stats = state.setdefault("stats", {})
        folders = [f for f in wh.folders("fact_sales", state)
                   if f not in stats or (stats[f][0] <= line_hi and stats[f][1] >= line_lo)]
        if folders:
            facts = wh.read(folders, "fact_sales").select("order_line_id").filter(_within("order_line_id", line_lo, line_hi))
            edited = versions.where(f"arrived AND {_maybe_loaded(wh, state)}").select("order_line_id")
            loaded = _of_few(facts, edited, ranges["maybe_loaded"], BROADCAST_FOR_LINES)
            candidates = candidates.join(loaded, "order_line_id", "left_anti")
    if ranges["n"]:
        headers = headers.filter(_within("order_id", ranges["order_lo"], ranges["order_hi"]))
    key_maps = _current_keys(wh, state)
    # An order's members are looked up once for all its lines, and products while the lines are narrow.
    orders = _of_few(headers, versions.select("order_id"), ranges["n"])
    for line_col in ("customer_id", "salesperson_person_id"):
        orders = orders.join(key_maps[line_col], line_col, "left")
    orders = orders.select("order_id", "order_date", "customer_key", "salesperson_key").repartition("order_id").distinct()
    resolved = candidates.join(key_maps["stock_item_id"], "stock_item_id", "left").join(orders, "order_id", "left")
    keys = [sk for _, sk in LINE_KEYS.values()]
    loadable = " AND ".join(f"{c} IS NOT NULL" for c in ("order_date", *keys))
    # Only waiting lines are resolved again, so the others are staged without the ids that takes.
    resolved = resolved.withColumn("loadable", F.expr(loadable)).selectExpr(
        "order_line_id", "quantity", "unit_price", "order_date", *keys, "loadable",
        *[f"if(loadable, NULL, {c}) AS {c}" for c in ("extract_no", "order_id", "stock_item_id")])
    metrics = {
        "loadable": "count_if(loadable)",
        "pending": "count_if(NOT loadable)",
        "violations": f"count_if(loadable AND {quality.violating(fact_checks(MEASURES))})",
    }
    with sorting_less(resolved.sparkSession, ranges["n"]):
        path, counts = wh.write(resolved, f"runs/{tag}/fact_candidates", partition_by="loadable", metrics=metrics)
    audit["fact_candidates"] = path
    if counts["violations"]:
        return counts
    if counts["loadable"]:
        staged = wh.read_path(f"{path}/loadable=true")
        with sorting_less(staged.sparkSession, counts["loadable"]):
            facts = fact_rows(staged, counters["fact_sales_key"])
        fpath, fstats = wh.write(facts, f"tables/fact_sales/{tag}",
                                 metrics={"lo": "min(order_line_id)", "hi": "max(order_line_id)"})
        tables["fact_sales"]["facts"].append(fpath)
        state.setdefault("stats", {})[fpath] = [fstats["lo"], fstats["hi"]]
        counters["fact_sales_key"] += counts["loadable"]
    tables["pending_lines"]["lines"] = [f"{path}/loadable=false"] if counts["pending"] else []
    return counts
