"""Holding back extracts that look truncated.

A refresh takes a member's absence for its end. An extract that was cut off in transfer would thus
close everyone it lacks, only to reopen them with a gap a period later. :func:`guarded_refresh`
compares each extract's ids with those of the last one that was let through, and refreshes only if
no table has lost more of them than allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.plans import loads
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse
from starspark.sources.extracts import Extracts

PHASE = "held back"
GREATEST_LOSS = 5  # per cent

MEMBER_IDS = {"categories": "category_id", "customers": "customer_id", "people": "person_id", "stock_items": "stock_item_id"}


def missing_ids(ex: Extracts, extract_no: int, earlier: int) -> dict[str, tuple[int, int]]:
    """For each member table, how many distinct ids of extract ``earlier`` are missing at ``extract_no``, and how many there were."""
    tables = []
    for name, key in MEMBER_IDS.items():
        rows = getattr(ex, name).where(F.col("extract_no").isin(extract_no, earlier))
        tables.append(rows.select(F.lit(name).alias("name"), F.col(key).alias("id"), (F.col("extract_no") == extract_no).alias("now")))
    ids = loads.union_all(tables, tables[0]).groupBy("name", "id").agg(F.max("now").alias("now"), F.min("now").alias("only_now")).where("NOT only_now")
    found = {r["name"]: (r["missing"], r["ids"]) for r in ids.groupBy("name").agg(F.expr("count_if(NOT now)").alias("missing"), F.count("*").alias("ids")).collect()}
    return {name: found.get(name, (0, 0)) for name in MEMBER_IDS}


def guarded_refresh(wh: Warehouse, refresher: Refresher, greatest_loss: float = GREATEST_LOSS) -> list[dict]:
    """Refreshes ``wh`` with every extract in order, but for those that have lost too many ids.

    If more than ``greatest_loss`` per cent of one table's ids are missing, the extract is recorded
    as held back and no table changes. Its orders and lines load with the next one let through. The
    first extract is never held back, and a failed refresh doesn't hold its extract back. Returns
    the log entries that record each comparison; those that exist already are kept.
    """
    wh.create()
    compared = {e["extract_no"]: e for e in wh.entries() if e["phase"] == PHASE}
    earlier = None
    for k, ts in refresher.times():
        if k not in compared:
            missing = {name: (0, 0) for name in MEMBER_IDS} if earlier is None else missing_ids(refresher.extracts, k, earlier)
            held = any(100 * lost > greatest_loss * ids for lost, ids in missing.values())
            state = wh.state()
            compared[k] = wh.publish({**{n: state[n] for n in ("tables", "counters", "stats")}, "phase": PHASE, "extract_no": k, "ts": ts.isoformat(),
                                      "ok": True, "held_back": held, "report": {name: lost for name, (lost, _) in missing.items()}, "audit": {}})
        if not compared[k]["held_back"]:
            refresher.refresh(k, ts)
            earlier = k
    return [compared[k] for k in sorted(compared)]


def guarded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after a guarded refresh of every extract."""
    return loads.kept_warehouse(spark, source_dir, "guarded", guarded_refresh)[0]


def guarded_refresh_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per extract: whether it was held back, the ids it had lost, and what its refresh did."""
    wh = guarded_warehouse(spark, source_dir)
    checks = [(e["extract_no"], e["held_back"], *(e["report"][name] for name in MEMBER_IDS)) for e in wh.entries() if e["phase"] == PHASE]
    columns = ", ".join(f"{name}_missing bigint" for name in MEMBER_IDS)
    done = loads.refresh_summary(spark, wh).drop("dates_added")
    return (spark.createDataFrame(checks, f"extract_no int, held_back boolean, {columns}").join(done, "extract_no", "left")
            .fillna(False, ["update_ok", "populate_ok"]).fillna(0, ["versions_opened", "versions_closed", "facts_loaded"]))
