"""Starting a warehouse from the product history of an older one.

:func:`import_product_history` fills an empty warehouse's product dimension and hash log before
its first refresh. The refreshes then treat imported versions like their own: they close them when
a product changes or leaves, and continue its history. What can't be taken over goes to the table
``quarantined_products`` with the reason. All three tables are published at once.
"""

from __future__ import annotations

import copy
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.operators.changes import with_member_hash
from starspark.operators.history_import import judged_history
from starspark.operators.keys import number_rows
from starspark.plans import loads
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse, new_tag
from starspark.sources.extracts import read_extracts, read_table
from starspark.specs import PRODUCT

PHASE = "import"


def import_product_history(wh: Warehouse, versions: DataFrame, imported_at: dt.datetime) -> dict:
    """Publishes the sound part of ``versions`` as the product dimension of the empty warehouse ``wh``.

    Versions keep their keys and values. Later keys start after the largest one in ``versions``,
    those left out included. Each imported product is logged with the hash of its latest name.
    A warehouse that already has the import is left as it is; one with other content is refused.
    """
    wh.create()
    done = [e for e in wh.entries() if e["phase"] == PHASE]
    if done:
        return done[0]
    if len(wh.entries()) > 1:
        raise ValueError(f"{wh.root}: a history can only be imported before the first refresh")
    state, tag = copy.deepcopy(wh.state()), new_tag(None, PHASE)
    tables, counters, key = state["tables"], state["counters"], PRODUCT.surrogate_key

    staged, _ = wh.write(judged_history(versions, PRODUCT, imported_at), f"runs/{tag}/judged", metrics={"n": "count(1)"})
    judged = wh.read_path(staged)
    sound, faulty = judged.where("reason IS NULL").drop("reason"), judged.where("reason IS NOT NULL")
    report = {"imported": 0, "quarantined": 0}
    for part, rows in (("closed", sound.where("NOT is_current")), ("current", sound.where("is_current"))):
        path, counts = wh.write(rows.sortWithinPartitions(PRODUCT.business_key), f"tables/{PRODUCT.table}/{tag}/part={part}", metrics={"n": "count(1)"})
        report["imported"] += counts["n"]
        tables[PRODUCT.table][part] = [path] if counts["n"] else []
    path, counts = wh.write(faulty, f"tables/quarantined_products/{tag}", metrics={"n": "count(1)"})
    report["quarantined"] = counts["n"]
    tables["quarantined_products"] = {"rows": [path] if counts["n"] else []}

    latest = sound.groupBy(PRODUCT.business_key).agg(F.max(F.struct("valid_from", "valid_to", *PRODUCT.attributes)).alias("last"))
    hashed = with_member_hash(latest.select(PRODUCT.business_key, "last.*"), PRODUCT)
    entries = hashed.selectExpr(f"CAST({PRODUCT.dim_table} AS TINYINT) AS dim_table", f"{PRODUCT.business_key} AS log_id", "row_hash", "valid_from AS time_log")
    logged = number_rows(entries, ["log_id"], "history_log_id").select("history_log_id", "dim_table", "log_id", "row_hash", "time_log")
    path, counts = wh.write(logged, f"tables/history_log/{tag}/dim={PRODUCT.dim_table}", metrics={"n": "count(1)"})
    tables["history_log"][str(PRODUCT.dim_table)] = [path] if counts["n"] else []
    counters["history_log_id"] = counts["n"]
    counters[key] = max(0, judged.agg(F.max(key)).first()[0] or 0)
    return wh.publish({"phase": PHASE, "extract_no": None, "ts": imported_at.isoformat(), "ok": True, "tables": tables,
                       "counters": counters, "stats": {}, "report": report, "audit": {"judged": staged}})


def migrated(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that starts from the legacy product history and is then refreshed with every extract."""
    def load(wh: Warehouse, refresher: Refresher) -> None:
        import_product_history(wh, read_table(spark, source_dir, "legacy_product_versions"), refresher.times()[0][1])
        refresher.replay()

    return loads.kept_warehouse(spark, source_dir, "migrated", load)[0]


def legacy_history_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after importing the older warehouse's history and refreshing all extracts."""
    return migrated(spark, source_dir).table(PRODUCT.table)


def quarantined_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy versions that the import left out, with the reasons."""
    return migrated(spark, source_dir).table("quarantined_products")
