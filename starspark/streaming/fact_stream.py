"""Continuous fact loading from a stream of order-line versions.

Each micro-batch is loaded exactly like a populate phase loads lines: the batch's
versions join the lines still waiting to load, lines already loaded are ignored,
headers are looked up, and the three business keys resolve against the
dimensions **as currently published** in the warehouse at the time the batch
arrives. Loadable lines are appended to the stream's own fact table and the rest
wait for a later batch. Every batch publishes through the all-or-nothing log, and
the stream checkpoint records consumed files, so a restarted stream resumes
without losing or repeating a line.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession

from starspark.plans.refresh import load_lines
from starspark.plans.warehouse import Warehouse, new_tag
from starspark.schemas import ORDER_LINE_VERSIONS
from starspark.sources.extracts import Extracts
from starspark.specs import SPECS
from starspark.streaming.line_mirror import stream_path


def stream_facts(spark: SparkSession, dimensions: Warehouse, extracts: Extracts, versions_path: str,
                 root: str, max_files_per_trigger: int | None = None) -> Warehouse:
    """Run the stream until it has caught up; returns the store holding its facts."""
    store = Warehouse(spark, root)
    store.create()

    def load(batch: DataFrame, batch_id: int) -> None:
        if any(e.get("batch_id") == batch_id for e in store.entries()):
            return
        state = copy.deepcopy(store.state())
        published = dimensions.state()
        for spec in SPECS:
            state["tables"][spec.table] = copy.deepcopy(published["tables"][spec.table])
        tag = new_tag(None, f"batch{batch_id}")
        audit: dict = {}
        counts = load_lines(store, batch, extracts.order_headers, state, tag, audit)
        if counts["violations"]:
            raise ValueError(f"batch {batch_id}: {counts['violations']} fact rows break storage rules")
        store.publish({"phase": "stream", "extract_no": None, "batch_id": batch_id, "ok": True,
                       "tables": state["tables"], "counters": state["counters"], "stats": state.get("stats", {}),
                       "report": {"facts_loaded": counts["loadable"], "lines_skipped": counts["pending"]},
                       "audit": audit})

    reader = spark.readStream.schema(ORDER_LINE_VERSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(stream_path(spark, versions_path)).writeStream.foreachBatch(load)
             .option("checkpointLocation", f"{root}/_stream_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return Warehouse(spark, root)
