"""Warehouse assertions: the checks a loaded warehouse must pass, by error code.

=====  ===============================================================
51001  a warehouse table is missing
51010  customers with two or more current rows (51011 salespeople, 51012 products)
51013  order_line_ids on two or more facts
51014  repeated (dim_table, log_id) in the hash log
51020  invalid intervals in dim_customer (51021 salesperson, 51022 product)
51023  overlapping versions in dim_customer (51024 salesperson, 51025 product)
51030  facts with an unknown customer key (51031 salesperson, 51032 product, 51033 date)
51040  current salespeople not flagged in the latest extract
51041  latest-extract customers without a current row (51042 stock items)
51050  tables whose row count drifts when the last refresh is rerun
=====  ===============================================================

The audit writes nothing to the warehouse: the rerun of 51050 runs in a scratch
fork of it. In strict mode the first failing code is raised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.operators import quality
from starspark.plans import loads
from starspark.plans.loads import phase_entries, replayed, union_all
from starspark.plans.refresh import Refresher, fact_checks, phase_checks
from starspark.plans.warehouse import Warehouse, remove_own_folder
from starspark.session import shared_folder
from starspark.sources.extracts import Extracts
from starspark.specs import SPECS

DRIFT_TABLES = ("dim_customer", "dim_salesperson", "dim_product", "fact_sales")


class ValidationFailure(AssertionError):
    def __init__(self, code: int, check: str, violations: int):
        super().__init__(f"{code} {check}: {violations} violations")
        self.code, self.check, self.violations = code, check, violations


def rerun_drift(wh: Warehouse, ex: Extracts, extract_no: int, ts) -> list[tuple[str, int, int | None]]:
    """(table, rows_before, rows_after) when refreshing again with the same extract.

    ``rows_after`` is None if a phase of the rerun fails, which counts as drift.

    The rerun happens in a scratch fork under the session's shared folder, outside
    the warehouse; it only reads the published folders and is removed afterwards,
    so nothing is written to the warehouse. It matches the
    complete snapshot against the facts, so a missing fact shows up as drift.
    """
    before = loads.table_counts(wh, [wh.state()])[wh.state()["seq"]]
    fork = wh.fork(f"{shared_folder(wh.spark)}/starspark/scratch/rerun-{uuid.uuid4().hex}")
    try:
        _, populate = Refresher(wh.spark, fork, ex, reconcile=True).refresh(extract_no, ts, rerun=True)
        after = loads.table_counts(fork, [fork.state()])[fork.state()["seq"]]
    finally:
        remove_own_folder(wh.spark, fork.root)
    return [(t, before[t], after[t] if populate["ok"] else None) for t in DRIFT_TABLES]


def rerun_unchanged_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-count drift per table when the last refresh is rerun on unchanged sources."""
    wh, ex = replayed(spark, source_dir)
    k, ts = loads.extract_clock(spark, source_dir)[-1]
    rows = [(t, b, a, None if a is None else a - b) for t, b, a in rerun_drift(wh, ex, k, ts)]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, drift bigint")


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations"))


def assertion_counts(wh: Warehouse, ex: Extracts, extract_no: int, drift_tables: int | None) -> list[tuple[int, str, DataFrame]]:
    """(code, check_name, one-row DataFrame of violations) for every assertion."""
    spark = wh.spark
    state = wh.state()
    out = []
    missing = wh.missing_tables(state)
    out.append((51001, "tables_exist", spark.createDataFrame([(len(missing),)], "violations bigint")))
    if missing:
        return out
    dims = {s.name: wh.table(s.table, state) for s in SPECS}
    for code, spec in zip((51010, 51011, 51012), SPECS):
        out.append((code, f"{spec.name}_current_unique",
                    _count(quality.duplicate_keys(dims[spec.name], [spec.business_key], where=F.col("is_current")))))
    facts = wh.table("fact_sales", state)
    out.append((51013, "fact_line_unique", _count(quality.duplicate_keys(facts, ["order_line_id"]))))
    out.append((51014, "log_key_unique", _count(quality.duplicate_keys(wh.table("history_log", state),
                                                                       ["dim_table", "log_id"]))))
    for code, spec in zip((51020, 51021, 51022), SPECS):
        bad = dims[spec.name].filter(
            (F.col("valid_from") > F.col("valid_to"))
            | (F.col("is_current") & (F.col("valid_to") != F.expr(quality.OPEN_END_SQL))))
        out.append((code, f"{spec.name}_valid_intervals", _count(bad)))
    for code, spec in zip((51023, 51024, 51025), SPECS):
        pairs = quality.overlapping_versions(quality.maybe_overlapping(dims[spec.name], spec.business_key), spec.business_key, spec.surrogate_key)
        out.append((code, f"{spec.name}_no_overlaps", _count(pairs)))
    dim_date = wh.table("dim_date", state)
    for code, (key, dim) in zip((51030, 51031, 51032, 51033), [
        ("customer_key", dims["customer"]), ("salesperson_key", dims["salesperson"]),
        ("product_key", dims["product"]), ("date_key", dim_date)]):
        out.append((code, f"fact_{key}_exists", quality.orphan_count(facts, dim, key)))
    current = {s.name: dims[s.name].filter("is_current") for s in SPECS}
    people = ex.people.filter((F.col("extract_no") == extract_no) & F.col("is_salesperson"))
    out.append((51040, "salespeople_eligible", _count(quality.ineligible_members(
        current["salesperson"], people.select(F.col("person_id").alias("salesperson_id")), "salesperson_id"))))
    customers = ex.customers.filter(F.col("extract_no") == extract_no).select("customer_id")
    out.append((51041, "customers_covered", _count(quality.uncovered_members(customers, current["customer"],
                                                                            "customer_id"))))
    items = ex.stock_items.filter(F.col("extract_no") == extract_no).select(F.col("stock_item_id").alias("sku_number"))
    out.append((51042, "products_covered", _count(quality.uncovered_members(items, current["product"], "sku_number"))))
    if drift_tables is not None:
        out.append((51050, "rerun_stable", spark.createDataFrame([(drift_tables,)], "violations bigint")))
    return out


def _as_rows(checks: list[tuple[int, str, DataFrame]]) -> DataFrame:
    frames = [df.selectExpr(f"CAST({code} AS INT) AS code", f"'{name}' AS check_name",
                            "CAST(violations AS BIGINT) AS violations") for code, name, df in checks]
    return union_all(frames, None)


def validate(wh: Warehouse, ex: Extracts, extract_no: int, ts, strict: bool = False) -> DataFrame:
    """One row per assertion code with its violations; ``strict`` raises the first failure.

    In strict mode the checks run in code order and the rerun check (51050), the
    costliest, runs only when every earlier check passed.
    """
    complete = not wh.missing_tables(wh.state())
    if not strict:
        drift = rerun_drift(wh, ex, extract_no, ts) if complete else []
        return _as_rows(assertion_counts(wh, ex, extract_no, sum(b != a for _, b, a in drift) if complete else None))
    rows = []
    for code, check, counted in assertion_counts(wh, ex, extract_no, None):
        rows.append((code, check, counted.first()["violations"]))
        if rows[-1][2]:
            raise ValidationFailure(*rows[-1])
    drifting = sum(b != a for _, b, a in rerun_drift(wh, ex, extract_no, ts))
    if drifting:
        raise ValidationFailure(51050, "rerun_stable", drifting)
    return wh.spark.createDataFrame([*rows, (51050, "rerun_stable", 0)], "code int, check_name string, violations bigint")


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per assertion code on the refreshed warehouse, against the latest extract."""
    wh, ex = replayed(spark, source_dir)
    k, ts = loads.extract_clock(spark, source_dir)[-1]
    return validate(wh, ex, k, ts)


def refresh_then_strict_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, then validate strictly: the first failing code, or NULL when all pass."""
    wh, ex = replayed(spark, source_dir)
    k, ts = loads.extract_clock(spark, source_dir)[-1]
    try:
        validate(wh, ex, k, ts, strict=True)
        row = (None, 0)
    except ValidationFailure as failure:
        row = (failure.code, failure.violations)
    return spark.createDataFrame([row], "first_failing_code int, violations bigint")


def duplicate_warehouse_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate current members, facts and log keys of the refreshed warehouse."""
    wh, _ = replayed(spark, source_dir)
    frames = []
    for spec in SPECS:
        d = quality.duplicate_keys(wh.table(spec.table), [spec.business_key], where=F.col("is_current"))
        frames.append(d.select(F.lit(spec.table).alias("table_name"), F.col(spec.business_key).alias("key_1"),
                               F.lit(None).cast("tinyint").alias("key_2"), "row_count"))
    f = quality.duplicate_keys(wh.table("fact_sales"), ["order_line_id"])
    frames.append(f.select(F.lit("fact_sales").alias("table_name"), F.col("order_line_id").alias("key_1"),
                           F.lit(None).cast("tinyint").alias("key_2"), "row_count"))
    g = quality.duplicate_keys(wh.table("history_log"), ["dim_table", "log_id"])
    frames.append(g.select(F.lit("history_log").alias("table_name"), F.col("log_id").alias("key_1"),
                           F.col("dim_table").alias("key_2"), "row_count"))
    return union_all(frames, None)


def orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose dimension or date keys point at no row."""
    wh, _ = replayed(spark, source_dir)
    facts = wh.table("fact_sales")
    frames = []
    for key, table in (("customer_key", "dim_customer"), ("salesperson_key", "dim_salesperson"),
                       ("product_key", "dim_product"), ("date_key", "dim_date")):
        frames.append(quality.orphan_keys(facts, wh.table(table), key).select(
            "order_line_id", F.lit(key).alias("key_name")))
    return union_all(frames, None)


def _per_extract_state(spark: SparkSession, source_dir: str, build) -> DataFrame:
    wh, ex = replayed(spark, source_dir)
    frames = []
    for k, _ in loads.extract_clock(spark, source_dir):
        frames.append(build(wh, ex, wh.state_after_extract(k), k))
    return union_all(frames, None)


def ineligible_salespeople(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract: current salespeople who are not flagged salespeople in that extract."""
    def build(wh, ex, state, k):
        current = wh.table("dim_salesperson", state).filter("is_current")
        flagged = ex.people.filter((F.col("extract_no") == k) & F.col("is_salesperson")).select(
            F.col("person_id").alias("salesperson_id"))
        return quality.ineligible_members(current, flagged, "salesperson_id").select(
            F.lit(k).cast("int").alias("extract_no"), "salesperson_id")
    return _per_extract_state(spark, source_dir, build)


def uncovered_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract: raw source customers and stock items with no current row."""
    def build(wh, ex, state, k):
        cust = ex.customers.filter(F.col("extract_no") == k).select("customer_id")
        items = ex.stock_items.filter(F.col("extract_no") == k).select(F.col("stock_item_id").alias("sku_number"))
        c = quality.uncovered_members(cust, wh.table("dim_customer", state).filter("is_current"), "customer_id")
        p = quality.uncovered_members(items, wh.table("dim_product", state).filter("is_current"), "sku_number")
        return c.select(F.lit(k).cast("int").alias("extract_no"), F.lit("customer").alias("dimension"),
                        F.col("customer_id").alias("business_key")).unionByName(
            p.select(F.lit(k).cast("int").alias("extract_no"), F.lit("product").alias("dimension"),
                     F.col("sku_number").alias("business_key")))
    return _per_extract_state(spark, source_dir, build)


def published_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six tables as published after each extract's refresh."""
    wh, _ = replayed(spark, source_dir)
    clock = loads.extract_clock(spark, source_dir)
    states = [wh.state_after_extract(k) for k, _ in clock]
    counts = loads.table_counts(wh, states)
    rows = [(k, t, n) for (k, _), s in zip(clock, states) for t, n in sorted(counts[s["seq"]].items())]
    return spark.createDataFrame(rows, "extract_no int, table_name string, row_count bigint")


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each phase that ran would have written in breach of the storage rules."""
    wh, _ = replayed(spark, source_dir)
    frames = []
    for phase in ("update", "populate"):
        entries = [e for e in phase_entries(wh, phase) if not e.get("skipped")]
        numbers = sorted({e["extract_no"] for e in entries})
        for spec in SPECS:
            cls = loads.all_changes(wh, entries, spec)
            if cls is None:
                continue
            cls = cls.filter(F.col("extract_no").isin(numbers))
            for table, flag, checks in phase_checks(spec, phase):
                v = quality.violation_rows(cls.filter(flag), table, "bk", checks, keep=["extract_no"])
                frames.append(v.select("extract_no", F.lit(phase).alias("phase"), "table_name", "business_key",
                                       "column_name"))
        if phase == "populate":
            staged = loads.staged_candidates(wh, entries, loadable=True)
            if staged is not None:
                v = quality.violation_rows(staged, "fact_sales", "order_line_id", fact_checks(),
                                           keep=["extract_no"])
                frames.append(v.select("extract_no", F.lit(phase).alias("phase"), "table_name", "business_key",
                                       "column_name"))
    empty = spark.createDataFrame([], "extract_no int, phase string, table_name string, business_key bigint, "
                                      "column_name string")
    return union_all(frames, empty).distinct()
