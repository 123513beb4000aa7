"""Named jobs over a landing folder: each takes ``(spark, source_dir)``.

Source jobs read the landed extracts only. Warehouse jobs first bring the
warehouse kept for the landing folder up to date (see
:func:`starspark.plans.loads.replayed`) and then read its published tables, its
publish log or the per-phase audit tables recorded next to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.functions.hashing import utf16_length
from starspark.operators import quality, scd2
from starspark.operators.changes import with_member_hash
from starspark.operators.dates import calendar_attributes, date_spine
from starspark.operators.facts import LINE_KEYS, sales_measures
from starspark.operators.keys import current_key_map, number_rows
from starspark.plans import loads
from starspark.plans.loads import phase_entries, replayed, union_all
from starspark.sources.extracts import read_extracts, read_table
from starspark.sources.members import (
    customer_source as _customer_source,
    latest_line_versions,
    member_source,
    order_lines_with_headers as _order_lines_with_headers,
    orders_upto,
    product_source as _product_source,
    salesperson_source as _salesperson_source,
)
from starspark.specs import CUSTOMER, PRODUCT, SALESPERSON, SPECS, DimensionSpec

STAR_COLUMNS = ("order_line_id", "date", "customer_name", "employee_full_name", "product_name",
                "quantity", "unit_price", "sales")

# --- source jobs ----------------------------------------------------------------------


def customer_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of every extract with their category name (unmatched ones drop out)."""
    return _customer_source(read_extracts(spark, source_dir))


def salesperson_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged salespeople of every extract with the derived last name."""
    return _salesperson_source(read_extracts(spark, source_dir)).select(
        "extract_no", "salesperson_id", "employee_full_name", "employee_last_name")


def product_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock items of every extract as product SKU and name."""
    return _product_source(read_extracts(spark, source_dir))


def order_lines_with_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every order line with its header's customer, seller and date."""
    return _order_lines_with_headers(read_extracts(spark, source_dir))


def order_line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date key and exact sales amount of every (latest) order line."""
    lines = sales_measures(_order_lines_with_headers(read_extracts(spark, source_dir)))
    return lines.select("order_line_id", "date_key", "quantity", "unit_price", "sales")


def _all_member_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = read_extracts(spark, source_dir)
    frames = []
    for spec in SPECS:
        hashed = with_member_hash(member_source(ex, spec), spec)
        frames.append(hashed.select(
            F.lit(spec.name).alias("dimension"), "extract_no",
            F.col(spec.business_key).alias("business_key"), "payload", "row_hash"))
    return union_all(frames, None)


def member_row_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length-prefixed SHA-256 hash of every dimension member in every extract."""
    return _all_member_hashes(spark, source_dir)


def source_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members added, removed or changed between consecutive extracts, per dimension."""
    hashes = _all_member_hashes(spark, source_dir).select("dimension", "extract_no", "business_key", "row_hash")
    numbers = [k for k, _ in loads.extract_clock(spark, source_dir)]
    following = spark.createDataFrame(list(zip(numbers[:-1], numbers[1:])), "extract_no int, next_no int")
    before = hashes.join(F.broadcast(following), "extract_no").select(
        "dimension", F.col("next_no").alias("extract_no"), F.col("business_key").alias("bk"), "row_hash")
    after = hashes.filter(F.col("extract_no").isin(numbers[1:])).select(
        "dimension", "extract_no", F.col("business_key").alias("bk"), "row_hash")
    a = before.withColumnRenamed("row_hash", "before")
    b = after.withColumnRenamed("row_hash", "after")
    j = a.join(b, ["dimension", "extract_no", "bk"], "full")
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(F.col("before") != F.col("after"), "changed"))
    return j.select("dimension", "extract_no", F.col("bk").alias("business_key"),
                    change.alias("change")).filter(F.col("change").isNotNull())


def late_arriving_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that landed later than the first extract taken after their order date."""
    ex = read_extracts(spark, source_dir)
    clock = loads.extract_clock(spark, source_dir)
    expected = F.lit(clock[-1][0])
    for k, ts in reversed(clock):
        expected = F.when(F.lit(ts.date()) > F.col("order_date"), F.lit(k)).otherwise(expected)
    orders = orders_upto(ex.order_headers).select("order_id", "order_date", "extract_no")
    return (
        orders.withColumn("expected_extract_no", expected.cast("int"))
        .filter(F.col("extract_no") > F.col("expected_extract_no"))
        .select("order_id", "order_date", "expected_extract_no", "extract_no",
                (F.col("extract_no") - F.col("expected_extract_no")).alias("extracts_late"))
    )


LANDED_TABLES = ("category_extracts", "customer_extracts", "person_extracts", "stock_item_extracts",
                 "order_headers", "order_line_versions", "legacy_product_versions")


def repeated_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, distinct and repeated rows of each landed table (NULL equals NULL)."""
    frames = []
    for name in LANDED_TABLES:
        t = read_table(spark, source_dir, name)
        # Group identical rows (map-side first, so a row repeated a million times
        # costs one entry per task), then count groups and their sizes.
        groups = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(groups.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
            "distinct_rows"))
    return union_all(frames, None).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def source_intake_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL references, unknown references and over-long names per column, zeros included.

    References are counted per distinct value first (one customer may place many
    orders), so the anti join that finds unknown values shuffles only distinct
    values.
    """
    t = {n: read_table(spark, source_dir, n) for n in LANDED_TABLES[:6]}
    frames = []

    def count(table: str, column: str, check: str, rows: DataFrame) -> None:
        frames.append(rows.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check"), "rows"))

    nulls = [("customer_extracts", "customer_category_id"), ("order_headers", "customer_id"),
             ("order_headers", "salesperson_person_id"), ("order_line_versions", "stock_item_id"),
             ("person_extracts", "is_salesperson")]
    for table, column in nulls:
        count(table, column, "null", t[table].filter(F.col(column).isNull()).select(F.lit(1).alias("n")))
    refs = [("customer_extracts", "customer_category_id", "category_extracts", "category_id"),
            ("order_headers", "customer_id", "customer_extracts", "customer_id"),
            ("order_headers", "salesperson_person_id", "person_extracts", "person_id"),
            ("order_line_versions", "stock_item_id", "stock_item_extracts", "stock_item_id"),
            ("order_line_versions", "order_id", "order_headers", "order_id")]
    for table, column, target, target_col in refs:
        values = t[table].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(
            F.count(F.lit(1)).alias("n"))
        known = t[target].select(F.col(target_col).alias("v")).distinct()
        count(table, column, "unknown", values.join(known, "v", "left_anti"))
    lengths = [("customer_extracts", "customer_name", 100), ("person_extracts", "full_name", 50),
               ("stock_item_extracts", "stock_item_name", 255), ("category_extracts", "category_name", 50)]
    for table, column, limit in lengths:
        count(table, column, "over_length",
              t[table].filter(utf16_length(column) > F.lit(limit)).select(F.lit(1).alias("n")))
    return union_all(frames, None)


def calendar_from_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar from the first order date to one year after the last."""
    headers = read_extracts(spark, source_dir).order_headers
    return calendar_attributes(date_spine(headers))


# --- imported history audits ----------------------------------------------------------


def _legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "legacy_product_versions")


def legacy_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated surrogate keys and SKUs with several current rows, as found."""
    legacy = _legacy(spark, source_dir)
    keys = quality.duplicate_keys(legacy, ["product_key"]).select(
        F.lit("product_key").alias("check_name"), F.col("product_key").alias("key_value"),
        F.col("row_count").alias("rows"))
    current = quality.duplicate_keys(legacy, ["sku_number"], where=F.col("is_current")).select(
        F.lit("current_sku").alias("check_name"), F.col("sku_number").alias("key_value"),
        F.col("row_count").alias("rows"))
    return keys.unionByName(current)


def legacy_invalid_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that end before they start, or are current but not open-ended."""
    rows = _legacy(spark, source_dir).select("product_key", "sku_number", "valid_from", "valid_to", "is_current")
    return quality.invalid_intervals(rows.distinct())


def legacy_overlapping_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of versions of one SKU whose validity intervals overlap."""
    return quality.overlapping_versions(_legacy(spark, source_dir), "sku_number", "product_key")


LEGACY_AS_OF = dt.datetime(2015, 6, 30)


def legacy_products_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = LEGACY_AS_OF) -> DataFrame:
    """Rows of the imported history valid at ``at``, whatever is_current says."""
    rows = scd2.members_as_of(_legacy(spark, source_dir), at)
    return rows.select("product_key", "sku_number", "product_name", "valid_from", "valid_to").distinct()


# --- the refreshed warehouse ----------------------------------------------------------


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every extract into an empty warehouse; one summary row per extract."""
    wh, _ = replayed(spark, source_dir)
    return loads.refresh_summary(spark, wh)


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each phase of each refresh inserted or changed, per warehouse table."""
    wh, ex = replayed(spark, source_dir)
    return loads.load_report_rows(spark, wh, ex)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh, _ = replayed(spark, source_dir)
    return wh.table(name)


def dim_customer_after_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_customer as published after the replay."""
    return _table(spark, source_dir, "dim_customer")


def dim_salesperson_after_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_salesperson as published after the replay."""
    return _table(spark, source_dir, "dim_salesperson")


def dim_product_after_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_product as published after the replay."""
    return _table(spark, source_dir, "dim_product")


def dim_date_after_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_date as published after the replay."""
    return _table(spark, source_dir, "dim_date")


def fact_sales_after_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_sales as published after the replay."""
    return _table(spark, source_dir, "fact_sales")


def history_log_after_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """history_log as published after the replay."""
    return _table(spark, source_dir, "history_log")


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = scd2.current_members(_table(spark, source_dir, "dim_customer"))
    return dim.select("customer_id", "customer_name", "customer_category_name")


def current_salespeople(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = scd2.current_members(_table(spark, source_dir, "dim_salesperson"))
    return dim.select("salesperson_id", "employee_full_name", "employee_last_name")


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = scd2.current_members(_table(spark, source_dir, "dim_product"))
    return dim.select("sku_number", "product_name")


def version_timeline(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """All versions with version_no 1, 2, .. in valid_from order per member.

    Ties (two refreshes in one second) break on the surrogate key. The window is
    per member, whose versions are bounded by the number of refreshes.
    """
    w = Window.partitionBy(spec.business_key).orderBy("valid_from", spec.surrogate_key)
    return dim.withColumn("version_no", F.row_number().over(w))


def customer_version_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    t = version_timeline(_table(spark, source_dir, "dim_customer"), CUSTOMER)
    return t.select("customer_id", "version_no", "customer_name", "customer_category_name",
                    "valid_from", "valid_to", "is_current")


def salesperson_version_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    t = version_timeline(_table(spark, source_dir, "dim_salesperson"), SALESPERSON)
    return t.select("salesperson_id", "version_no", "employee_full_name", "employee_last_name",
                    "valid_from", "valid_to", "is_current")


def product_version_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    t = version_timeline(_table(spark, source_dir, "dim_product"), PRODUCT)
    return t.select("sku_number", "version_no", "product_name", "valid_from", "valid_to", "is_current")


def _extract_time(spark: SparkSession, source_dir: str, k: int) -> dt.datetime:
    return dict(loads.extract_clock(spark, source_dir))[k]


def customers_as_of(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Customer versions valid at ``at`` (default: when extract 4 was taken)."""
    at = at or _extract_time(spark, source_dir, 4)
    rows = scd2.members_as_of(_table(spark, source_dir, "dim_customer"), at)
    return rows.select("customer_id", "customer_name", "customer_category_name", "valid_from", "valid_to")


def salespeople_as_of(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Salesperson versions valid at ``at`` (default: when extract 3 was taken)."""
    at = at or _extract_time(spark, source_dir, 3)
    rows = scd2.members_as_of(_table(spark, source_dir, "dim_salesperson"), at)
    return rows.select("salesperson_id", "employee_full_name", "employee_last_name", "valid_from", "valid_to")


PRODUCTS_AS_OF = dt.datetime(2016, 5, 15)


def products_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = PRODUCTS_AS_OF) -> DataFrame:
    rows = scd2.members_as_of(_table(spark, source_dir, "dim_product"), at)
    return rows.select("sku_number", "product_name", "valid_from", "valid_to")


def star(wh, state=None, current_only: bool = False) -> DataFrame:
    """Facts joined on their four keys to the versions they were loaded against."""
    def dim(name: str, cols: list[str]) -> DataFrame:
        d = wh.table(name, state)
        if current_only:
            d = d.filter("is_current")
        return d.select(*cols)

    facts = wh.table("fact_sales", state)
    return (
        facts.join(wh.table("dim_date", state).select("date_key", "date"), "date_key")
        .join(dim("dim_customer", ["customer_key", "customer_name"]), "customer_key")
        .join(dim("dim_salesperson", ["salesperson_key", "employee_full_name"]), "salesperson_key")
        .join(dim("dim_product", ["product_key", "product_name"]), "product_key")
        .select(*STAR_COLUMNS)
    )


def sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact with the date, customer, salesperson and product it was loaded against."""
    wh, _ = replayed(spark, source_dir)
    return star(wh)


def sales_star_current_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star restricted to facts whose three member versions are all still current."""
    wh, _ = replayed(spark, source_dir)
    return star(wh, current_only=True)


def first_load_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of an empty warehouse from the latest extract, then the star join."""
    wh, _ = loads.latest_only(spark, source_dir)
    return star(wh)


def initial_load_latest_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per table after a first load from the latest extract alone."""
    wh, _ = loads.latest_only(spark, source_dir)
    counts = loads.table_counts(wh, [wh.state()])[wh.state()["seq"]]
    return loads.count_rows(spark, sorted(counts.items()))


def restored_member_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in the history of members that left and came back."""
    wh, _ = replayed(spark, source_dir)
    frames = []
    for spec in SPECS:
        w = Window.partitionBy(spec.business_key).orderBy("valid_from", spec.surrogate_key)
        d = wh.table(spec.table).withColumn("gap_start", F.lag("valid_to").over(w))
        frames.append(d.filter(F.col("gap_start") < F.col("valid_from")).select(
            F.lit(spec.name).alias("dimension"), F.col(spec.business_key).alias("business_key"),
            "gap_start", F.col("valid_from").alias("gap_end")))
    return union_all(frames, None)


def _key_maps(wh, state=None, check: bool = True) -> dict[str, DataFrame]:
    maps = {}
    for line_col, (bk, sk) in LINE_KEYS.items():
        spec = next(s for s in SPECS if s.business_key == bk)
        maps[line_col] = current_key_map(wh.table(spec.table, state), spec, check=check)
    return maps


def current_key_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business key to current surrogate key per dimension; fails on a duplicate."""
    wh, _ = replayed(spark, source_dir)
    frames = []
    for spec in SPECS:
        m = current_key_map(wh.table(spec.table), spec, check=True)
        frames.append(m.select(F.lit(spec.name).alias("dimension"),
                               F.col(spec.business_key).alias("business_key"),
                               F.col(spec.surrogate_key).alias("surrogate_key")))
    return union_all(frames, None)


def resolved_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order lines with their three current surrogate keys; misses drop out."""
    from starspark.operators.facts import resolve_keys

    wh, ex = replayed(spark, source_dir)
    lines = _order_lines_with_headers(ex)
    return resolve_keys(lines, _key_maps(wh)).select("order_line_id", "customer_key", "salesperson_key",
                                                     "product_key")


def fact_load_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which extract loaded each order line, with the values it loaded."""
    wh, _ = replayed(spark, source_dir)
    frames = []
    for e in phase_entries(wh, "populate", ok=True):
        added = loads.added_folders(wh, e, "fact_sales", "facts")
        if added:
            frames.append(wh.read(added, "fact_sales").select(
                "order_line_id", F.lit(e["extract_no"]).cast("int").alias("loaded_extract_no"),
                "date_key", "quantity", "unit_price", "sales"))
    empty = spark.createDataFrame([], "order_line_id bigint, loaded_extract_no int, date_key int, "
                                      "quantity int, unit_price decimal(18,2), sales decimal(18,2)")
    return union_all(frames, empty)


def calendar_additions_per_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days each successful populate phase added to the calendar."""
    wh, _ = replayed(spark, source_dir)
    frames = []
    for e in phase_entries(wh, "populate", ok=True):
        added = loads.added_folders(wh, e, "dim_date", "days")
        if added:
            frames.append(wh.read(added, "dim_date").select(
                "date", F.lit(e["extract_no"]).cast("int").alias("extract_no")))
    return union_all(frames, spark.createDataFrame([], "date date, extract_no int"))


def skipped_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order lines with no fact, with the first reason that blocks each."""
    wh, ex = replayed(spark, source_dir)
    lines = latest_line_versions(ex.order_lines).join(
        wh.table("fact_sales").select("order_line_id"), "order_line_id", "left_anti")
    headers = orders_upto(ex.order_headers).select("order_id", "customer_id", "salesperson_person_id",
                                                   F.lit(True).alias("has_header"))
    out = lines.join(headers, "order_id", "left")
    for line_col, m in _key_maps(wh, check=False).items():
        out = out.join(m.withColumnRenamed(m.columns[0], line_col), line_col, "left")
    reason = (F.when(F.col("has_header").isNull(), "no_header")
              .when(F.col("customer_key").isNull(), "customer")
              .when(F.col("salesperson_key").isNull(), "salesperson")
              .when(F.col("product_key").isNull(), "product"))
    return out.select("order_line_id", reason.alias("reason"))


def ignored_line_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded facts whose line was edited afterwards; the loaded values stay."""
    wh, ex = replayed(spark, source_dir)
    latest = latest_line_versions(ex.order_lines).select(
        "order_line_id", F.col("quantity").alias("latest_quantity"), F.col("unit_price").alias("latest_unit_price"))
    facts = wh.table("fact_sales").select(
        "order_line_id", F.col("quantity").alias("loaded_quantity"), F.col("unit_price").alias("loaded_unit_price"))
    j = facts.join(latest, "order_line_id")
    return j.filter((F.col("loaded_quantity") != F.col("latest_quantity"))
                    | (F.col("loaded_unit_price") != F.col("latest_unit_price"))).select(
        "order_line_id", "loaded_quantity", "loaded_unit_price", "latest_quantity", "latest_unit_price")


# --- what each phase did ---------------------------------------------------------------


def _per_phase(spark: SparkSession, source_dir: str, phase: str, ok: bool | None, build) -> DataFrame:
    """Apply ``build(changes, spec, entries)`` to every dimension's classifications of the
    phases that match, one scan per dimension."""
    wh, _ = replayed(spark, source_dir)
    entries = [e for e in phase_entries(wh, phase, ok=ok) if not e.get("skipped")]
    frames = []
    for spec in SPECS:
        df = loads.all_changes(wh, entries, spec)
        if df is not None:
            numbers = sorted({e["extract_no"] for e in entries})
            frames.append(build(df.filter(F.col("extract_no").isin(numbers)), spec, entries))
    return union_all(frames, None)


def _keyed(spec: DimensionSpec) -> list:
    return ["extract_no", F.lit(spec.name).alias("dimension"), F.col("bk").alias("business_key")]


def member_change_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member at each extract, labelled against the warehouse before that refresh."""
    return _per_phase(spark, source_dir, "update", None,
                      lambda c, s, e: c.filter(F.col("label").isNotNull()).select(*_keyed(s), "label"))


def new_member_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members each populate phase gave a first version."""
    return _per_phase(spark, source_dir, "populate", True,
                      lambda c, s, e: c.filter("open_populate").select(*_keyed(s)))


def expired_changed_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions each update phase closed because the member's hash changed."""
    return _per_phase(spark, source_dir, "update", True,
                      lambda c, s, e: c.filter(F.col("close") & F.col("differs")).select(*_keyed(s)))


def reopened_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions each update phase opened for changed and restored members."""
    reason = F.when(F.col("has_current"), "changed").otherwise("restored").alias("reason")
    return _per_phase(spark, source_dir, "update", True,
                      lambda c, s, e: c.filter("open_update").select(*_keyed(s), reason))


def expired_missing_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions each update phase closed because the member left the source."""
    return _per_phase(spark, source_dir, "update", True,
                      lambda c, s, e: c.filter(F.col("close") & ~F.col("in_source")).select(*_keyed(s)))


def history_log_writes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash-log rows each published phase inserted or overwrote."""
    def build(action: str, flag: str):
        def f(c: DataFrame, s: DimensionSpec, entries: list[dict]) -> DataFrame:
            return c.filter(flag).select(
                "extract_no", F.lit(s.dim_table).cast("tinyint").alias("dim_table"), F.col("bk").alias("log_id"),
                F.lit(action).alias("action"), F.col("src.row_hash").alias("row_hash"),
                loads.phase_time(entries).alias("time_log"))
        return f
    return _per_phase(spark, source_dir, "update", True, build("overwrite", "log_overwrite")).unionByName(
        _per_phase(spark, source_dir, "populate", True, build("insert", "log_insert")))


def surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys for customers new at the latest extract, after those of a first load of extract 1."""
    numbers = [k for k, _ in loads.extract_clock(spark, source_dir)]
    wh, ex = loads.dimension_only(spark, source_dir, [numbers[0]])
    existing = wh.table("dim_customer")
    m = existing.count()
    new = (_customer_source(ex, numbers[-1]).select("customer_id").distinct()
           .join(existing.select("customer_id"), "customer_id", "left_anti"))
    return number_rows(new, ["customer_id"], "customer_key", start=m)


def customer_scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_customer after loading the first extract and then merging the latest directly."""
    numbers = [k for k, _ in loads.extract_clock(spark, source_dir)]
    wh, _ = loads.dimension_only(spark, source_dir, [numbers[0], numbers[-1]])
    return wh.table("dim_customer").select("customer_id", "customer_name", "customer_category_name",
                                           "valid_from", "valid_to", "is_current")


# --- mirrors and streams ----------------------------------------------------------------


def streamed_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts loaded from a stream of line versions against the published dimensions."""
    from starspark.session import warehouse_root
    from starspark.streaming.fact_stream import stream_facts

    wh, ex = replayed(spark, source_dir)
    path = f"{source_dir.rstrip('/')}/order_line_versions.parquet"
    store = stream_facts(spark, wh, ex, path, warehouse_root(spark, source_dir, "fact-stream"))
    return store.table("fact_sales")


# --- reports over the warehouse ----------------------------------------------------------


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per customer category, by the category each fact was loaded under.

    An analyst rollup of the star join: facts keep the customer version current
    when they loaded, so a later rename of a category does not move past sales.
    Aggregated map-side before the shuffle, so a customer with many orders costs
    one partial row per task.
    """
    wh, _ = replayed(spark, source_dir)
    facts = wh.table("fact_sales").select("customer_key", "date_key", "sales")
    dates = wh.table("dim_date").select("date_key", "year", "month")
    customers = wh.table("dim_customer").select("customer_key", "customer_category_name")
    return (
        facts.join(dates, "date_key").join(customers, "customer_key")
        .groupBy("year", "month", "customer_category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(28,2)").alias("sales"))
    )


def pending_line_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per successful populate phase, the lines left waiting and the first reason for each.

    Read from the candidates each phase staged, so the backlog of every past
    refresh can be inspected: late headers and missing members over time.
    """
    from starspark.plans.warehouse import path_exists

    wh, _ = replayed(spark, source_dir)
    frames = []
    reason = (F.when(F.col("order_date").isNull(), "no_header")
              .when(F.col("customer_key").isNull(), "customer")
              .when(F.col("salesperson_key").isNull(), "salesperson")
              .when(F.col("product_key").isNull(), "product"))
    for e in phase_entries(wh, "populate", ok=True):
        cand = e["audit"].get("fact_candidates")
        if cand and path_exists(spark, f"{cand}/loadable=false"):
            waiting = wh.read_path(f"{cand}/loadable=false")
            frames.append(waiting.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines")).select(
                F.lit(e["extract_no"]).cast("int").alias("extract_no"), "reason", "lines"))
    return union_all(frames, spark.createDataFrame([], "extract_no int, reason string, lines bigint"))


def log_dimension_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members whose hash-log entry and dimension rows disagree.

    'current_without_log': a current version but no log entry (a later change of
    the member would go unnoticed); 'log_without_version': a log entry for a key
    with no version at all. A warehouse written only by refreshes has none.
    """
    wh, _ = replayed(spark, source_dir)
    return log_disagreements(wh)


def log_disagreements(wh, state=None) -> DataFrame:
    log = wh.table("history_log", state)
    frames = []
    for spec in SPECS:
        dim = wh.table(spec.table, state)
        own = log.filter(F.col("dim_table") == F.lit(spec.dim_table)).select(F.col("log_id").alias("bk"))
        current = dim.filter("is_current").select(F.col(spec.business_key).alias("bk"))
        versions = dim.select(F.col(spec.business_key).alias("bk")).distinct()
        frames.append(current.join(own, "bk", "left_anti").select(
            F.lit(spec.name).alias("dimension"), F.col("bk").alias("business_key"),
            F.lit("current_without_log").alias("issue")))
        frames.append(own.join(versions, "bk", "left_anti").select(
            F.lit(spec.name).alias("dimension"), F.col("bk").alias("business_key"),
            F.lit("log_without_version").alias("issue")))
    return union_all(frames, None)


def members_as_of_each_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dimension's versions valid when each extract was taken, to join extracts with the warehouse."""
    wh, _ = replayed(spark, source_dir)
    clock = ", ".join(f"named_struct('extract_no', {k}, 'at', {scd2.ts_sql(ts)})" for k, ts in loads.extract_clock(spark, source_dir))
    valid = f"filter(array({clock}), e -> valid_from <= e.at AND e.at < valid_to)"
    frames = [_members(wh, spec).withColumn("extract", F.explode(F.expr(valid))).select(
        F.col("extract.extract_no").cast("int").alias("extract_no"), "dimension", "business_key", "surrogate_key", "member_name",
        "customer_category_name", "valid_from", "valid_to") for spec in SPECS]
    return union_all(frames, None)


def _members(wh, spec: DimensionSpec) -> DataFrame:
    """A dimension's versions under column names that all dimensions share."""
    category = F.col("customer_category_name") if spec is CUSTOMER else F.lit(None).cast("string")
    return wh.table(spec.table).select(
        F.lit(spec.name).alias("dimension"), F.col(spec.business_key).alias("business_key"), F.col(spec.surrogate_key).alias("surrogate_key"),
        F.col(MEMBER_NAMES[spec.name]).alias("member_name"), category.alias("customer_category_name"), "valid_from", "valid_to", "is_current")


MEMBER_NAMES = {"customer": "customer_name", "salesperson": "employee_full_name", "product": "product_name"}
LOOKUP_MEMBERS = {"customer": 10000000023, "salesperson": 20000000004, "product": 30000000003}
LOOKUP_TIME = dt.datetime(2016, 4, 1, 3)


def member_lookup(spark: SparkSession, source_dir: str, members: dict[str, int] = LOOKUP_MEMBERS, at: dt.datetime = LOOKUP_TIME) -> DataFrame:
    """The history of one member per dimension, with its current version and the one valid at ``at``.

    The key is filtered in the scan; as dimension files are sorted by it, most row groups are skipped.
    """
    wh, _ = replayed(spark, source_dir)
    instant = scd2.ts_sql(at)
    frames = [_members(wh, spec).where(F.col("business_key") == members[spec.name]).select(
        "dimension", "business_key", "member_name", "customer_category_name", "valid_from", "valid_to", "is_current",
        F.expr(f"valid_from <= {instant} AND {instant} < valid_to").alias("valid_at_instant")) for spec in SPECS if spec.name in members]
    return union_all(frames, None)


def sales_restated_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the customer category they were booked in and the one the customer has now.

    Tells real growth from reclassified customers. Facts are summed per customer version before
    they are joined, so a customer with many orders costs one row per task.
    """
    wh, _ = replayed(spark, source_dir)
    customers = wh.table("dim_customer")
    latest = customers.groupBy("customer_id").agg(
        F.max(F.struct("valid_from", "customer_key", "customer_category_name")).alias("last")).select(
        "customer_id", F.col("last.customer_category_name").alias("present_category"))
    booked = wh.table("fact_sales").groupBy("customer_key").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
    return (booked.join(customers.select("customer_key", "customer_id", F.col("customer_category_name").alias("booked_category")), "customer_key")
            .join(latest, "customer_id").groupBy("booked_category", "present_category")
            .agg(F.sum("lines").alias("line_count"), F.sum("sales").cast("decimal(28,2)").alias("sales")))


def reconcile_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that a refresh on unchanged sources would load again after facts went missing.

    The refresh runs in a scratch fork without the facts in ``lost_fact_lines``; the published
    tables stay as they are. Lost lines whose members have left since stay missing.
    """
    wh, ex = replayed(spark, source_dir)
    lost = read_table(spark, source_dir, "lost_fact_lines").select("order_line_id")
    extract_no, ts = loads.extract_clock(spark, source_dir)[-1]
    loaded = loads.reload_missing(wh, ex, lost, extract_no, ts)
    return loaded.select("order_line_id", "customer_name", "employee_full_name", "product_name", "date_key", "quantity", "unit_price", "sales")
