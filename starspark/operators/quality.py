"""Data-quality audits. Each returns its violating rows as a DataFrame.

An empty result means the rule holds. All checks are declarative filters, anti
joins and grouped counts, so they scale with the tables and bring nothing to the
driver except where a caller counts them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starspark import schemas
from starspark.functions.hashing import utf16_length_sql


def rule_checks(table: str, values: Mapping[str, str]) -> list[tuple[str, str]]:
    """(column, SQL condition that is true when violated) for ``table``'s storage rules.

    ``values`` maps the warehouse columns a write fills from data to the SQL
    expressions that supply them; columns it does not list are generated and
    checked by construction. Lengths are UTF-16 code units with trailing spaces
    ignored, so a 100-character name plus spaces passes a 100-unit limit.
    """
    checks = []
    for c in schemas.not_null_columns(table):
        if c in values:
            checks.append((c, f"{values[c]} IS NULL"))
    for c, limit in schemas.LENGTH_LIMITS[table].items():
        if c in values:
            checks.append((c, f"{utf16_length_sql(values[c])} > {limit}"))
    return checks


def violating(checks: list[tuple[str, str]]) -> str:
    """SQL that is true where any of ``checks`` is violated."""
    if not checks:
        return "false"
    return "(" + " OR ".join(f"coalesce({bad}, false)" for _, bad in checks) + ")"


def violation_rows(df: DataFrame, table: str, key: str, checks: list[tuple[str, str]],
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per (business_key, column_name) of ``df`` that breaks a check.

    ``key`` is SQL for the business key; ``keep`` lists columns carried along.
    """
    keep = list(keep)
    if not checks:
        return df.selectExpr(*keep, f"'{table}' AS table_name", f"CAST({key} AS BIGINT) AS business_key",
                             "CAST(NULL AS STRING) AS column_name").limit(0)
    names = "array(" + ", ".join(f"CASE WHEN {bad} THEN '{c}' END" for c, bad in checks) + ")"
    return (
        df.selectExpr(*keep, f"CAST({key} AS BIGINT) AS business_key", f"explode({names}) AS column_name")
        .filter("column_name IS NOT NULL")
        .selectExpr(*keep, f"'{table}' AS table_name", "business_key", "column_name")
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], where=None) -> DataFrame:
    """Key values held by two or more rows, with ``row_count``."""
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")


OPEN_END_SQL = "timestamp_ntz'9999-12-31 00:00:00'"


def invalid_intervals(dim: DataFrame) -> DataFrame:
    """Rows that start after they end or are current without being open-ended.

    Adds ``reason`` ('starts_after_end' or 'current_not_open'); a row failing both
    appears twice. Equal bounds are valid.
    """
    reasons = F.array(
        F.when(F.col("valid_from") > F.col("valid_to"), F.lit("starts_after_end")),
        F.when(
            F.col("is_current") & (F.col("valid_to") != F.expr(OPEN_END_SQL)),
            F.lit("current_not_open"),
        ),
    )
    return (
        dim.withColumn("reason", F.explode(reasons))
        .filter(F.col("reason").isNotNull())
    )


def maybe_overlapping(versions: DataFrame, group: str) -> DataFrame:
    """Versions of the groups in which one starts before an earlier one has ended; none in clean data."""
    earlier = Window.partitionBy(group).orderBy("valid_from", "valid_to").rowsBetween(Window.unboundedPreceding, -1)
    suspects = (versions.select(group, "valid_from", "valid_to").withColumn("_ended", F.max("valid_to").over(earlier))
                .where("valid_from < _ended").select(group).distinct())
    return versions.join(suspects, group, "left_semi")


def overlapping_versions(versions: DataFrame, group: str, key: str, ranges: int | None = None) -> DataFrame:
    """Pairs of rows of one ``group`` whose half-open validity intervals overlap.

    Output: ``group``, ``key_a`` < ``key_b`` (surrogate keys), one row per distinct
    pair; rows sharing a key are never paired. Strict bounds: touching intervals do
    not overlap.

    The pairs are found without comparing every pair of a group. In the global
    order (group, valid_from, key, valid_to) the rows that can overlap row ``a`` and
    start no earlier are exactly those after ``a`` that start before ``a.valid_to``:
    a contiguous range of ranks. One running count over start and end events gives
    every row its rank and the rank where its range ends. Only those ranges are
    expanded, and an equi-join on the (unique) rank fetches each partner. The
    running count is range-partitioned on the whole sort key, so a group holding
    most of the rows is still split across tasks. Work is proportional to the rows
    plus the overlaps found.
    """
    from starspark.operators.keys import running_total

    rows = versions.select(group, key, "valid_from", "valid_to").distinct()
    ident = [group, key, "valid_from", "valid_to"]
    events = rows.select(*ident, F.col("valid_from").alias("t"), F.lit(1).alias("kind")).unionByName(
        rows.select(*ident, F.col("valid_to").alias("t"), F.lit(0).alias("kind")))
    counted = running_total(events, [group, "t", "kind", key, "valid_from", "valid_to"], "starts", "kind", ranges=ranges)
    ranks = counted.filter("kind = 1").select(*ident, F.col("starts").alias("rank"))
    reach = counted.filter("kind = 0").select(*ident, F.col("starts").alias("reach"))
    a = ranks.join(reach, ident).filter(F.col("reach") > F.col("rank"))
    candidates = a.select(
        F.col(key).alias("key_x"), F.col("valid_from").alias("from_x"), F.col("valid_to").alias("to_x"),
        F.explode(F.sequence(F.col("rank") + 1, F.col("reach"))).alias("rank"),
    )
    b = ranks.select("rank", group, F.col(key).alias("key_y"), F.col("valid_from").alias("from_y"),
                     F.col("valid_to").alias("to_y"))
    pairs = candidates.join(b, "rank").filter(
        (F.col("from_x") < F.col("to_y")) & (F.col("from_y") < F.col("to_x"))
        & (F.col("key_x") != F.col("key_y"))
    )
    return pairs.select(
        group,
        F.least("key_x", "key_y").alias("key_a"),
        F.greatest("key_x", "key_y").alias("key_b"),
    ).distinct()


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Facts whose ``key`` matches no row of ``dim`` (any version)."""
    return fact.join(dim.select(key).distinct(), key, "left_anti")


def orphan_count(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """How many facts (``violations``) have a ``key`` without a row of ``dim``; joins distinct keys, not facts."""
    used = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return orphan_keys(used, dim, key).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def ineligible_members(current: DataFrame, eligible_keys: DataFrame, key: str) -> DataFrame:
    """Current rows whose business key is not among ``eligible_keys``."""
    return current.join(eligible_keys.select(key).distinct(), key, "left_anti")


def uncovered_members(source_keys: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Source keys that have no current dimension row."""
    return source_keys.select(key).distinct().join(current.select(key), key, "left_anti")
