"""Surrogate keys, running totals and key maps.

Rows are numbered in a total order without passing through one task. They are
range-partitioned on the full sort key (so even a value shared by a third of the
rows is split), sorted within each range and checkpointed to the shared checkpoint
folder, so the ranges stay fixed. A row's number is its position within its range
plus the sizes of the ranges before it. The numbers equal
``start + row_number() OVER (ORDER BY order_by)`` whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starspark.operators.quality import duplicate_keys
from starspark.specs import DimensionSpec

class DuplicateCurrentMember(RuntimeError):
    """A business key has two or more current versions, so a key map is ambiguous."""


def _ranged(df: DataFrame, order_by: Sequence[str], ranges: int | None) -> DataFrame:
    """``df`` sorted over range partitions, with each row's range and 0-based position in it."""
    size = [] if ranges is None else [ranges]
    return (
        df.repartitionByRange(*size, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_at", F.monotonically_increasing_id())
        .selectExpr("*", "CAST(shiftright(_at, 33) AS INT) AS _range", "_at & ((1L << 33) - 1) AS _position")
        .drop("_at")
        .checkpoint(eager=True)
    )


def _offset(ranged: DataFrame, total: str, start: int) -> str:
    """SQL for ``start`` plus the ``total`` of all ranges before a row's own: one number per range."""
    totals = {r["_range"]: int(r["t"] or 0) for r in ranged.groupBy("_range").agg(F.expr(total).alias("t")).collect()}
    before = accumulate((totals.get(r, 0) for r in range(max(totals, default=-1))), initial=start)
    return f"array({', '.join(f'{n}L' for n in before)})[_range]"


def running_total(df: DataFrame, order_by: Sequence[str], name: str, weight: str, start: int = 0,
                  ranges: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + sum of ``weight`` over all rows up to this one.

    ``order_by`` should be a total order over ``df``; rows that tie get an
    arbitrary relative order. ``ranges`` fixes the number of range partitions.
    """
    ranged = _ranged(df, order_by, ranges)
    upto = Window.partitionBy("_range").orderBy("_position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.expr(_offset(ranged, f"sum({weight})", start)) + F.sum(F.coalesce(F.col(weight), F.lit(0))).over(upto)
    return ranged.withColumn(name, total.cast("bigint")).drop("_range", "_position")


def number_rows(df: DataFrame, order_by: Sequence[str], name: str, start: int = 0, ranges: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based position of the row in ``order_by`` order, a total order over ``df``."""
    ranged = _ranged(df, order_by, ranges)
    return ranged.withColumn(name, F.expr(f"{_offset(ranged, 'count(1)', start)} + _position + 1")).drop("_range", "_position")


def current_key_map(dim: DataFrame, spec: DimensionSpec, check: bool = True) -> DataFrame:
    """Business key to the surrogate key of its current version.

    With ``check`` the map is verified first and :class:`DuplicateCurrentMember` is
    raised when a business key has two current versions.
    """
    current = dim.filter(F.col("is_current"))
    if check:
        dups = duplicate_keys(current, [spec.business_key]).limit(1).collect()
        if dups:
            raise DuplicateCurrentMember(
                f"{spec.table}: {spec.business_key}={dups[0][0]} has {dups[0]['row_count']} current rows"
            )
    return current.select(spec.business_key, spec.surrogate_key)
