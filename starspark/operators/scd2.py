"""Type 2 dimension operators.

Validity is half-open, ``[valid_from, valid_to)``; an open version ends at
``9999-12-31 00:00:00``. A refresh has two phases, each stamped with its own time:

* **update** closes current versions whose member changed (hash differs) or left
  the source, opens a version for every logged member that changed or has no
  current row (a restored member, leaving a gap), and overwrites changed hashes;
* **populate** opens a first version, and logs a hash, for members with neither a
  log entry nor any version.

Each operator is a projection of :func:`starspark.operators.changes.classify`.
Sources must be full snapshots: a member missing from the source is treated as
deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspark.operators.changes import classify
from starspark.operators.keys import number_rows
from starspark.specs import DimensionSpec

OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


def ts_sql(ts: dt.datetime) -> str:
    """SQL literal of a timestamp without time zone."""
    return f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'"


def ts_lit(ts: dt.datetime) -> Column:
    return F.expr(ts_sql(ts))


def open_end() -> Column:
    return ts_lit(OPEN_END)


def _with_validity(cols: list[str], source: str, **fixed: str) -> list[str]:
    return [f"{fixed[c]} AS {c}" if c in fixed else f"{source}{c} AS {c}" for c in cols]


def closed_versions(cls: DataFrame, spec: DimensionSpec, ts: dt.datetime) -> DataFrame:
    """Current rows the update phase closes, with ``valid_to = ts``."""
    cols = _with_validity(spec.columns, "cur.", valid_to=ts_sql(ts), is_current="false")
    return cls.filter("close").selectExpr(*cols)


def kept_current(cls: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current rows that stay current."""
    return cls.filter("has_current AND NOT close").selectExpr(*_with_validity(spec.columns, "cur."))


def opening_members(cls: DataFrame, spec: DimensionSpec, flag: str) -> DataFrame:
    """Members that get a new version (``flag`` is open_update or open_populate)."""
    return cls.filter(flag).selectExpr(f"bk AS {spec.business_key}", *[f"src.{a} AS {a}" for a in spec.attributes])


def new_versions(members: DataFrame, spec: DimensionSpec, ts: dt.datetime) -> DataFrame:
    """Versions opened at ``ts`` for ``members`` (business key and attributes, keyed)."""
    cols = _with_validity(spec.columns, "", valid_from=ts_sql(ts), valid_to=ts_sql(OPEN_END), is_current="true")
    return members.selectExpr(*cols)


def keyed_versions(
    members: DataFrame,
    spec: DimensionSpec,
    ts: dt.datetime,
    start_key: int,
) -> DataFrame:
    """New versions with surrogate keys ``start_key+1 ..`` in business-key order."""
    keyed = number_rows(members, [spec.business_key], spec.surrogate_key, start_key)
    return new_versions(keyed, spec, ts)


def log_after_update(cls: DataFrame, ts: dt.datetime) -> DataFrame:
    """The dimension's log rows with changed hashes overwritten at ``ts``."""
    return cls.filter("logged").selectExpr(
        "log.history_log_id AS history_log_id",
        "log.dim_table AS dim_table",
        "log.log_id AS log_id",
        "CASE WHEN log_overwrite THEN src.row_hash ELSE log.row_hash END AS row_hash",
        f"CASE WHEN log_overwrite THEN {ts_sql(ts)} ELSE log.time_log END AS time_log",
    )


def log_insert_members(cls: DataFrame, spec: DimensionSpec, ts: dt.datetime) -> DataFrame:
    """Log rows (without id) for members that have no log entry."""
    return cls.filter("log_insert").selectExpr(
        f"CAST({spec.dim_table} AS TINYINT) AS dim_table",
        "bk AS log_id",
        "src.row_hash AS row_hash",
        f"{ts_sql(ts)} AS time_log",
    )


def keyed_log_inserts(rows: DataFrame, start_id: int) -> DataFrame:
    keyed = number_rows(rows, ["log_id", "dim_table"], "history_log_id", start_id)
    return keyed.select("history_log_id", "dim_table", "log_id", "row_hash", "time_log")


# --- the individual steps of a refresh, each a projection of one classification ---------


def expire_changed(cls: DataFrame, spec: DimensionSpec, ts: dt.datetime) -> DataFrame:
    """Current versions closed at ``ts`` because the member's hash changed."""
    return closed_versions(cls.filter("differs"), spec, ts)


def expire_missing(cls: DataFrame, spec: DimensionSpec, ts: dt.datetime) -> DataFrame:
    """Current versions closed at ``ts`` because the member left the source (soft delete)."""
    return closed_versions(cls.filter("NOT in_source"), spec, ts)


def insert_versions(cls: DataFrame, spec: DimensionSpec, ts: dt.datetime, start_key: int) -> DataFrame:
    """Versions opened at ``ts`` for logged members that changed or have no current row."""
    return keyed_versions(opening_members(cls, spec, "open_update"), spec, ts, start_key)


def insert_new_members(cls: DataFrame, spec: DimensionSpec, ts: dt.datetime, start_key: int) -> DataFrame:
    """First versions opened at ``ts`` for members with no version and no log entry."""
    return keyed_versions(opening_members(cls, spec, "open_populate"), spec, ts, start_key)


def refresh_hashes(cls: DataFrame, ts: dt.datetime) -> DataFrame:
    """The dimension's log with changed hashes overwritten at ``ts``; nothing is removed."""
    return log_after_update(cls, ts)


def register_hashes(cls: DataFrame, spec: DimensionSpec, ts: dt.datetime, start_id: int) -> DataFrame:
    """Log rows, with ids after ``start_id``, for source members that have no log entry."""
    return keyed_log_inserts(log_insert_members(cls, spec, ts), start_id)


def _max_key(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v or 0)


def scd2_merge(
    dim: DataFrame,
    log: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    change_ts: dt.datetime,
    load_ts: dt.datetime,
    log_start: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One full refresh cycle of one dimension in memory: update, then populate.

    ``dim`` is the whole dimension (all versions), ``log`` the full hash log (other
    dimensions' rows pass through), ``source`` the members with ``row_hash``.
    Returns the new dimension and the new log. Surrogate keys and log ids continue
    after the largest existing ones.
    """
    own = F.col("dim_table") == F.lit(spec.dim_table)
    other_log, dim_log = log.filter(~own), log.filter(own)
    closed = dim.filter(~F.col("is_current"))
    cls_u = classify(source, dim.filter("is_current"), closed.select(spec.business_key), dim_log, spec)
    next_key = _max_key(dim, spec.surrogate_key)
    opened = keyed_versions(opening_members(cls_u, spec, "open_update"), spec, change_ts, next_key)
    dim_u = (
        closed.unionByName(closed_versions(cls_u, spec, change_ts))
        .unionByName(kept_current(cls_u, spec))
        .unionByName(opened)
    )
    dim_log_u = log_after_update(cls_u, change_ts)

    cls_p = classify(
        source,
        dim_u.filter("is_current"),
        dim_u.filter(~F.col("is_current")).select(spec.business_key),
        dim_log_u,
        spec,
    )
    next_key = _max_key(dim_u, spec.surrogate_key)
    first = keyed_versions(opening_members(cls_p, spec, "open_populate"), spec, load_ts, next_key)
    start_id = _max_key(log, "history_log_id") if log_start is None else log_start
    inserts = keyed_log_inserts(log_insert_members(cls_p, spec, load_ts), start_id)
    return dim_u.unionByName(first), other_log.unionByName(dim_log_u).unionByName(inserts)


def current_members(dim: DataFrame) -> DataFrame:
    """The current version of every member."""
    return dim.filter(F.col("is_current"))


def members_as_of(dim: DataFrame, ts: dt.datetime) -> DataFrame:
    """Versions valid at instant ``ts``: ``valid_from <= ts < valid_to``."""
    t = ts_sql(ts)
    return dim.filter(f"valid_from <= {t} AND {t} < valid_to")


def member_history(dim: DataFrame, spec: DimensionSpec, key: int) -> DataFrame:
    """All versions of one member in time order (ties broken by surrogate key)."""
    return dim.filter(F.col(spec.business_key) == F.lit(key)).orderBy(
        "valid_from", spec.surrogate_key
    )
