"""Change detection: member hashes and the per-member classification of a refresh.

:func:`classify` is the heart of a Type 2 refresh. It lines up, per business key,
the member as it is in the source, its current dimension row, whether it has any
closed version and its hash-log entry, using a single shuffle (a union of the four
inputs aggregated by key) instead of a chain of outer joins. Every decision of the
update and populate phases is then a projection of this one table:

======================  ==============================================================
``differs``             in source, logged, and the logged hash differs
``close``               has a current row and (differs or left the source)
``open_update``         in source, logged, and (differs or no current row)
``open_populate``       in source, not logged and no version at all
``log_overwrite``       differs
``log_insert``          in source and not logged
======================  ==============================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.functions.hashing import digest_sql, hash_payload_sql
from starspark.specs import DimensionSpec

LABELS = ("new", "unchanged", "changed", "restored", "deleted")


def struct(cols) -> str:
    """SQL for a struct of the named columns."""
    return "named_struct(" + ", ".join(f"'{c}', {c}" for c in cols) + ")"


def with_member_hash(members: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Adds ``payload`` and ``row_hash`` (over the spec's hashed attributes)."""
    payload = hash_payload_sql(spec.business_key, list(spec.hashed))
    return members.selectExpr("*", f"{payload} AS payload").selectExpr("*", f"{digest_sql('payload')} AS row_hash")


def classify(
    source: DataFrame,
    current: DataFrame,
    closed_keys: DataFrame | None,
    log: DataFrame,
    spec: DimensionSpec,
) -> DataFrame:
    """One row per business key seen anywhere, with the refresh decisions.

    ``source``: business key, attributes and ``row_hash`` (one row per key);
    ``current``: the dimension's current rows; ``closed_keys``: business keys of its
    closed rows (or None); ``log``: hash-log rows of this dimension.
    Output columns: ``bk``, structs ``src``, ``cur``, ``log``, counts ``n_cur`` and
    ``n_log``, and the boolean decisions listed in the module docstring plus
    ``label``.
    """
    bk = spec.business_key
    parts = [
        source.selectExpr(f"{bk} AS bk", f"{struct([*spec.attributes, 'row_hash'])} AS src"),
        current.selectExpr(f"{bk} AS bk", f"{struct(spec.columns)} AS cur", "1 AS n_cur"),
        log.selectExpr("log_id AS bk",
                       f"{struct(['history_log_id', 'dim_table', 'log_id', 'row_hash', 'time_log'])} AS log",
                       "1 AS n_log"),
    ]
    if closed_keys is not None:
        parts.append(closed_keys.selectExpr(f"{bk} AS bk", "true AS closed"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    if closed_keys is None:
        union = union.selectExpr("*", "CAST(NULL AS BOOLEAN) AS closed")
    state = union.groupBy("bk").agg(*[F.expr(e) for e in (
        "max(src) AS src", "max(cur) AS cur", "coalesce(sum(n_cur), 0) AS n_cur", "max(log) AS log",
        "coalesce(sum(n_log), 0) AS n_log", "coalesce(max(closed), false) AS has_closed")])
    return with_decisions(state)


_IN_SOURCE = "src IS NOT NULL"
_LOGGED = "log IS NOT NULL"
_HAS_CURRENT = "cur IS NOT NULL"
_HAS_ANY = f"({_HAS_CURRENT} OR has_closed)"
_DIFFERS = f"({_IN_SOURCE} AND {_LOGGED} AND log.row_hash <> src.row_hash)"

DECISIONS = {
    "in_source": _IN_SOURCE,
    "logged": _LOGGED,
    "has_current": _HAS_CURRENT,
    "has_any": _HAS_ANY,
    "differs": _DIFFERS,
    "close": f"({_HAS_CURRENT} AND ({_DIFFERS} OR NOT {_IN_SOURCE}))",
    "open_update": f"({_IN_SOURCE} AND {_LOGGED} AND ({_DIFFERS} OR NOT {_HAS_CURRENT}))",
    "open_populate": f"({_IN_SOURCE} AND NOT {_LOGGED} AND NOT {_HAS_ANY})",
    "log_overwrite": _DIFFERS,
    "log_insert": f"({_IN_SOURCE} AND NOT {_LOGGED})",
    "label": (
        f"CASE WHEN {_IN_SOURCE} AND NOT {_LOGGED} AND NOT {_HAS_ANY} THEN 'new' "
        f"WHEN {_IN_SOURCE} AND {_LOGGED} AND {_HAS_CURRENT} AND NOT {_DIFFERS} THEN 'unchanged' "
        f"WHEN {_IN_SOURCE} AND {_LOGGED} AND {_HAS_CURRENT} AND {_DIFFERS} THEN 'changed' "
        f"WHEN {_IN_SOURCE} AND {_LOGGED} AND NOT {_HAS_CURRENT} THEN 'restored' "
        f"WHEN NOT {_IN_SOURCE} AND {_HAS_CURRENT} THEN 'deleted' END"
    ),
}


def with_decisions(state: DataFrame) -> DataFrame:
    return state.selectExpr("*", *[f"{sql} AS {name}" for name, sql in DECISIONS.items()])


def detect_changes(source: DataFrame, dim: DataFrame, log: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Label every business key: new, changed, unchanged, deleted or restored.

    ``dim`` is the whole dimension (all versions), ``log`` the hash log of any
    dimensions. Keys that are neither in the source nor current get no label.
    """
    own = log.filter(f"dim_table = {spec.dim_table}")
    cls = classify(source, dim.filter("is_current"), dim.filter("NOT is_current").select(spec.business_key), own, spec)
    return cls.filter("label IS NOT NULL").selectExpr(f"bk AS {spec.business_key}", "label")

