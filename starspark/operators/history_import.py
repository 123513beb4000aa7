"""Judging a Type 2 history that another warehouse kept.

A member's history is taken over whole or not at all: one version at fault, and every version of
the member stays out, since the rest would no longer tell what was valid when.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.operators import quality
from starspark.operators.scd2 import ts_sql
from starspark.specs import DimensionSpec

OTHER_VERSION = "other_version_at_fault"


def judged_history(versions: DataFrame, spec: DimensionSpec, imported_at: dt.datetime) -> DataFrame:
    """``versions``, exact repeats once, with ``reason``: null where the member's whole history is sound.

    Reasons, joined by commas if several apply to one version:

    - ``name_missing`` or ``name_too_long``: an attribute breaks the dimension's storage rules;
    - ``ends_before_start``; ``current_not_open`` and ``open_not_current``, where flag and end disagree;
    - ``after_import``: the version starts or ends after ``imported_at``;
    - ``shared_key``: another version has the same surrogate key;
    - ``overlap``: two versions of the member are valid at once (given for all its versions);
    - ``other_version_at_fault``: only other versions of the member have a reason.
    """
    rows = versions.select(*spec.columns).distinct()
    named = quality.rule_checks(spec.table, {a: a for a in spec.attributes})
    missing = " OR ".join(bad for _, bad in named if bad.endswith("IS NULL")) or "false"
    too_long = " OR ".join(bad for _, bad in named if not bad.endswith("IS NULL")) or "false"
    opened = f"valid_to = {quality.OPEN_END_SQL}"
    own = {
        "name_missing": missing,
        "name_too_long": too_long,
        "ends_before_start": "coalesce(valid_from > valid_to, true)",
        "current_not_open": f"coalesce(is_current, true) AND NOT coalesce({opened}, false)",
        "open_not_current": f"NOT coalesce(is_current, false) AND coalesce({opened}, true)",
        "after_import": f"valid_from > {ts_sql(imported_at)} OR (valid_to > {ts_sql(imported_at)} AND NOT {opened})",
        "shared_key": "sharing > 1",
        "overlap": "overlaps",
    }
    keys = rows.groupBy(spec.surrogate_key).agg(F.count(F.lit(1)).alias("sharing"))
    overlapping = quality.maybe_overlapping(rows.where("valid_from <= valid_to"), spec.business_key).select(spec.business_key).distinct()
    faults = "array(" + ", ".join(f"CASE WHEN {bad} THEN '{reason}' END" for reason, bad in own.items()) + ")"
    judged = (rows.join(keys, spec.surrogate_key)
              .join(overlapping.withColumn("overlaps", F.lit(True)), spec.business_key, "left")
              .selectExpr(*spec.columns, f"nullif(array_join({faults}, ','), '') AS own"))
    members = judged.groupBy(spec.business_key).agg(F.max(F.col("own").isNotNull()).alias("at_fault"))
    reason = F.when(F.col("at_fault"), F.coalesce("own", F.lit(OTHER_VERSION)))
    return judged.join(members, spec.business_key).select(*spec.columns, reason.alias("reason"))
