"""Exact duplicates by most-significant-digit radix partitioning of the texts' bytes.

All texts start in groups of equal length. Each level splits every group by its texts' next
bytes, and drops groups of one text from the work. Groups whose texts have ended are sets of
identical texts; no digest decides equality. Levels read 16 times as many bytes as the one
before, so their number grows with the logarithm of the longest copied text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.documents import ROW_ID, materialized, with_row_ids

FIRST_BYTES = 32
GROWTH = 16


def _split(rows: DataFrame, width: int) -> DataFrame:
    """One level: splits groups by the next ``width`` bytes of ``rest``.

    Counts are taken before the shuffle, so a group that holds a large part of all rows costs one
    row per task. The join has no memory of a group's rows, and adaptive execution splits it.
    """
    rows = rows.withColumn("digit", F.expr(f"substring(rest, 1, {width})"))
    # A group is named by its largest id. The mark keeps groups apart whose largest ids are equal.
    named = F.max(F.struct("doc_id", F.xxhash64("text_sha256").alias("mark")))
    groups = rows.groupBy("keep_id", "mark", "length", "digit").agg(named.alias("largest"), F.count("*").alias("size"))
    ended = (F.col("size") == 1) | (F.length("rest") <= width)
    return (rows.join(groups.where("size > 1"), ["keep_id", "mark", "length", "digit"], "left")
            .withColumn("size", F.coalesce("size", F.lit(1)))
            .select("doc_id", F.coalesce("largest.doc_id", "doc_id").alias("keep_id"), F.coalesce("largest.mark", F.lit(0)).alias("mark"), "length", F.col("size").alias("group_size"), "text_sha256",
                    F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its group of identical texts.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. Rows that repeat an id count as documents of
    their own; if their texts are equal, all rows of the kept id stay.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.lit(-1).cast("bigint").alias("keep_id"), F.lit(0).cast("bigint").alias("mark"), text.alias("rest"))
    rows = rows.withColumns({"length": F.length("rest"), "text_sha256": F.sha2("rest", 256)})
    done, width = [], FIRST_BYTES
    while True:
        level = materialized(_split(rows, width))
        done.append(level.where("rest is null"))
        rows = level.where("rest is not null").drop("group_size")
        if rows.isEmpty():
            break
        width *= GROWTH
    return reduce(DataFrame.unionAll, done).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts, that of the largest ``doc_id``; its columns stay.

    Documents with a null id are compared like all others; one of them stays if no document of its group has an id.
    """
    rows = with_row_ids(docs, -(1 << 63))
    kept = find_copies(rows, ROW_ID).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return rows.join(kept, rows[ROW_ID] == kept["kept_id"], "left_semi").drop(ROW_ID)
