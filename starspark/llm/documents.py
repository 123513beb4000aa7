"""Shared access to document tables for the text operators.

A document table has an integer id column and a text column; other columns are ignored, so
their names can't clash with what an operator adds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starspark.session import shared_folder

ROW_ID = "__row_id"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_texts(docs: DataFrame, score: Callable[[list[str]], dict], schema: str, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Applies ``score`` to batches of texts (null counts as empty) and returns its columns after ``doc_id``.

    ``score`` returns one list or array per column of ``schema``, each as long as the batch. Ids
    never pass through Python, so they stay exact beside null ones.
    """
    schema = f"doc_id bigint, {schema}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score(batch.column(1).to_pylist())
            columns = [pa.array(found[field.name], field.type) for field in list(arrow)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema)


def with_row_ids(docs: DataFrame, first: int) -> DataFrame:
    """``docs`` with the column ``ROW_ID``: the document's id or, where that is null, a number of its own from ``first`` on."""
    named = docs.withColumn(ROW_ID, F.col("doc_id").cast("bigint"))
    nameless = docs.where("doc_id is null")
    if nameless.isEmpty():
        return named
    return named.where("doc_id is not null").unionAll(materialized(nameless.withColumn(ROW_ID, F.lit(first) + F.monotonically_increasing_id())))


def fold(buckets: int, id_col: str = "doc_id"):
    """The fold of a document: the CRC-32 of its id as text, modulo ``buckets``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % buckets


def bounded_sample(rows: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """About ``limit`` rows, chosen by a hash of the id; all rows if there are fewer.

    The choice depends on the ids alone, so a recomputed task finds the same rows.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < int((1 << 40) * limit / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most about ``limit`` labelled documents.

    Only that bounded set of ids and labels is broadcast, so the texts aren't shuffled.
    """
    chosen = bounded_sample(labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
                            .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label")), limit)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def materialized(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept in the shared checkpoint folder, where a lost executor can't take them."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
