"""Named jobs over a folder of Parquet tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.llm import decontamination, exact_dedup, hard_negatives, language_id, near_dedup, personal_data, quality, repeated_runs, secrets, sentence_pieces, sketch_join, token_files, toxicity
from starspark.llm.documents import fold, read_table


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digest(found: DataFrame, fixed: tuple[str, ...]) -> DataFrame:
    """Counts of the fixed kinds, a digest of their spans, and all spans as text."""
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in fixed),
                        F.sha2(_joined(of(*fixed)), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card, phone and bank account numbers."""
    return _span_digest(personal_data.scan(read_table(spark, folder, "documents")), ("email", "ip", "card", "phone"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials: assigned values, access keys, hex keys and random strings."""
    docs = read_table(spark, folder, "documents")
    return _span_digest(secrets.scan(docs, secrets.fit(docs)), ("assign", "access", "hex"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three of four documents that state theirs."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs.where(fold(4) != 2))
    return language_id.identify(docs, model).withColumn("held_out", fold(4) == 2).select("doc_id", "held_out", "lang_pred", "score")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of identical texts and the one of them to keep."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near-duplicates by word pairs and the one of them to keep."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"), near_dedup.NearDuplicates(words=2))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group of documents that share 90 % of their word triples."""
    return sketch_join.join_similar(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token-id files and reads back where each document's ids are and their checksum."""
    path = token_files.new_folder(spark)
    token_files.write_token_files(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path)


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to its text."""
    return sentence_pieces.encode_documents(read_table(spark, folder, "documents"), sentence_pieces.model_file())


def _scored(scores: DataFrame, from_score: float) -> DataFrame:
    """Scores with the documents' fold (one of five is held out from learning) and the decision at ``from_score``."""
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= from_score).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from four of five labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(fold(5) != 0)
    return _scored(quality.score_documents(docs, quality.fit(docs, labels)), quality.ACCEPT)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from four of five labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(fold(5) != 0)
    return _scored(toxicity.score_documents(docs, toxicity.fit(docs, labels)), toxicity.REJECT)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, where, and how similar the passage is."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of each text, its strongest one, and digests of all runs and of the text without them."""
    best = F.expr("""aggregate(runs, cast(null AS struct<start: bigint, length: bigint, period: bigint>),
        (best, r) -> if(best IS NULL OR r.length * best.period > best.length * r.period, r, best))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = repeated_runs.find_runs(docs).withColumn("best", best)
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def hard_negatives_of_every_50th(vectors: DataFrame) -> DataFrame:
    """Hard negatives of the vectors whose id is divisible by 50, sought among all vectors."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
