"""Held-out accuracy on the labelled documents, and results for odd rows."""

import pytest
from pyspark.sql import functions as F

from starspark.llm import jobs, quality, toxicity


@pytest.mark.parametrize("job,label,least", [(jobs.document_quality, "quality", 0.97), (jobs.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    folder = f"{data_dir}/sf0.1"
    scores = job(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right >= least


@pytest.mark.parametrize("module,label", [(quality, "quality"), (toxicity, "toxic")])
@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None), (2, 0), (9, 1)]])
def test_few_or_no_labels(spark, table, module, label, labels):
    docs = table([(1, "some words"), (2, None), (3, ""), (3, "!!! ???")])
    model = module.fit(docs, spark.createDataFrame(labels, f"doc_id bigint, {label} int"))
    scores = module.score_documents(docs, model).collect()
    assert len(scores) == 4 and all(0 <= r["score"] <= 1 for r in scores)


def test_dropping_poor_documents_keeps_columns(spark, table):
    good, poor = "A plain sentence of {} words, written by someone. And one more about {}.", "$$$ ### {} {} %%%"
    docs = table([(i, (good if i % 2 else poor).format(i, i * 7)) for i in range(60)] + [(100, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    kept = quality.drop_poor(docs, quality.fit(docs, labels))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} - {100} == {i for i in range(60) if i % 2}


def test_insults_count_without_labels(spark, table):
    docs = table([(1, "you stupid idiot, you moron"), (2, "a friendly text about the weather")])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
    assert scores[1] >= toxicity.REJECT > scores[2]


def test_a_text_scores_alike_whatever_stands_before_it(spark, table):
    docs = table([(1, "you stupid idiot"), (2, "a friendly text")])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    texts = ["you idiot", "idiot", "", "idiot idiot", "Idiot!", "fine"]
    alone = [model.hits([t])[0].tolist() for t in texts]
    assert model.hits(texts).tolist() == alone and alone[1][-1] == alone[3][-1] == 1


def test_scores_of_held_out_languages(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = jobs.document_languages(spark, folder).where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right >= 0.99
