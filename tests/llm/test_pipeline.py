import corpus_pipeline


def test_each_stage_keeps_columns_and_takes_documents_away(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.count() <= left
        left = docs.count()
        if number < len(corpus_pipeline.STAGES):
            assert docs.columns == columns
    assert left > 50 and docs.where("not exact").isEmpty()


def test_whole_run_gives_ids(spark, data_dir):
    assert {"doc_id", "token_ids"} <= set(corpus_pipeline.run(spark, f"{data_dir}/sf0.001").columns)
