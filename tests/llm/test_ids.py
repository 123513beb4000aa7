import os

import pytest

from starspark.llm import decontamination, near_dedup, personal_data, sentence_pieces, token_files


@pytest.mark.parametrize("apply", [
    personal_data.scan,
    near_dedup.find_near_duplicates,
    lambda docs: sentence_pieces.encode_documents(docs, sentence_pieces.model_file()),
    lambda docs: decontamination.find_passages(docs, docs.select("text").selectExpr("text", "1 AS item_id")),
])
def test_ids_stay_exact_beside_a_missing_one(large_ids, apply):
    assert {r["doc_id"] for r in apply(large_ids).collect()} == {(1 << 60) + 1, None}


def test_ids_in_token_files_stay_exact(spark, large_ids):
    path = token_files.new_folder(spark)
    token_files.write_token_files(large_ids, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=2)
    assert {r["doc_id"] for r in token_files.read_token_files(spark, path).collect()} == {(1 << 60) + 1, None}
