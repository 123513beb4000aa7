import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starspark.llm.addressable_codes import AddressableCodes
from starspark.llm.sentence_pieces import SPACE, encode_documents, load, model_file
from starspark.llm.token_files import TextEncoder, new_folder, read_token_files, write_token_files

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(5)
    texts = ["", " ", "  ", "a", " a", "a ", "a  b", "\n\n a\n b \n", "don't stop, it's 12.5%!", "<|endoftext|> a<|endoftext|>", "\x00\x01\x1c x",
             "ﬁ ½ é ​日本　語", "</s><s>a", "-" * 100, " " * 70 + "x", "日本語テキスト" * 300]
    texts += ["".join(rng.choice(["  ", " ", "\n", "the", "ing", "é", "x", "=", "7", "T"]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return [*texts, "".join(rng.choice(["the", "ing", "a", "ther", "x", "é"]) for _ in range(20_000))]


def test_sentence_pieces_equal_those_of_the_library():
    texts = odd_texts()
    ids, sizes = load(model_file()).encode(texts)
    found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == SentencePieceProcessor(model_file=model_file()).encode(texts, num_threads=1)


def test_streamed_search_equals_merging():
    model = load(model_file())
    text = SPACE + "".join(random.Random(2).choice(["in", "ter", "na", "tion", "al", "q"]) for _ in range(400))
    assert list(model.segments(text)) == model.merged(text)


def test_decoding_gives_texts_back(table):
    rows = list(enumerate([*odd_texts(), None]))
    found = encode_documents(table(rows), model_file()).collect()
    assert len(found) == len(rows) and all(r["exact"] and r["n_tokens"] == len(r["token_ids"]) for r in found)


def test_a_space_mark_comes_back_as_a_space():
    model = load(model_file())
    assert model.decode(model.encode([f"a{SPACE}b"])[0]) == "a b"


def test_byte_pairs_equal_those_of_the_library():
    texts = odd_texts()
    ids, sizes = TextEncoder(BYTE_BPE).encode(texts)
    found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [e.ids for e in Tokenizer.from_file(BYTE_BPE).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], list(np.random.default_rng(1).integers(0, 70_000, 5000))])
def test_addressable_codes(values):
    codes = AddressableCodes.from_bytes(AddressableCodes.encode(np.array(values, np.uint32)).to_bytes())
    assert codes.decode().tolist() == values
    assert [codes[i] for i in range(len(codes))] == values
    with pytest.raises(IndexError):
        codes[len(values)]


def test_token_files_hold_all_documents_in_order(spark, table):
    rows = list(enumerate([*odd_texts(), None]))
    random.Random(1).shuffle(rows)
    path = new_folder(spark)
    write_token_files(table(rows).repartition(5), BYTE_BPE, path, end_id=2)
    encoder, start, expected = Tokenizer.from_file(BYTE_BPE), 0, []
    for doc_id, text in sorted(rows):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_files(spark, path).collect()) == expected
