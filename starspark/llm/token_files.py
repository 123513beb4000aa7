"""Token-id files: documents as ids of a byte-level BPE tokenizer, in directly addressable codes.

The files are Parquet, in ascending order of ``doc_id``, one row per block of documents. A
block's ``codes`` column gives access to any of its tokens without decoding the others.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starspark.llm.addressable_codes import AddressableCodes
from starspark.llm.piece_cache import PieceCache
from starspark.llm.words import groups
from starspark.session import shared_folder

# A space between two other characters always begins a token, so texts can be cut before it.
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: All white space but the space.
_WHITE = [chr(i) for i in range(0x3001) if chr(i).isspace() and i != 32]
#: Begins pieces that no space precedes. It is white space, so no other piece can begin with it.
MARK = "\u3000"
#: How the tokenizer's vocabulary writes a space.
SPACE = "Ġ"

#: The library keeps far more than the ids of a call's texts until the call is over.
PIECES_PER_CALL = 10_000

BLOCK_SCHEMA = "part int, block int, before bigint, doc_ids array<bigint>, sizes array<bigint>, codes binary"


def pieces(text: str) -> list[str]:
    """Cuts a text where the tokenizer begins a token in any case.

    The space before a piece is left out; a piece without one before it gets a ``MARK`` instead.
    """
    if "  " in text or text[:1] == " " or any(c in text and (" " + c in text or c + " " in text) for c in _WHITE):
        return [p[1:] if p[:1] == " " and not p[1:2].isspace() and p[1:] else MARK + p for p in _CUT.split(text)]
    found = text.split(" ")
    found[0] = MARK + found[0]
    if not found[-1]:  # the text ends in a space
        found[-1] = MARK + " "
    return found


class TextEncoder:
    """Encodes whole texts with a tokenizer file of the ``tokenizers`` library; repeated pieces are looked up."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids of tokens that begin with a space
        for token, i in self.tokenizer.get_vocab().items():
            self.begins[i] = token[0] == SPACE
        self.cache = PieceCache(self._encode)

    @cached_property
    def of_letters(self) -> Tokenizer:
        """Gives the same ids for words of letters only, without looking for other borders than spaces."""
        if any(SPACE in token.lstrip(SPACE) for token in self.tokenizer.get_vocab()):
            return self.tokenizer  # a token could reach across two words
        plain = Tokenizer.from_str(self.tokenizer.to_str())
        plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return plain

    def _tokens(self, texts: list[str], letters: bool = False) -> list[np.ndarray]:
        tokenizer = self.of_letters if letters else self.tokenizer
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, new: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Encodes most pieces many at a time: after a space, each begins with the only token that has one."""
        alone = [p for p in new if not p or p[0] == MARK or " " in p or p[-1].isspace()]
        joined = list(set(new).difference(alone)) if alone else new
        words = list(filter(str.isalpha, joined))
        others = list(set(joined).difference(words))
        done, ids, sizes = [], [], []
        for some in (part[i:i + PIECES_PER_CALL] for part in (words, others) for i in range(0, len(part), PIECES_PER_CALL)):
            found, = self._tokens([" " + " ".join(some)], some[0].isalpha())
            firsts = np.flatnonzero(self.begins[found])
            if len(firsts) == len(some) and not firsts[0]:
                done += some
                ids.append(found)
                sizes.append(np.diff(firsts, append=len(found)))
            else:
                alone += some
        for i in range(0, len(alone), PIECES_PER_CALL // 10):
            some = alone[i:i + PIECES_PER_CALL // 10]
            apart = self._tokens([p[1:] if p[:1] == MARK else " " + p for p in some])
            done += some
            ids += apart
            sizes.append(np.fromiter(map(len, apart), np.int64, len(apart)))
        return done, np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the number of ids of each text."""
        parts = [pieces(t) for t in texts]
        return self.cache.ids(list(chain.from_iterable(parts)), list(map(len, parts)))


_ENCODERS: dict[str, TextEncoder] = {}


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Writes the documents' ids, each document's followed by ``end_id``, to the new folder ``path``.

    ``tokenizer`` is a file that every executor has. Null texts count as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, TextEncoder(tokenizer))
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            texts, doc_ids = batch["text"].to_pylist(), batch["doc_id"]
            for first, last in groups(texts):
                ids, sizes = encoder.encode(texts[first:last])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                row = {"part": [part], "block": [block], "before": [before], "doc_ids": pa.ListArray.from_arrays([0, last - first], doc_ids[first:last]),
                       "sizes": [sizes], "codes": [AddressableCodes.encode(ids).to_bytes()]}
                yield pa.RecordBatch.from_arrays([pa.array(row[f.name], f.type) for f in schema], schema=schema)
                block, before = block + 1, before + len(ids)

    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Compression would put whole blocks between a reader and a token.
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, before in enumerate(batch["before"].to_pylist()):
                ids = AddressableCodes.from_bytes(batch["codes"][k].as_py()).decode().astype("<u4")
                sizes = batch["sizes"][k].values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][k].values, pa.array(before + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written partition: few enough to sum in one task and to send to all.
    parts = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)")).alias("size"))
    offsets = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part").withColumn("before", F.col("before") + F.col("offset"))
    return placed.select("before", "doc_ids", "sizes", "codes").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def new_folder(spark: SparkSession) -> str:
    """A path for token files in the cluster's shared folder that nothing uses yet."""
    return f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
