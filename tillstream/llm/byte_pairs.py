"""Byte-level BPE encoding and decoding of whole corpora.

The texts are split into pre-tokens.  Each task numbers the distinct pre-tokens
of its texts and keeps the texts as sequences of these numbers.  The distinct
pre-tokens are shuffled by their text, so all tasks' copies of one word meet and
it is encoded once; its ids then return to the tasks' sequences, which put the
documents together again by position.  Decoding looks ids up in the vocabulary's
token-byte table, whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import os
import pickle
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.memory import give_back
from tillstream.llm.storage import table

# The vocabulary's split pattern, with white space spelled out as the Unicode
# property so that it covers more than ASCII.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)

# Pre-tokens numbered together; bounds the memory of a task that puts texts together.
CHUNK_WORDS = 1_200_000
# Text whose distinct pre-tokens one task encodes; a part holds about a fifth of it.
PART_BYTES = 32_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(*parts: object) -> bytes:
    return zstandard.compress(pickle.dumps(parts, protocol=5), 5)


def _unpack(packed: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(packed))


def _number_words(
    batches: Iterator[pa.RecordBatch], chunk_words: int, n_parts: int, texts: bool
) -> Iterator[pa.RecordBatch]:
    """Per chunk: its texts as numbers of distinct words, or these words, packed by part of the word hash."""
    first = TaskContext.get().partitionId() << 32

    def numbered(chunk: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        words = rows["words"].combine_chunks()
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        # Frequent words get small numbers, which compress better.
        by_count = np.argsort(-np.bincount(codes, minlength=len(coded.dictionary)), kind="stable")
        number = np.empty(len(by_count), "<u4")
        number[by_count] = np.arange(len(by_count), dtype="<u4")
        planes = np.ascontiguousarray(number[codes].view("u1").reshape(-1, 4).T)
        check = zlib.crc32(planes)
        if texts:
            packed = _pack(check, rows["id"].combine_chunks(), pc.list_value_length(words), planes)
            return pa.record_batch({"chunk": pa.array([chunk], pa.int64()), "packed": pa.array([packed], pa.binary())})
        packed = []
        distinct = coded.dictionary.take(pa.array(by_count)).to_numpy(zero_copy_only=False)
        if len(distinct):
            part = pd.util.hash_array(distinct, categorize=False) % n_parts
            in_part = np.argsort(part, kind="stable")
            for numbers in np.split(in_part, np.flatnonzero(np.diff(part[in_part])) + 1):
                packed.append((int(part[numbers[0]]), chunk, _pack(check, numbers.astype("i4"), distinct[numbers].tolist())))
        columns = list(zip(*packed, strict=True)) or [[], [], []]
        kinds = (pa.int32(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["part", "chunk", "packed"]
        )

    held, n_words, chunk = [], 0, first
    for batch in (batch.slice(at, 512) for batch in batches for at in range(0, len(batch), 512)):
        held.append(batch)
        n_words += len(batch["words"].flatten())
        if n_words >= chunk_words:
            yield numbered(chunk, held)
            held, n_words, chunk = [], 0, chunk + 1
            give_back()
    if held:
        yield numbered(chunk, held)
    give_back()


def encode(
    documents: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Token ids of every text: ``(id, tokens)``, one row per row of ``documents``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.  A null
    text counts as empty and has no tokens; repeated rows stay repeated.

    ``documents`` is read twice and must come in the same order both times, as a
    stored table does; otherwise the job stops with an error.
    """
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(ranks)
    id_type = documents.schema[id_col].dataType.simpleString()
    n_parts = 1 + (documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // PART_BYTES

    def encode_words(part: pa.Table) -> pa.Table:
        # The pattern takes the whole word: it has been split off already.
        coder = tiktoken.Encoding(
            "words", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary.value, special_tokens={}
        )
        known: dict[str, list[int]] = {}
        encoded = []
        for packed in part["packed"]:
            check, numbers, words = _unpack(packed.as_py())
            for word in words:
                if word not in known:
                    known[word] = coder.encode_ordinary(word)
            tokens = [known[word] for word in words]
            sizes = np.fromiter(map(len, tokens), "i4", len(tokens))
            encoded.append(_pack(check, numbers, sizes, np.fromiter(chain.from_iterable(tokens), "<u4", sizes.sum())))
        give_back()
        return pa.table({
            "chunk": part["chunk"], "texts": pa.array([False] * len(encoded)), "packed": pa.array(encoded, pa.binary()),
        })

    def put_together(chunk: pa.Table) -> pa.Table:
        is_text = chunk["texts"].to_pylist()
        rows = [_unpack(x.as_py()) for x in chunk["packed"]]
        words = [row for row, text in zip(rows, is_text, strict=True) if not text]
        (check, ids, lengths, planes), *more = [row for row, text in zip(rows, is_text, strict=True) if text] or [(0,) * 4]
        if more or any(row[0] != check for row in words):
            raise RuntimeError("the documents came in another order the second time; store them before encoding")
        sequence = np.ascontiguousarray(planes.T).view("<u4").ravel()
        if words:
            numbers, each, flat = (np.concatenate(parts) for parts in list(zip(*words, strict=True))[1:])
            sizes, starts = np.empty(len(numbers), "i8"), np.empty(len(numbers), "i8")
            sizes[numbers], starts[numbers] = each, np.cumsum(each) - each
        give_back()
        texts, at = [], 0
        for length in lengths.to_pylist():
            if not length:
                texts.append(b"")
                continue
            word = sequence[at : at + length]
            at += length
            size = sizes[word]
            texts.append(flat[np.repeat(starts[word] - np.cumsum(size) + size, size) + np.arange(size.sum())].tobytes())
        return pa.table({"id": ids, "tokens": pa.array(texts, pa.binary())})

    words = documents.select(
        F.col(id_col).alias("id"),
        F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0)).alias("words"),
    )
    sequences = words.mapInArrow(
        lambda batches: _number_words(batches, chunk_words, n_parts, texts=True), "chunk long, packed binary"
    ).select("chunk", F.lit(True).alias("texts"), "packed")
    encoded = words.mapInArrow(
        lambda batches: _number_words(batches, chunk_words, n_parts, texts=False), "part int, chunk long, packed binary"
    ).groupBy("part").applyInArrow(encode_words, "chunk long, texts boolean, packed binary")
    return (
        sequences.unionByName(encoded)
        .groupBy("chunk").applyInArrow(put_together, f"id {id_type}, tokens binary")
        .withColumnRenamed("id", id_col)
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``text_bytes``, the bytes that the ids in ``tokens`` stand for."""
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        token_bytes[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes)

    @F.pandas_udf("binary")
    def look_up(tokens: pd.Series) -> pd.Series:
        known = shared.value
        return tokens.map(lambda packed: b"".join([known[i] for i in np.frombuffer(packed, "<u4").tolist()]))

    return encoded.withColumn("text_bytes", look_up("tokens"))


def encoded_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``: token count and digests of the ids and of the decoded bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(table(spark, folder, "documents"), read_ranks(path))


def round_trip(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the bytes they decode to."""
    return decode(encode(documents, ranks), ranks).select(
        "doc_id",
        F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )
