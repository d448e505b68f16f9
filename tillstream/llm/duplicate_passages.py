"""Passages that repeat across documents, found by relative Lempel-Ziv parsing.

Every document is a reference for those with larger ids.  A window of
``PASSAGE_WORDS`` words is anchored at its 25-word run with the smallest hash, so
equal windows have equal anchors wherever they stand.  Neighbouring windows with one
anchor form a block; the index holds every block of every document.  A block that an
earlier document has as a whole is a duplicate; only where an anchor is known but the
words around it differ, at the ends of a copied passage, are single windows looked up.

Matches that go on at the same place of one reference form a factor.  A document is
parsed greedily from its start: the factor that reaches furthest is taken, and the next
begins where it ends.  The factors are the duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.storage import stored, table
from tillstream.llm.word_hashes import WordHasher, run_hashes

PASSAGE_WORDS = 50
ANCHOR_WORDS = 25


def text_blocks(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of a text's windows: anchor hash, hash of all words covered, first and last window."""
    windows = len(words) - PASSAGE_WORDS + 1
    if windows < 1:
        nothing = np.empty(0, "i8")
        return nothing, nothing, nothing, nothing
    runs = run_hashes(words, ANCHOR_WORDS)
    reach = PASSAGE_WORDS - ANCHOR_WORDS + 1
    at = np.lib.stride_tricks.sliding_window_view(runs, reach).argmin(axis=1) + np.arange(windows)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], windows) - 1
    # The block's windows and their place around the anchor follow from these sums.
    ends = run_hashes(words, PASSAGE_WORDS)
    whole = (ends[first] * np.uint64(3) + ends[last]) ^ (last - first).astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    return runs[at[first]].view("i8"), whole.view("i8"), first, last


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    hasher = WordHasher()
    for batch in batches:
        for at in range(0, len(batch), 1024):
            rows = batch.slice(at, 1024)
            yield rows, hasher((text or "").encode() for text in rows["text"].to_pylist())


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _hashed(batches):
        columns = [text_blocks(words) for words in texts]
        doc_id = np.repeat(rows["doc_id"].to_numpy(), [len(c[0]) for c in columns])
        anchor, whole, first, last = (np.concatenate(c) for c in zip(*columns, strict=True))
        yield pa.record_batch({
            "doc_id": doc_id, "anchor": anchor, "whole": whole, "first": first.astype("i4"), "last": last.astype("i4"),
        })


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows in the blocks listed for each document."""
    for rows, texts in _hashed(batches):
        for doc_id, blocks, words in zip(rows["doc_id"].to_pylist(), rows["blocks"].to_pylist(), texts, strict=True):
            at = np.concatenate([np.arange(b["first"], b["last"] + 1) for b in blocks])
            windows = run_hashes(words, PASSAGE_WORDS)[at].view("i8")
            yield pa.record_batch({"doc_id": np.full(len(at), doc_id), "window": windows, "at": at.astype("i4")})


def reference_matches(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows ``first`` to ``last`` of a document that the document ``source_id``, with a smaller id, has ``shift`` words later.

    Ids are unique integers.  Null and short texts have no windows.  Words are
    compared by 64-bit hashes of windows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    index = stored(
        texts.mapInArrow(_index, "doc_id long, anchor long, whole long, first int, last int"), "passage-index"
    )
    blocks = stored(
        index.groupBy("anchor", "whole").agg(
            F.min(F.struct("doc_id", "first", "last")).alias("source"), F.count("*").alias("n")
        ),
        "known-blocks",
    )
    # Blocks that occur more than once, in any document.
    sources = blocks.where("n > 1").select(
        "anchor", "whole", F.col("source.doc_id").alias("source_id"), F.col("source.first").alias("source_first")
    )
    shift = (F.col("source_first") - F.col("first")).alias("shift")
    shared = stored(
        index.join(sources, ["anchor", "whole"]).select("anchor", "doc_id", "source_id", shift, "first", "last"), "shared-blocks"
    )
    repeated = shared.where("doc_id > source_id").drop("anchor")
    # Anchors with different blocks around them: a duplicate span may begin or end inside.
    edges = blocks.groupBy("anchor").count().where("count > 1").select("anchor")
    first_seen = blocks.where("n = 1").select("anchor", "source.*").unionByName(
        shared.where("doc_id = source_id").drop("source_id", "shift")
    )
    to_check = first_seen.join(edges, "anchor", "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("blocks")
    )
    windows = stored(
        texts.join(to_check, "doc_id").mapInArrow(_single_windows, "doc_id long, window long, at int"), "edge-windows"
    )
    first_windows = windows.groupBy("window").agg(
        F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("most")
    )
    at_edges = (
        windows.join(first_windows.where("source.doc_id < most"), "window").where("doc_id > source.doc_id")
        .select(
            "doc_id", F.col("source.doc_id").alias("source_id"), (F.col("source.at") - F.col("at")).alias("shift"),
            F.col("at").alias("first"), F.col("at").alias("last"),
        )
    )
    return repeated.unionByName(at_edges).withColumnRenamed("doc_id", id_col)


def parse(source_id: np.ndarray, shift: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Greedy factors of one text, from its matches: first word, number of words, source and first word there."""
    order = np.lexsort((first, shift, source_id))
    source_id, shift, first = source_id[order], shift[order], first[order]
    end = last[order] + PASSAGE_WORDS
    # Matches along one reference that overlap or touch are one longer match.
    goes_on = (source_id[1:] == source_id[:-1]) & (shift[1:] == shift[:-1]) & (first[1:] <= end[:-1])
    begin = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    close = np.append(begin[1:], len(first)) - 1
    found = sorted(zip(*(c.tolist() for c in (first[begin], end[close], source_id[begin], shift[begin])), strict=True))
    factors, at, seen = [], 0, 0
    while True:
        longest = None
        while seen < len(found) and found[seen][0] <= at:
            if longest is None or found[seen][1] > longest[1]:
                longest = found[seen]
            seen += 1
        if longest and longest[1] > at:
            factors.append((at, longest[1] - at, longest[2], at + longest[3]))
            at = longest[1]
        elif seen < len(found):
            at = max(at, found[seen][0])
        else:
            return factors


_FACTORS = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("source_id", pa.int64()), ("source_first", pa.int32())]))
_MATCH = ("source_id", "shift", "first", "last")
_PARSED = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "factors array<struct<first: int, words: int, source_id: long, source_first: int>>"
)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            rows = batch.slice(start, 1024)
            counts = pc.fill_null(pc.list_value_length(rows["matches"]), 0).to_numpy()
            matches = rows["matches"].flatten()
            fields = [matches.field(name).to_numpy() for name in _MATCH]
            ends = np.cumsum(counts)
            kept, n_words, n_removed, factors = [], [], [], []
            for text, begin, end in zip(rows["text"].to_pylist(), ends - counts, ends, strict=True):
                words = (text or "").encode().split()
                own = parse(*(values[begin:end] for values in fields)) if end > begin else []
                rest, at = [], 0
                for first, length, _, _ in own:
                    rest += words[at:first]
                    at = first + length
                rest += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest).decode())
                factors.append([dict(zip(("first", "words", "source_id", "source_first"), f, strict=True)) for f in own])
            yield pa.record_batch({
                "doc_id": rows["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string()),
                "factors": pa.array(factors, _FACTORS),
            })


def without_duplicate_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, ``kept_text`` (the other words joined by one space) and ``factors``.

    A factor tells which words were removed, and where an earlier document has them.
    """
    matches = stored(
        reference_matches(documents, id_col, text_col).groupBy(F.col(id_col).alias("doc_id"))
        .agg(F.collect_list(F.struct(*_MATCH)).alias("matches")),
        "reference-matches",
    )
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(matches, "doc_id", "left").mapInArrow(_cut, _PARSED).withColumnRenamed("doc_id", id_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has from all ``documents``."""
    cut = without_duplicate_spans(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
