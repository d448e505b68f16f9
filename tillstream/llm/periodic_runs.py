"""Periodic runs of words: stretches that repeat a period at least twice.

Two copies of a period in a row form a square, and a square with half-length q
holds a completed block of 2**k words, about a quarter of q or more, that comes again q words later.  So every
completed block has a catcher, which compares it with what is appended after it,
up to four times its length.  What it catches is extended to both sides by
comparing suffixes block by block, and squares that overlap with one period merge
into one run.  All catchers of one block length advance together, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.word_hashes import WordHasher, mixed

MIN_WORDS = 12
# Words of several texts searched together; a longer text is searched alone.
GROUP_WORDS = 400_000


def _catchers(min_words: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """``(block, first period, last period)``: the block length that is sure to catch runs of these periods.

    A run holds a stretch of words that come again one period later, as long as the
    period or what the least length of a run adds to it.  A completed block lies
    inside if the stretch has twice its length less one.
    """
    periods = np.arange(1, longest // 2 + 1)
    blocks = 1 << np.floor(np.log2((np.maximum(periods, min_words - periods) + 1) / 2)).astype(int)
    for block in np.unique(blocks).tolist():
        caught = periods[blocks == block]
        yield block, int(caught[0]), int(caught[-1])


def _caught(hashes: np.ndarray, block: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches ``[low, high)`` of whole blocks that come again ``period`` words later."""
    blocks = hashes[::block]
    later = np.lib.stride_tricks.sliding_window_view(np.pad(hashes[first:], (0, last)), last - first + 1)[::block]
    at, period = np.nonzero(later[: len(blocks)] == blocks[: len(later), None])
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(period) != 0)])) if len(at) else at
    ends = np.append(starts[1:], len(at)) - 1 if len(at) else at
    return at[starts] * block, (at[ends] + 1) * block, period[starts] + first


def find_runs(texts: Sequence[np.ndarray], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """Per text of word hashes: rows ``start, length, period`` of all its runs, by start, then period.

    A run has at least ``min_words`` words and two periods, its period is the
    smallest one, and no neighbouring word continues it.
    """
    sizes = np.array([len(text) for text in texts], "i8")
    # The longest first: a longer block only looks at the texts that could hold its runs.
    order = np.argsort(-sizes, kind="stable")
    parting = mixed(np.arange(1, len(texts) + 1, dtype="u8") * np.uint64(0xD1342543DE82EF95))
    words = np.concatenate([part for i in order for part in (texts[i], parting[i : i + 1])] or [np.empty(0, "u8")])
    ends = np.cumsum(sizes[order] + 1)
    levels = {1: words}
    found = [np.empty((0, 3), "i8")]
    for block, first, last in _catchers(min_words, int(sizes.max(initial=0))):
        size = max(levels)
        while size < block:
            half = levels[size]
            levels[size * 2] = mixed(half[:-size] * np.uint64(0x9E3779B97F4A7C15) + half[size:])
            size *= 2
        able = np.count_nonzero(sizes >= max(min_words, 2 * first))
        if not able:
            continue
        low, high, period = _caught(levels[block][: ends[able - 1]], block, first, last)
        step = block // 2
        while step and len(low):
            hashes = levels[step]
            right = np.minimum(high + period, len(hashes) - 1)
            high = high + step * ((high + period < len(hashes)) & (hashes[np.minimum(high, len(hashes) - 1)] == hashes[right]))
            left = np.maximum(low - step, 0)
            low = low - step * ((low >= step) & (hashes[left] == hashes[np.minimum(left + period, len(hashes) - 1)]))
            step //= 2
        whole = (high - low >= period) & (high - low + period >= min_words)
        found.append(np.stack([low, high - low + period, period], axis=1)[whole])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period give the same run again.
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    out = [runs[:0]] * len(texts)
    of_text = np.searchsorted(ends, runs[:, 0], side="right")
    for place, own in zip(np.unique(of_text), np.split(runs, np.flatnonzero(np.diff(of_text)) + 1), strict=False):
        out[order[place]] = own - [ends[place] - 1 - sizes[order[place]], 0, 0]
    return out


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with their texts' word hashes, about ``GROUP_WORDS`` words at a time."""
    hasher = WordHasher()
    for batch in batches:
        held, first, n_words = [], 0, 0
        for at, words in enumerate(hasher((text or "").encode() for text in batch["text"].to_pylist())):
            held.append(words)
            n_words += len(words)
            if n_words >= GROUP_WORDS:
                yield batch.slice(first, len(held)), held
                held, first, n_words = [], at + 1, 0
        if held:
            yield batch.slice(first, len(held)), held


def _searched(min_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _groups(batches):
            collapsed, listed = [], []
            for text, runs in zip(rows["text"], find_runs(texts, min_words), strict=True):
                words = (text.as_py() or "").encode().split()
                if len(runs):
                    change = np.zeros(len(words) + 1, "i8")
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                collapsed.append(b" ".join(words).decode())
                listed.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.record_batch({"id": rows["id"], "runs": pa.array(listed, kind), "collapsed": pa.array(collapsed, pa.string())})

    return search


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: its ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` lists ``start, length, period``, in words counted from 0, by start, then
    period.  Words are parted by ASCII white space and compared by 64-bit hashes.
    ``collapsed`` joins by one space the words that no run repeats.  Null texts and
    texts without words have no runs; null and repeated ids are kept.  A task
    holds one text at a time, with about 8 bytes a word for each doubling of its length.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return texts.mapInArrow(_searched(min_words), schema).withColumnRenamed("id", id_col)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.element_at(
        F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.signum(b["length"] - a["length"]))
                     .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                     .otherwise(F.signum(a["period"] - b["period"])).cast("int")), 1)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return periodic_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, longest).alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
