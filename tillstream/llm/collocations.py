"""Phrases whose words stand together more often than chance has it.

The texts form a weighted de Bruijn graph: nodes are pairs of words, and every
three words in a row are an edge from the first pair to the second.  Only these
longest grams, and the shorter ones that end a piece of text, are counted from the texts;
how often a pair or a word occurs is what flows out of its node along the edges
and piece ends.  A pair whose flow mostly goes through one edge is compacted
into that edge: the longer phrase stands for it.

Grams are counted per chunk of text first and shuffled as 64-bit hashes, packed
by range.  Hashes do not tell what a gram consists of, so the texts are read again,
once for the parts of frequent grams and once for the wording of the best.  A
bitmap of fixed size leaves most other grams out there; a join removes the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.memory import give_back
from tillstream.llm.storage import stored, table
from tillstream.llm.word_hashes import WordHasher, mixed, pieces

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
MIN_COUNT = 10
# A phrase goes if a longer one accounts for this share of its occurrences.
COVERED_PERCENT = 50
TOP_PHRASES = 2000
CHUNK_BYTES = 3_000_000
PART_BYTES = 6_000_000
# Bits of the map that tells which grams are wanted, 8 MB; cut into slices by the hash's first byte.
MAP_BITS = 26
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_is_end = np.zeros(256, bool)
_is_end[list(PIECE_ENDS)] = True


class Grams(NamedTuple):
    """A chunk's words by position: hashes of the one, two and three words that start there, 0 beyond the piece."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    langs: dict[int, str]
    lang: np.ndarray
    grams: tuple[np.ndarray, np.ndarray, np.ndarray]


def _followed(grams: np.ndarray, words: np.ndarray, piece: np.ndarray, by: int) -> np.ndarray:
    """Hashes of the grams with the word ``by`` places on, 0 where it is in another piece."""
    out = np.zeros(len(words), "u8")
    if len(words) > by:
        inside = piece[by:] == piece[:-by]
        out[:-by][inside] = mixed(grams[:-by] * _STEP + words[by:])[inside]
    return out


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[Grams]:
    hasher = WordHasher(lower=True, separators=PIECE_ENDS)
    in_word = hasher.codes != 0

    def grams(texts: list[bytes], langs: list[str]) -> Grams:
        text = b"\n".join(texts)
        names = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        found, offset = [], 0
        for part in pieces(text):
            starts, hashes = hasher.block(part)
            found.append((starts + offset, hashes))
            offset += len(part)
        starts, words = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, "i8"), np.empty(0, "u8"))
        letters = np.frombuffer(text, "u1")
        inside = np.concatenate([in_word[letters], [False]])
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        piece = np.cumsum(_is_end[letters], dtype="i4")[starts]
        of_text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        lang = np.array([names[x] for x in langs], "u8")[of_text]
        one = mixed(words ^ lang)
        two = _followed(one, one, piece, 1)
        return Grams(text, starts, ends, {n: x for x, n in names.items()}, lang, (one, two, _followed(two, one, piece, 2)))

    texts, langs, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            texts.append((text.as_py() or "").encode())
            langs.append(lang.as_py())
            size += len(texts[-1])
            if size >= chunk_bytes:
                yield grams(texts, langs)
                texts, langs, size = [], [], 0
                give_back()
    if texts:
        yield grams(texts, langs)
    give_back()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _packed(keys: np.ndarray) -> bytes:
    """Rising keys as the bytes of their steps, all first bytes together; high bytes are zero, which compresses."""
    return np.diff(keys, prepend=np.uint64(0)).view("u1").reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, "u1").reshape(8, -1).T).view("u8").ravel()
    return np.cumsum(steps, dtype="u8")


def _counted(n_parts: int, chunk_bytes: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, chunk_bytes):
            one, two, three = chunk.grams
            # The longest gram at each place; it ends the piece if it has fewer than three words.
            longest = np.where(three != 0, three, np.where(two != 0, ~two, one + np.uint64(1)))
            _, place, weight = np.unique(longest, return_index=True, return_counts=True)
            flows = [_summed(chunk.lang[place], weight), _summed(one[place], weight)]
            for grams in (two[place], three[place]):
                flows.append(_summed(grams[grams != 0], weight[grams != 0]))
            keys, counts = (np.concatenate(x) for x in zip(*flows, strict=True))
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype("i4")
            part = ((keys >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype("i4")
            edges = np.searchsorted(part, np.arange(n_parts + 1))
            filled = np.flatnonzero(np.diff(edges))
            rows = [slice(edges[n], edges[n + 1]) for n in filled]
            yield pa.record_batch({
                "part": pa.array(filled.astype("i4")), "grams": pa.array([_packed(keys[r]) for r in rows], pa.binary()),
                "counts": pa.array([counts[r].tobytes() for r in rows], pa.binary()),
            })

    return count


def _frequent(min_count: int):
    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([_unpacked(grams) for grams in part.grams])
        grams, counts = _summed(keys, np.frombuffer(b"".join(part.counts), "i4").astype("i8"))
        often = counts >= min_count
        give_back()
        return pd.DataFrame({"gram": grams[often].view("i8"), "n": counts[often]})

    return add_up


def _bits(grams: np.ndarray) -> np.ndarray:
    return (grams.view("u8") >> np.uint64(64 - MAP_BITS)).astype("i8")


def _wanted(grams: DataFrame):
    """A shared bitmap of ``grams``, by the first bits of their hashes."""

    def in_slice(rows: pd.DataFrame) -> pd.DataFrame:
        marked = np.zeros(1 << (MAP_BITS - 8), bool)
        marked[_bits(rows.gram.to_numpy("i8")) & (len(marked) - 1)] = True
        return pd.DataFrame({"slice": rows.slice[:1], "bits": [np.packbits(marked).tobytes()]})

    sliced = grams.select("gram", F.shiftrightunsigned("gram", 56).cast("int").alias("slice"))
    bitmap = np.zeros((256, 1 << (MAP_BITS - 11)), "u1")
    for row in sliced.groupBy("slice").applyInPandas(in_slice, "slice int, bits binary").toLocalIterator():
        bitmap[row.slice] = np.frombuffer(row.bits, "u1")
    return grams.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _places(chunk: Grams, bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For pairs and triples: the size, the distinct grams that may be wanted and a place of each."""
    for size in (2, 3):
        grams = chunk.grams[size - 1]
        at = _bits(grams)
        place = np.flatnonzero((grams != 0) & ((bitmap[at >> 3] << (at & 7) & 128) != 0))
        found, first = np.unique(grams[place], return_index=True)
        yield size, found.view("i8"), place[first]


def _cut_up(wanted, chunk_bytes: int):
    """Hashes of the language and of the left and right part of each cut of the wanted grams; a pair has one cut."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, chunk_bytes):
            one, two, _ = (g.view("i8") for g in chunk.grams)
            for size, grams, at in _places(chunk, wanted.value):
                none = pa.nulls(len(at), pa.int64())
                parts = (one[at], two[at + 1], two[at], one[at + 2]) if size == 3 else (one[at], one[at + 1], none, none)
                yield pa.record_batch(dict(zip(("gram", "n", "l1", "r1", "l2", "r2"), (grams, chunk.lang.view("i8")[at], *parts), strict=True)))

    return cut


def _worded(wanted, chunk_bytes: int):
    def word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, chunk_bytes):
            for size, grams, at in _places(chunk, wanted.value):
                words = [
                    b" ".join(chunk.text[chunk.starts[i] : chunk.ends[i]] for i in range(p, p + size)).translate(_LOWER).decode()
                    for p in at.tolist()
                ]
                langs = [chunk.langs[x] for x in chunk.lang[at].tolist()]
                yield pa.record_batch({"gram": grams, "lang": pa.array(langs, pa.string()), "phrase": pa.array(words, pa.string())})

    return word


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down, exact for counts of up to 16 digits."""
    wide = "decimal(16,0)"
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a.cast(wide) * a.cast(wide), left.cast(wide) * right.cast(wide))


def collocations(
    documents: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
    top: int = TOP_PHRASES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Each language's best phrases of two or three words, by how much their words stick together.

    Columns: ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase, of
    the parts of its weakest cut, and of all words of the language, and the cut's
    :func:`cut_score`.  Phrases occur ``min_count`` times or more within pieces of
    text.  A-Z count as a-z; a null language is ``und``, a null text empty.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    n_parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    frequent = stored(
        texts.mapInArrow(_counted(n_parts, chunk_bytes), "part int, grams binary, counts binary")
        .groupBy("part").applyInPandas(_frequent(min_count), "gram long, n long"),
        "frequent-grams",
    )
    parts = ("n", "l1", "r1", "l2", "r2")
    cut = texts.mapInArrow(
        _cut_up(_wanted(frequent), chunk_bytes), "gram long, n long, l1 long, r1 long, l2 long, r2 long"
    ).groupBy("gram").agg(*(F.first(part).alias(part) for part in parts))
    phrases = stored(cut.join(frequent.select("gram", F.col("n").alias("a")), "gram"), "frequent-phrases")
    listed = phrases.select("gram", F.posexplode(F.array(*parts)).alias("place", "part")).where("part is not null")
    counted = listed.join(frequent.withColumnRenamed("gram", "part"), "part").groupBy("gram").agg(
        *(F.max(F.when(F.col("place") == place, F.col("n"))).alias(part) for place, part in enumerate(parts))
    )
    # A pair whose flow goes mostly through one edge is part of that edge, the triple from node l2 to node r1.
    edges = phrases.where("l2 is not null").select(F.explode(F.array("l2", "r1")).alias("gram"), "a")
    through = edges.groupBy("gram").agg(F.max("a").alias("most"))
    own = 100 * F.coalesce("most", F.lit(0)) < COVERED_PERCENT * F.col("a")
    scored = phrases.join(through, "gram", "left").where(own).select("gram", F.col("n").alias("lang_gram"), "a").join(counted, "gram")
    first, second = (cut_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")) for k in (1, 2))
    weaker = F.coalesce(second < first, F.lit(False))
    of_lang = Window.partitionBy("lang_gram").orderBy(F.desc("score"), F.desc("a"))
    # Ties are told apart by their wording, so all phrases tied with the last place stay until then.
    best = stored(
        scored.select(
            "gram", "lang_gram", "a", F.when(weaker, F.col("l2")).otherwise(F.col("l1")).alias("l"),
            F.when(weaker, F.col("r2")).otherwise(F.col("r1")).alias("r"), "n", F.least(first, second).alias("score"),
        ).withColumn("place", F.rank().over(of_lang)).where(F.col("place") <= top),
        "best-phrases",
    )
    worded = texts.mapInArrow(_worded(_wanted(best), chunk_bytes), "gram long, lang string, phrase string")
    named = best.join(worded.join(best.select("gram"), "gram", "left_semi").distinct(), "gram")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language over all ``documents``."""
    return collocations(table(spark, folder, "documents"))
