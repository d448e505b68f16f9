"""Exact Jaccard join of word-shingle sets in metric space.

Jaccard distance is a metric, but unrelated documents are all at distance 1 from
any document chosen as a pivot, so pivots alone would leave one region.  The join
therefore goes in three steps, each exact:

1. A document at least 75 % similar to another lacks at most a quarter of its own
   shingles there.  Documents with too few shared shingles in a window of theirs
   have no partner and leave.
2. Each remaining document joins the regions of its rarest shingles, enough of
   them that two similar documents meet in at least one region.  Every region has
   a pivot document, and the distance of each member to it is computed.
3. Members not joined to the same component through a pivot are compared with
   each other, if their distances to the pivot differ by at most a quarter: the
   triangle inequality rules out all other pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.components import components
from tillstream.llm.memory import free_at_once, give_back
from tillstream.llm.storage import stored, table, with_row_keys
from tillstream.llm.word_hashes import WordHasher, run_hashes

SHINGLE_WORDS = 5
LIKE_PERCENT = 75
# Shingles of a part, which one task compares in as many bands as follow, and shingles sent together.
PART_SHINGLES = 8_000_000
BANDS = 8
CHUNK_SHINGLES = 1_000_000


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text with fewer words than a shingle has one shingle, of all its words; a
    text without words has none.
    """
    for words in WordHasher(lower=True)((text or "").encode() for text in texts):
        if len(words):
            yield np.unique(run_hashes(words, min(len(words), SHINGLE_WORDS)))
        else:
            yield words


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    free_at_once()
    for batch in batches:
        for at in range(0, len(batch), 1024):
            rows = batch.slice(at, 1024)
            yield rows, shingle_sets(rows["text"].to_pylist())
        give_back()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each set and a 128-bit sum that is equal for equal sets."""
    for rows, sets in _texts(batches):
        sizes, sums = [], []
        for hashes in sets:
            sizes.append(len(hashes))
            spread = hashes * (hashes >> np.uint64(7) | np.uint64(1))
            sums.append(hashes.sum(dtype="u8").tobytes() + spread.sum(dtype="u8").tobytes())
        yield pa.record_batch({
            "doc_id": rows["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "content": pa.array(sums, pa.binary()),
        })


def lacking(size: Column | np.ndarray, percent: int = LIKE_PERCENT):
    """Shingles of a set of this size that a similar set may lack, at most."""
    return (size * (100 - percent)) // 100 if isinstance(size, int) else F.floor(size * (100 - percent) / 100)


def _window(size: int) -> int:
    """Shingles of a set, by smallest hash, that are looked up elsewhere."""
    return lacking(size) + max(1, -(-lacking(size) // 2))


def _packed(n_parts: int):
    """Look up windows: send shingles to the parts of the hash range, packed per part.

    A shingle that several texts of the chunk share is known to be shared; it is
    sent once, without an owner, so a very common one costs a row per chunk.
    """

    def chunk(owners: list, windows: list) -> pa.RecordBatch:
        hashes = np.concatenate(windows)
        owner = np.repeat(np.array(owners, "i8"), [len(w) for w in windows])
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        again = np.concatenate([~first[1:], [False]]) | ~first
        known, counts = np.unique(owner[order[again]], return_counts=True)
        alone = np.zeros(len(hashes), bool)
        alone[order[~again]] = True
        common = ranked[again & first]
        sent, sender = np.concatenate([hashes[alone], common]), np.concatenate([owner[alone], np.full(len(common), -1)])
        part = ((sent >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype("i4")
        by_part = np.argsort(part, kind="stable")
        sent, sender, part = sent[by_part], sender[by_part], part[by_part]
        rows = []
        edges = np.searchsorted(part, np.arange(n_parts + 1))
        for n in np.flatnonzero(np.diff(edges)):
            a, b = edges[n], edges[n + 1]
            starts = np.flatnonzero(np.concatenate([[True], sender[a + 1 : b] != sender[a : b - 1]]))
            lengths = np.diff(np.append(starts, b - a)).astype("i4")
            rows.append((int(n), sent[a:b].tobytes(), sender[a:b][starts].tobytes(), lengths.tobytes()))
        if len(known):
            rows.append((int(known[0] % n_parts), None, known.tobytes(), counts.astype("i4").tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), kind) for c, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3), strict=True)],
            ["part", "hashes", "owners", "lengths"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, windows, held = [], [], 0
        for rows, sets in _texts(batches):
            for doc_id, hashes in zip(rows["doc_id"].to_pylist(), sets, strict=True):
                if len(hashes):
                    owners.append(doc_id)
                    windows.append(hashes[: _window(len(hashes))].copy())
                    held += len(windows[-1])
            if held > CHUNK_SHINGLES:
                packed = chunk(owners, windows)
                owners, windows, held = [], [], 0
                give_back()
                yield packed
        if owners:
            yield chunk(owners, windows)
        give_back()

    return pack


def _count_shared(part: pd.DataFrame) -> pd.DataFrame:
    """Per text: how many of its shingles in this part occur in another text too."""
    known = part.hashes.isna()
    found = [pd.DataFrame({"doc_id": np.frombuffer(o, "i8"), "shared": np.frombuffer(n, "i4").astype("i8")})
             for o, n in zip(part.owners[known], part.lengths[known], strict=True)]
    rows = part[~known]
    sent = [
        (np.frombuffer(h, "u8"), np.frombuffer(o, "i8"), np.frombuffer(n, "i4"))
        for h, o, n in zip(rows.hashes, rows.owners, rows.lengths, strict=True)
    ]
    for band in range(BANDS if sent else 0):
        inside = [(hashes & np.uint64(BANDS - 1)) == band for hashes, _, _ in sent]
        hashes = np.concatenate([h[i] for (h, _, _), i in zip(sent, inside, strict=True)])
        owner = np.concatenate([np.repeat(o, n)[i] for (_, o, n), i in zip(sent, inside, strict=True)])
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        # A shingle without an owner was shared within its chunk already.
        owners = owner[order[shared[: len(order)]]]
        doc_id, counts = np.unique(owners[owners >= 0], return_counts=True)
        found.append(pd.DataFrame({"doc_id": doc_id, "shared": counts}))
    give_back()
    return pd.concat(found).groupby("doc_id", as_index=False).sum()


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, sets in _texts(batches):
        yield pa.record_batch({
            "doc_id": rows["doc_id"], "shingles": pa.array([s.view("i8") for s in sets], pa.list_(pa.int64())),
        })


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the Jaccard distance of each pair ``(a, b)`` and whether the two are similar."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b") - both).alias("either"))
        .select("a", "b", (1 - F.col("both") / F.col("either")).alias("distance"),
                (100 * F.col("both") >= LIKE_PERCENT * F.col("either")).alias("linked"))
    )


def similar_links(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the same documents as all pairs of similar sets do.

    ``sets`` has unique ``doc_id`` and ``shingles``, an array without repeats,
    different for each row.
    """
    entries = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = entries.groupBy("shingle").count().where("count > 1")
    # Rarest first; shingles of one document only come before all others and open no region.
    region = F.struct("count", "shingle")
    ranked = entries.join(shared, "shingle").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(region)).alias("regions"))
    own = F.col("size") - F.size("regions")
    wanted = (lacking(F.col("size")) + 1 - own).cast("int")
    # A document whose shingles are common in the corpus lies in the middle of its copies.
    centrality = F.aggregate("regions", F.lit(0).cast("double"), lambda sum_, r: sum_ + r["count"]) / F.col("size")
    # The measures come before the explode, which would otherwise repeat them for each region.
    measured = ranked.where(wanted > 0).select(
        "doc_id", (F.col("size") - own).alias("known"), "size", centrality.alias("centrality"),
        F.slice("regions", F.lit(1), wanted).alias("rarest"),
    )
    members = stored(
        measured.select("doc_id", "size", "known", "centrality", F.posexplode("rarest").alias("at", "region"))
        .select("doc_id", "size", (F.col("known") - F.col("at")).alias("left"), "centrality",
                F.col("region.shingle").alias("shingle")),
        "region-members",
    )
    pivots = members.groupBy("shingle").agg(
        F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("pivot"), F.count("*").alias("n")
    ).where("n > 1")
    placed = stored(members.join(pivots.select("shingle", "pivot"), "shingle"), "placed-members")
    to_pivot = placed.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    distances = stored(_compared(to_pivot, sets), "pivot-distances")
    links = distances.where("linked").select("a", "b")
    joined = components(links)
    # What the pivots have not settled: members of one region in different components.
    known = placed.join(
        distances.select(F.col("a").alias("doc_id"), F.col("b").alias("pivot"), "distance"), ["doc_id", "pivot"], "left"
    ).join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "shingle", "doc_id", "size", "left", F.coalesce("distance", F.lit(0.0)).alias("distance"),
        F.coalesce("component", "doc_id").alias("component"), (F.col("doc_id") == F.col("pivot")).alias("is_pivot"),
    )
    open_regions = known.groupBy("shingle").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n")
    ).where("least <> most and n > 2").select("shingle")
    rest = stored(known.where("not is_pivot").join(open_regions, "shingle", "left_semi"), "open-regions")
    other = rest.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "size", "left", "distance", "component")])
    within = (100 - LIKE_PERCENT) / 100 + 1e-9
    # In the first region where two documents meet they have no rarer shingle in
    # common, so at most those left in either one's order from there on.
    most_common = F.least("left", "left_b")
    pairs = rest.join(other, "shingle").where(
        (F.col("doc_id") < F.col("doc_id_b")) & (F.col("component") != F.col("component_b"))
        & (F.abs(F.col("distance") - F.col("distance_b")) <= within)
        & (100 * most_common >= LIKE_PERCENT * (F.col("size") + F.col("size_b") - most_common))
    ).select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    return links.unionByName(_compared(pairs, sets).where("linked").select("a", "b"))


def near_copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of distinct shingles and the smallest id it is linked to, itself included.

    Columns: the id column, ``n_shingles``, ``component_id``.  Ids are integers;
    rows that repeat an id count once, and rows without one are left out.  Null texts and texts without words have
    no shingles and are linked with nothing.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    found = stored(
        texts.mapInArrow(_summaries, "doc_id long, n_shingles long, content binary").dropDuplicates(["doc_id"]), "shingle-sets"
    )
    same = found.where("n_shingles > 0").groupBy("n_shingles", "content").agg(F.min("doc_id").alias("first_id"))
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    n_parts = 1 + total // PART_SHINGLES
    shared = (
        texts.mapInArrow(_packed(n_parts), "part int, hashes binary, owners binary, lengths binary")
        .groupBy("part").applyInPandas(_count_shared, "doc_id long, shared long")
        .groupBy("doc_id").agg(F.sum("shared").alias("shared"))
    )
    lack = lacking(F.col("n_shingles"))
    candidates = stored(
        found.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").join(shared, "doc_id")
        .where(F.col("shared") >= F.greatest(F.lit(1), F.ceil(lack / 2))).select("doc_id"),
        "join-candidates",
    )
    sets = stored(
        texts.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .mapInArrow(_full_sets, "doc_id long, shingles array<long>"),
        "candidate-sets",
    )
    groups = components(similar_links(sets)).select(F.col("node").alias("first_id"), "component")
    firsts = found.where("n_shingles > 0").join(same, ["n_shingles", "content"]).select("doc_id", "first_id")
    return (
        found.join(firsts, "doc_id", "left").join(groups, "first_id", "left")
        .select(F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near copies, the one with the smallest id.

    A row without an id stays only if none of its group has one.  Texts that are not
    alike all stay, also if their ids are null or the same.
    """
    rows, row = with_row_keys(documents)
    groups = near_copy_groups(rows, row, text_col).select(F.col(row).alias("at"), "component_id")
    ids = rows.select(F.col(row).alias("at"), F.col(id_col).alias("id"))
    kept = groups.join(ids, "at").groupBy("component_id").agg(
        F.min_by("at", F.struct(F.col("id").isNull(), "id", "at")).alias(row)
    )
    return rows.join(kept.select(row), row, "left_semi").select(*documents.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every row of ``documents``: five-word shingles, similarity 0.75 or more."""
    return near_copy_groups(table(spark, folder, "documents"))
