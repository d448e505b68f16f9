"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed size.  The distinct blocks are sorted
and numbered, so each block has one integer name and equal blocks share it.
Adjacent names are then paired and the distinct pairs sorted and numbered in
turn, until every document has a single integer: its identity.  Two documents
have the same identity exactly when their texts are equal.

Block texts are shuffled once, after equal blocks within a task are merged, so
a text with very many copies crosses the network once per task and not once
per copy.  Names travel back to the documents by the blocks' SHA-256; the sorted
blocks prove for the data at hand that no two of them share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.storage import stored, table, with_row_keys

BLOCK_CHARS = 65536


def text_blocks(text: Column, block_chars: int) -> Column:
    """The text cut into blocks of ``block_chars`` code points; an empty text is one empty block."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(F.octet_length(text) <= block_chars, F.array(text)).otherwise(cut)


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Number distinct rows by sorted position within their partition.

    The rows of a partition are unique and sorted, so a task that runs again
    gives the same numbers.
    """
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def text_identities(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row ``(id, name)`` per document id; names are equal exactly when texts are equal.

    A null text counts as empty.  Rows repeated in full count as one document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blocks = documents.select(
        F.col(id_col).alias("id"), F.posexplode(text_blocks(text, block_chars)).alias("at", "block")
    )
    names = stored(
        _numbered(blocks.select("block").distinct(), "block").select(
            F.sha2("block", 256).alias("digest"), "name"
        ),
        "block-names",
    )
    if not names.groupBy("digest").count().where("count > 1").isEmpty():
        raise RuntimeError("two different text blocks share a SHA-256 digest")
    named = stored(
        blocks.select("id", "at", F.sha2("block", 256).alias("digest"))
        .join(names, "digest")
        .select("id", "at", "name"),
        "named-blocks",
    )
    while named.agg(F.max("at")).first()[0]:
        half = F.col("at") % 2
        pairs = stored(
            named.groupBy("id", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
                F.max(F.when(half == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right"),
            ),
            "name-pairs",
        )
        pair_names = stored(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        named = stored(pairs.join(pair_names, ["left", "right"]).select("id", "at", "name"), "named-pairs")
    return named.select("id", "name").distinct()


def copy_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Per document id: the id of its group's row that stays, the group's size, and whether it stays.

    Of equal texts the largest id stays.  Columns: the id column, ``keep_id``,
    ``group_size``, ``kept``.  An empty table gives no rows.
    """
    identities = text_identities(documents, id_col, text_col, block_chars)
    groups = identities.groupBy("name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return identities.join(groups, "name").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept")
    )


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: one row per distinct text, all columns as they were.

    Of equal texts the row with the largest id stays, one without an id only if none has one.
    Different texts all stay, also if their ids are null or the same.
    """
    rows, row = with_row_keys(documents)
    identities = text_identities(rows, row, text_col).select(F.col("id").alias("at"), "name")
    ids = rows.select(F.col(row).alias("at"), F.col(id_col).alias("id"))
    kept = identities.join(ids, "at").groupBy("name").agg(F.max_by("at", F.struct("id", "at")).alias(row))
    return rows.join(kept.select(row), row, "left_semi").select(*documents.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy report over ``documents``: which row of equal texts stays, with each text's SHA-256."""
    documents = table(spark, folder, "documents")
    digests = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return copy_groups(documents).join(digests, "doc_id")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
