"""Mix sources to target weights over a tree of domains, languages and sources.

The token budget is handed down level by level.  At each node the children
share it in proportion to their weights; a child that cannot use its share (its
tokens times the allowed epochs are fewer) takes what it can, and the rest goes
to its siblings.  Only when a whole branch runs short does its parent's level
see the shortage.  Each leaf then reads its documents in seeded random order,
whole epochs first and then a prefix that fits the tokens left.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.storage import stored, table, unused_name

# Shuffle order is cut into this many slots per leaf; only the slot in which the
# prefix ends is ordered document by document.
SLOT_BITS = 14


def word_count(text: Column) -> Column:
    """Number of white-space separated words, the token count used for budgets."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def leaf_shares(
    leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[tuple, float]
) -> DataFrame:
    """Split ``budget`` tokens over the leaves, one row per leaf.

    ``leaves`` has the level columns and ``room``, the most tokens a leaf can
    give.  ``weights`` maps a path such as ``("web", "en")`` to its weight
    among its siblings; a node that is not listed weighs 1.  Adds ``share``.
    """
    listed = F.create_map(*[F.lit(x) for path, w in weights.items() for x in ("\x1f".join(path), float(w))])
    shares = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        weight = F.coalesce(F.try_element_at(listed, F.concat_ws("\x1f", *path)), F.lit(1.0)) if weights else F.lit(1.0)
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        nodes = nodes.join(shares, parent) if shares is not None else nodes.withColumn("pot", F.lit(float(budget)))
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        by_need = siblings.orderBy(F.try_divide("room", "weight").asc_nulls_last(), *path)
        used = F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        # Children are filled in order of room per weight; the level at which the
        # remaining ones all fit is the highest of the levels met on the way.
        nodes = nodes.withColumn("level", F.try_divide(F.col("pot") - used, open_weight))
        level = F.coalesce(F.max("level").over(siblings), F.lit(0.0))
        shares = nodes.select(*path, F.least(F.col("room"), F.col("weight") * level).alias("pot"))
    return shares.withColumnRenamed("pot", "share")


def mixing_plan(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float],
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How often each document is read: ``(id, levels..., n_tokens, copies)``, one row per id.

    ``levels`` names the tree's levels from the top and says how a document
    falls into them; a null level value counts as an empty one.  The budget is
    ``budget_share`` of all tokens.  A leaf takes documents in seeded order up
    to its share; the one at which the share ends is taken if at least half of
    it fits.  Rows with the same id count as one document; an empty table gives
    no rows.
    """
    names = list(levels)
    counted = stored(
        documents.select(
            F.col(id_col).alias("id"),
            *[F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in levels.items()],
            word_count(F.col(text_col)).alias("n_tokens"),
        ).dropDuplicates(["id"]),
        "token-counts",
    )
    leaves = counted.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    leaves = leaves.withColumn("room", (F.col("tokens") * max_epochs).cast("double"))
    total = counted.agg(F.sum("n_tokens")).first()[0] or 0
    shares = leaf_shares(leaves, names, total * budget_share, weights)
    epochs = F.coalesce(F.floor(F.try_divide("share", "tokens")), F.lit(0))
    plan = stored(
        leaves.join(shares, names)
        .withColumn("epochs", F.least(epochs, F.lit(max_epochs)).cast("int"))
        .select(*names, "epochs", (F.col("share") - F.col("epochs") * F.col("tokens")).alias("rest")),
        "leaf-plan",
    )
    order = F.xxhash64(F.lit(seed), "epochs", "id")
    placed = counted.join(plan, names).withColumn("order", order).withColumn(
        "slot", F.shiftrightunsigned("order", 64 - SLOT_BITS)
    )
    running = Window.partitionBy(*names).orderBy("slot")
    slots = (
        placed.groupBy(*names, "slot").agg(F.sum("n_tokens").alias("in_slot"), F.first("rest").alias("rest"))
        .withColumn("through", F.sum("in_slot").over(running))
    )
    # The first slot that no longer fits as a whole; slots before it do.
    cuts = stored(
        slots.where("through > rest").groupBy(*names).agg(
            F.min("slot").alias("cut"), F.min_by(F.col("through") - F.col("in_slot"), "slot").alias("before")
        ),
        "leaf-cuts",
    )
    placed = placed.join(cuts, names, "left")
    whole = placed.where("cut is null or slot <> cut").withColumn(
        "last", F.col("cut").isNull() | (F.col("slot") < F.col("cut"))
    )
    in_order = Window.partitionBy(*names).orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("n_tokens").over(in_order) - F.col("n_tokens") / 2
    edge = placed.where("slot = cut").withColumn("last", middle <= F.col("rest"))
    # After the last whole epoch that is allowed there is no further one to start.
    copies = F.col("epochs") + (F.col("last") & (F.col("epochs") < max_epochs)).cast("int")
    return whole.unionByName(edge).select(
        F.col("id").alias(id_col), *names, "n_tokens", copies.alias("copies")
    )


def mix(documents: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as often as the plan says, with their columns unchanged."""
    epochs = unused_name(documents, "epochs")
    times = plan.where("copies > 0").select(id_col, F.sequence(F.lit(1), "copies").alias(epochs))
    repeated = documents.join(times, id_col).withColumn(epochs, F.explode(epochs))
    return repeated.select(*documents.columns)


# Sources crawled from the open web; all others count as curated.
CRAWLED = ("src0", "src1", "src2", "src3", "src4")


def document_tree() -> dict[str, Column]:
    """Levels of the document tree: domain, language, source."""
    return {
        "domain": F.when(F.col("source").isin(*CRAWLED), "crawled").otherwise("curated"),
        "language": F.col("lang"),
        "origin": F.col("source"),
    }


# Curated text counts double; within a domain English has half of the tokens'
# weight and the other languages share the rest.
WEIGHTS = {
    ("crawled",): 1, ("curated",): 2,
    **{(domain, "en"): 3 for domain in ("crawled", "curated")},
}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Reading plan for ``documents``: 80 % of all words, curated sources up to three times over."""
    return mixing_plan(
        table(spark, folder, "documents"), document_tree(), WEIGHTS, budget_share=0.8, max_epochs=3, seed=17
    )
