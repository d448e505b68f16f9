"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)`` and
returns the documents it keeps, with their columns; the last returns token ids.
``run`` applies them to the folder's ``documents`` and writes every stage's result, so
that a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import byte_pairs, exact_dedup, jaccard_join, quality_classifier, source_mixing
from tillstream.llm.storage import stored, table, unused_name


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it is fitted on the folder's ``labels``."""
    model = quality_classifier.fit_on_labels(docs, table(spark, folder, "labels"))
    score = unused_name(docs, "score")
    scored = quality_classifier.score(docs, model, score_col=score)
    return scored.where(F.col(score) >= quality_classifier.KEEP_FROM).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return jaccard_join.drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights; nothing is read twice, so no copies come back.

    Documents are told apart by id and text, as ids can be null or repeated.
    """
    key = unused_name(docs, "key")
    keyed = docs.withColumn(key, F.concat_ws(" ", "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)))
    plan = source_mixing.mixing_plan(
        keyed, source_mixing.document_tree(), source_mixing.WEIGHTS, budget_share=0.9, max_epochs=1, seed=17, id_col=key
    )
    return source_mixing.mix(keyed, plan, key).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.encode(docs, ranks)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", different_documents),
    ("source mixing", mixed_documents),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, folder), f"corpus-stage-{number}")
    return docs
