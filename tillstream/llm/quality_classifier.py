"""Quality classifier: a factorisation machine over words, structure and length.

A document is a sparse vector of hashed words, of structure features (shares of
capitals, symbols and distinct words, line and word lengths, each in bands) and
of its size.  The model adds a weight per feature and a product of low-rank
factors per pair of features; the pairs are summed in linear time, as half the
difference between the square of the factors' sum and the sum of their squares.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.storage import stored, table

# Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 20_000
TRAINING_TASKS = 16
WORD_FEATURES = 1024
SHAPE_FEATURES = 256
KEEP_FROM = 0.3


def _banded(name: str, value: Column, bands: int = 20) -> Column:
    """A feature such as ``capitals=3``: the band of a share between 0 and 1."""
    band = F.floor(F.least(F.coalesce(value, F.lit(0.0)), F.lit(1.0)) * bands).cast("string")
    return F.concat(F.lit(f"{name}="), band)


def with_features(documents: DataFrame, carry: str, text_col: str = "text") -> DataFrame:
    """The column ``carry`` and the vector ``features``, made from the text alone."""
    documents = documents.select(F.col(carry).alias("carried"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    # Counting what is left without the other characters is faster than finding each one.
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    counted = documents.withColumn("_words", F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")).withColumns({
        "_size": F.length(text),
        "_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
        "_symbols": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,]+", "")),
        "_digits": F.length(F.regexp_replace(text, r"\P{N}+", "")),
        "_lines": lines,
        "_distinct": F.size(F.array_distinct("_words")),
    })
    size, words = F.col("_size"), F.size("_words")
    shape = F.array(
        _banded("capitals", F.try_divide("_capitals", size)),
        _banded("symbols", F.try_divide("_symbols", size)),
        _banded("digits", F.try_divide("_digits", size)),
        _banded("distinct", F.try_divide("_distinct", words)),
        _banded("word length", F.try_divide(size, words) / 40),
        _banded("line length", F.log2(F.try_divide(size, F.col("_lines")) + 1) / 20),
        _banded("size", F.log2(size + 1) / 20),
    )
    frame = counted.withColumn("_shape", shape)
    for step in (
        HashingTF(inputCol="_words", outputCol="_word_counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="_word_counts", outputCol="_word_shares"),
        HashingTF(inputCol="_shape", outputCol="_shape_flags", numFeatures=SHAPE_FEATURES, binary=True),
        VectorAssembler(inputCols=["_word_shares", "_shape_flags"], outputCol="features"),
    ):
        frame = step.transform(frame)
    return frame.select(F.col("carried").alias(carry), "features")


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", seed: int = 3) -> FMClassificationModel:
    """Fit the machine on the labelled rows; callers bound their number. Rows without a label are left out."""
    sample = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label")
    )
    # The classifier keeps these vectors in memory by itself.
    vectors = stored(with_features(sample, "label"), "training-vectors")
    machine = FMClassifier(factorSize=2, maxIter=60, stepSize=0.03, regParam=1e-2, seed=seed, solver="adamW")
    return machine.fit(vectors.repartition(TRAINING_TASKS))


def score(
    documents: DataFrame, model: FMClassificationModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """Adds ``score_col``, the probability of label 1; null and empty texts are scored like any other.

    A column that already has this name is replaced; all others stay as they are.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(text_col).alias("text"))
    scored = model.transform(with_features(rows, "row"))
    kept = [F.col("row")[name].alias(name) for name in documents.columns if name.lower() != score_col.lower()]
    return scored.select(*kept, vector_to_array("probability")[1].alias(score_col))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept away from training: every fifth by CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def fit_on_labels(documents: DataFrame, labels: DataFrame, seed: int = 3) -> FMClassificationModel:
    """Fit on the labelled documents that are not held out, at most ``TRAINING_ROWS`` of them.

    They are taken in seeded hash order of their ids, before any text is read.
    """
    marks = (
        labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    return fit(documents.select("doc_id", "text").join(marks, "doc_id"), seed=seed)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a machine fitted on the labels that are not held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = score(documents, fit_on_labels(documents, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
