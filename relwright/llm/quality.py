"""Text quality, from averaged vectors of hashed words, word pairs and character n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.llm.subwords import Model, Subwords, is_held_out, score_texts, train
from relwright.sources.tables import read_table

#: Low, so that only texts that are clearly bad are given up.
THRESHOLD = 0.3


def train_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to ``labels`` (doc_id, quality 0 or 1) of the documents that are not held out.

    Letter case counts, as shouting is a mark of bad texts.
    """
    return train(docs, labels, "quality", Subwords((2, 3, 4), lower=False, word_grams=True))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good, and whether it was kept from training."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), score_texts(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
