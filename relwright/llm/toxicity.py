"""Toxicity of whole texts, from averaged subword vectors.

Insults are recognised by the character n-grams they share with labelled ones, so
inflected and misspelt forms that no labelled text holds are found too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.llm.subwords import Model, Subwords, is_held_out, score_texts, train
from relwright.sources.tables import read_table

THRESHOLD = 0.5


def train_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to ``labels`` (doc_id, toxic 0 or 1) of the documents that are not held out."""
    return train(docs, labels, "toxic", Subwords())


def remove_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, unchanged; null and empty texts stay."""
    return docs.filter((F.coalesce(F.length("text"), F.lit(0)) == 0) | (score_texts(docs, model) < threshold))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, and whether it was kept from training."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), score_texts(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
