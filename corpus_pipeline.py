"""Prepare documents for training: drop toxic and poor ones and near copies, redact secrets, and pack the rest.

Every stage takes the documents that the one before it kept.  Its result is written to a new folder below the one that
spark.checkpoint.dir names, and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.near_duplicates import near_duplicates
from tramline.llm.packing import pack
from tramline.llm.quality import quality_score
from tramline.llm.queries import TOXIC_FROM, quality_model, table, toxic_model
from tramline.llm.secrets import redact_secrets
from tramline.llm.toxicity import toxicity
from tramline.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the severity model, fitted to the labels, takes for clean."""
    model = toxic_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity(model, F.col("text"))["toxic"] < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model, fitted to the labels, likelier takes for good."""
    model = quality_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, F.col("text"), F.col("n_chars")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 % of its five-word shingles.

    Documents without words are in no group and stay.  Rows that repeat both doc_id and text are one document.
    """
    found = near_duplicates(docs).where("component is not null")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = found.groupBy("component").agg(F.min(own).alias("_first"))
    copies = found.join(first, "component").where(own != F.col("_first")).select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash"))
    # Columns are named by their table, since documents may have columns of these names.
    same = (F.xxhash64(docs["text"]) == copies["copy_hash"]) & docs["doc_id"].eqNullSafe(copies["copy_id"])
    return docs.join(copies, same, "left_anti").dropDuplicates(["doc_id", "text"])


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return docs.withColumn("text", redact_secrets(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences of at most 4096 tokens."""
    return pack(docs, "doc_id", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_copies),
    ("secrets", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
