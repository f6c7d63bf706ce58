"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: Column, parts: int) -> Column:
    """The part (0 to parts - 1) to which a key belongs: the same in every run and table."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, columns: list[str]) -> DataFrame:
    """Columns of documents with a 0/1 label (as ``target``), at most ``per_class`` labels of each class.

    The labels with the smallest hashed ids are taken, so a table always gives the same sample.  Labels without id
    or value, and labels of no document, are left out.  The sample is small enough to broadcast, whatever the tables hold.
    """
    known = labels.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("target"))
    chosen = [
        known.filter(F.col("_labelled").isNotNull() & (F.col("target") == value))
        .orderBy(F.xxhash64("_labelled"), "_labelled")
        .limit(per_class)
        for value in (0, 1)
    ]
    chosen = F.broadcast(reduce(DataFrame.unionByName, chosen))
    return docs.join(chosen, docs["doc_id"] == chosen["_labelled"]).select(*[docs[c] for c in columns], chosen["target"])


def odds_correction(labels: DataFrame, label: str, per_class: int) -> float:
    """How many times likelier the label 1 is among all labels than in the sample of at most ``per_class`` of each."""
    known = labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col(label).cast("int").alias("target")).count()
    count = {row["target"]: row["count"] for row in known.filter(F.col("target").isin(0, 1)).collect()}
    zero, one = count.get(0, 0), count.get(1, 0)
    return (one / min(one, per_class)) / (zero / min(zero, per_class)) if zero and one else 1.0
