"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, may_learn: Column, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents, picked by the hash of their ids.

    Rows with a NULL id or label, or ids that ``may_learn`` excludes, teach
    nothing.  The picked labels are few by construction, so they are sent to
    the documents and no text is shuffled.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & may_learn)
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
