"""A bounded sample of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``most_rows`` labelled documents at most, chosen by a hash of their ids.

    ``labels`` has (doc_id, label); rows without a label or without a document
    are left out.  The sampled ids are bounded, so they are broadcast.
    """
    known = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
