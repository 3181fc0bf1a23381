"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: one in five, by its id.  A null id counts as kept."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def seeded(doc_id: str = "doc_id", seed: int = 23) -> list[Column]:
    """An order of documents that has nothing to do with their content."""
    return [F.xxhash64(F.lit(seed), F.col(doc_id)), F.col(doc_id)]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id") -> DataFrame:
    """Up to ``most`` documents with each value of a 0/1 label, none of them held out.

    Only ids are sorted; documents are then met by a join with at most
    ``2 * most`` ids.  Null labels are passed over; an id labelled both ways
    counts as 1.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(doc_id)).groupBy(doc_id).agg(F.max(label).alias("label"))
    chosen = [known.where(F.col("label") == value).orderBy(*seeded(doc_id)).limit(most) for value in (0, 1)]
    return docs.join(F.broadcast(chosen[0].union(chosen[1])), doc_id)
