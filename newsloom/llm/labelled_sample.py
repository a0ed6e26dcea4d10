"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows_per_label: int
) -> DataFrame:
    """Up to ``rows_per_label`` texts labelled 0 and as many labelled 1, as ``(text, label)``.

    The choice follows a hash of the id, so it is the same on every run. Rows with another
    or no label, or without an id, are left out; of a repeated id one row is used.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.min(label_col).cast("int").alias("label"))
    known = known.join(docs.select(id_col).distinct(), id_col, "left_semi")
    order = F.xxhash64(F.col(id_col), F.lit("sample"))
    picked = [known.where(F.col("label") == k).orderBy(order, id_col).limit(rows_per_label) for k in (0, 1)]
    few = F.broadcast(picked[0].union(picked[1]))
    return docs.select(id_col, text_col).join(few, id_col).dropDuplicates([id_col]).select(F.col(text_col).alias("text"), "label")
