"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_remainder(key: Column, parts: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``parts``."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int
) -> list[tuple[int, bytes]]:
    """At most ``per_class`` labelled texts of each class, chosen by hash of the key.

    ``learn`` says, over ``labels``, which rows may be learnt from. Rows without
    a label or a document don't count. The choice doesn't depend on row order.
    """
    marked = labels.filter(learn & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = (
            marked.filter(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # The chosen keys are bounded by per_class, so they are safe to broadcast.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["text"])))
    return [(r["label"], bytes(r["text"])) for r in rows]
