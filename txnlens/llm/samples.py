"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(modulus: int) -> Column:
    """The fold of a document: CRC-32 of its doc_id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                   per_class: int) -> tuple[list[str], list[int]]:
    """Whole texts and labels of up to ``per_class`` documents of each class (0 and 1), drawn in hash order of doc_id
    among the labelled rows that ``usable`` admits. The sample goes to the driver, so its size is bounded by
    ``per_class``; labels that are null or not 0 or 1, and labels without a document, are left out."""
    rows = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).filter(usable)
    parts = [rows.filter(F.col("label") == k).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for k in (0, 1)]
    chosen = parts[0].unionAll(parts[1])
    found = (documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "text", "label").toArrow().sort_by("doc_id"))
    return [t or "" for t in found["text"].to_pylist()], found["label"].to_pylist()
