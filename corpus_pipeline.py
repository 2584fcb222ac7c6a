"""Turns raw documents into training data: toxic documents, near duplicates, repeated passages and benchmark leaks are
removed, and what is left is encoded into vocabulary pieces.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before has kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import decontaminate, jaccard, pieces, suffixes, toxicity
from txnlens.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the pattern grammar, trained on the labelled ones, finds toxic go. Null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), F.lit(True))
    return toxicity.without_toxic(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more the one with the smallest doc_id stays. Documents without
    words have no links and stay."""
    gone = jaccard.similar_documents(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of 50 bytes or more that an earlier document has too are cut out of the later texts."""
    return suffixes.remove_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go. Null and empty texts stay."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id and vocabulary pieces of each text. Null and empty texts have none."""
    return pieces.encode_documents(docs, pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to a new folder of the shared storage and read again,
    so that a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
