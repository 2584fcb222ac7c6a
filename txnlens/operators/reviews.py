"""Analyst reviews: standing decisions, orphans, analyst agreement and the open work queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.operators.rank import quantile_columns
from txnlens.operators.scoring import risk_score


def normalise_action(c):
    return F.lower(F.trim(c))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Exact repeats (same review_id) counted once."""
    return reviews.dropDuplicates(["review_id"])


def kept_reviews(reviews: DataFrame, txns: DataFrame) -> DataFrame:
    """Reviews with an action, of known transactions, action trimmed and lower-cased, joined with the
    transaction's label and time (the distinct log shuffles once on transaction_id)."""
    known = txns.select("transaction_id", "is_fraud", F.col("timestamp").alias("txn_timestamp")).dropDuplicates(["transaction_id"])
    r = distinct_reviews(reviews).where(F.col("action").isNotNull()).withColumn("action", normalise_action(F.col("action")))
    return r.join(known, "transaction_id")


def latest_decisions(kept: DataFrame) -> DataFrame:
    """Latest review per transaction (ties: larger review_id) and the number of reviews."""
    latest = F.max_by(F.struct("review_id", "action", "analyst", "reviewed_at"), F.struct("reviewed_at", "review_id"))
    per = kept.groupBy("transaction_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("n_reviews"),
                                             F.first("is_fraud").alias("is_fraud"))
    return per.select("transaction_id", "l.review_id", "l.action", "l.analyst", "l.reviewed_at", "n_reviews", "is_fraud")


def review_latest_action(reviews: DataFrame, txns: DataFrame) -> DataFrame:
    return latest_decisions(kept_reviews(reviews, txns))


def review_orphans(reviews: DataFrame, txns: DataFrame) -> DataFrame:
    ids = txns.select("transaction_id")
    return distinct_reviews(reviews).join(ids, "transaction_id", "left_anti").select(
        "review_id", "transaction_id", "action", "analyst", "reviewed_at")


def analyst_accuracy(reviews: DataFrame, txns: DataFrame) -> DataFrame:
    kept = kept_reviews(reviews, txns)
    block, fraud = F.col("action") == "block", F.col("is_fraud")
    per = kept.groupBy("analyst").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(block).alias("n_block"),
        F.count_if(F.col("action") == "verify").alias("n_verify"), F.count_if(F.col("action") == "approve").alias("n_approve"),
        F.count_if(block & fraud).alias("_bf"), F.count_if(fraud).alias("_f"))
    delay = kept.select("analyst", ((F.unix_micros("reviewed_at") - F.unix_micros("txn_timestamp")) / 3.6e9).alias("d"))
    med = quantile_columns(delay, ["analyst"], "d", {"median_delay_hours": 0.5}).drop("n")
    return per.join(med, "analyst", "left").select(
        "analyst", "n_reviews", "n_block", "n_verify", "n_approve",
        F.when(F.col("n_block") > 0, F.col("_bf") / F.col("n_block")).alias("block_precision"),
        F.when(F.col("_f") > 0, F.col("_bf") * 100.0 / F.col("_f")).alias("fraud_blocked_pct"),
        "median_delay_hours").orderBy("analyst")


def unreviewed_high_risk(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """HIGH-tier transactions without any review that carries an action."""
    reviewed = reviews.where(F.col("action").isNotNull()).select("transaction_id")
    high = risk_score(txns, keep=("timestamp", "sender_account", "amount")).where(F.col("tier") == "HIGH")
    return high.join(reviewed, "transaction_id", "left_anti").select(
        "transaction_id", "timestamp", "sender_account", "amount", "score")
