"""What dormant accounts do once they wake up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.operators.accounts import DAY_MICROS
from txnlens.operators.rank import ordered_lag, ordered_prefix
from txnlens.sources.tables import is_finite

BILLION = 1_000_000_000
SUMS = ["n", "whole", "billionths", "fraud", "receivers"]


def dormancy_reactivations(txns: DataFrame, least_gap: float = 180.0, days: int = 30) -> DataFrame:
    """One row per transaction that ends a gap of ``least_gap`` days or more: what its sender did from then on, for
    ``days`` days. Amounts count to a billionth; those that are missing or not finite count as 0.

    A transaction at time t belongs to all windows that begin in [t - days, t]. So it adds itself to a running sum at the
    first of these times and takes itself off after the last. One sort by sender and time then gives every window its
    sums, however many transactions and reactivations a sender has. For receivers, a payment only covers the beginnings
    that the sender's previous payment to the same receiver doesn't cover, so each receiver counts once."""
    span = days * DAY_MICROS
    amount = F.when(is_finite(F.col("amount")), F.col("amount")).otherwise(0.0)
    rows = txns.select("transaction_id", "sender_account", "receiver_account", "is_fraud", "time_since_last_transaction",
                       F.unix_micros("timestamp").alias("t"), F.floor(amount).cast("long").alias("whole"),
                       F.round((amount - F.floor(amount)) * BILLION).cast("long").alias("billionths"))
    none = F.lit(0).cast("long")
    activity = rows.groupBy("sender_account", "t").agg(
        F.count(F.lit(1)).alias("n"), F.sum("whole").alias("whole"), F.sum("billionths").alias("billionths"),
        F.count_if("is_fraud").alias("fraud")).select("*", none.alias("receivers"), (F.col("t") - span).alias("first"))
    pair = F.concat_ws(":", F.length("sender_account"), "sender_account", "receiver_account")
    paid = rows.where("receiver_account is not null").select("sender_account", pair.alias("pair"), "t").distinct()
    paid = ordered_lag(paid, [F.col("pair"), F.col("t")], "pair", ["t"]).select(
        "sender_account", "t", *[none.alias(c) for c in SUMS[:-1]], F.lit(1).cast("long").alias("receivers"),
        F.greatest(F.col("t") - span, F.col("prev_t") + 1).alias("first"))
    changes = activity.unionByName(paid).select("sender_account", F.inline(F.array(
        F.struct(F.col("first").alias("at"), *[F.col(c) for c in SUMS]),
        F.struct((F.col("t") + 1).alias("at"), *[(-F.col(c)).alias(c) for c in SUMS]))))
    changes = changes.groupBy("sender_account", "at").agg(*[F.sum(c).alias(c) for c in SUMS])
    gap = F.col("time_since_last_transaction")
    woken = rows.where(is_finite(gap) & (gap >= least_gap)).select(
        "sender_account", F.col("t").alias("at"), *[none.alias(c) for c in SUMS], "transaction_id", gap.cast("double").alias("dormant_days"))
    both = changes.withColumns({"transaction_id": F.lit(None).cast("string"), "dormant_days": F.lit(None).cast("double")}).unionByName(woken)
    # Changes have no transaction_id and come first, so a window includes what happens at its very beginning.
    sums = ordered_prefix(both, [F.col("sender_account"), F.col("at"), F.col("transaction_id").asc_nulls_first()], SUMS)
    return sums.where("transaction_id is not null").select(
        "transaction_id", "sender_account", F.timestamp_micros("at").alias("timestamp"), "dormant_days", F.col("n_before").alias("n_tx"),
        (F.col("whole_before") + F.col("billionths_before") / BILLION).alias("total_amount"),
        F.col("fraud_before").alias("n_fraud"), F.col("receivers_before").alias("n_receivers"))
