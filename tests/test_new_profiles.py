"""Laws of the queries that no SQL states: filled means, counts that add up, and features without look-ahead."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from txnlens import jobs


def test_filled_features_keep_their_mean(spark, sf0001):
    filled = jobs.mean_impute(spark, sf0001)
    assert filled.where("amount is null or isnan(amount) or abs(amount) = double('inf')").isEmpty()
    values = spark.read.parquet(os.path.join(sf0001, "txn_log.parquet")).dropDuplicates(["transaction_id"])
    mean = values.where("not isnan(amount) and abs(amount) < double('inf')").agg(F.avg("amount")).first()[0]
    assert filled.agg(F.avg("amount")).first()[0] == pytest.approx(mean)


def test_counts_agree_with_their_tables(spark, sf0001):
    count = jobs.significant_test_count(spark, sf0001).first()
    assert count.n_significant == jobs.significant_tests(spark, sf0001).count() <= count.n_tests
    counts = {r.priority: r.n for r in jobs.recommendation_counts(spark, sf0001).collect()}
    assert len(counts) == 4 and sum(counts.values()) == jobs.recommendations(spark, sf0001).count()


def test_training_rows_do_not_depend_on_the_test_period(spark, sf0001, tmp_path):
    before = jobs.fit_scope_train_features(spark, sf0001)
    log = spark.read.parquet(os.path.join(sf0001, "txn_log.parquet"))
    late = before.where("split = 'test'").select("transaction_id", F.lit(True).alias("late"))
    changed = log.join(late, "transaction_id", "left").withColumns({
        "amount": F.when(F.col("late"), F.lit(1e6)).otherwise(F.col("amount")),
        "location": F.when(F.col("late"), F.lit("Aaa")).otherwise(F.col("location"))}).select(log.columns)
    changed.write.parquet(f"{tmp_path}/txn_log.parquet")
    after = jobs.fit_scope_train_features(spark, str(tmp_path))
    train = [df.where("split = 'train'") for df in (before, after)]
    assert train[0].count() > 0 and train[0].exceptAll(train[1]).isEmpty() and train[1].exceptAll(train[0]).isEmpty()
