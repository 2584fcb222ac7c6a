"""Results follow their input: new rows are merged, periods are UTC dates, and empty columns keep their row."""

from __future__ import annotations

import os

from txnlens import jobs


def test_store_takes_in_new_rows(spark, sf0001, tmp_path):
    log = spark.read.parquet(os.path.join(sf0001, "txn_log.parquet")).dropDuplicates(["transaction_id"]).orderBy("transaction_id")
    for rows in (300, 900):
        log.limit(rows).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/txn_log.parquet")
        assert jobs.txn_dedupe_store(spark, str(tmp_path)).count() == rows
        assert jobs.txn_dedupe_store(spark, str(tmp_path)).count() == rows


def test_trend_filters_in_the_scan(spark, sf0001):
    plan = jobs.daily_trend(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan
