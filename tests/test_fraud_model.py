"""Saved feature state on new rows, and a fraud model judged on later rows."""

import math

import pytest

from txnlens.operators import features
from txnlens import jobs
from txnlens.operators import features as encodings
from txnlens.sources.tables import distinct_transactions, read_transactions


@pytest.fixture(scope="module")
def log(spark, sf0001):
    return distinct_transactions(read_transactions(spark, sf0001)).persist()


@pytest.fixture(scope="module")
def features(spark, sf0001):
    return jobs.fit_scope_train_features(spark, sf0001).persist()


def test_features_ride_along_without_joins_back(spark, monkeypatch):
    """Few distinct identifiers: a transaction's features come from its own row and broadcast maps. Many: the same values."""
    rows = [(f"T{k}", f"A{k % 3}", None if k == 4 else f"B{k}", f"D{k % 4}", f"I{k // 2}") for k in range(12)]
    txns = spark.createDataFrame(rows, "transaction_id string, sender_account string, receiver_account string, device_hash string, ip_address string")
    maps = encodings.frequency_maps(txns)
    few = encodings.apply_frequency(txns, maps, keep=["ip_address"])
    assert {tuple(r) for r in few.collect()} == {(t, i, 4, 1, 3, 2) for t, _, _, _, i in rows}
    assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(encodings, "BROADCAST_MAP_ROWS", 3)
    many = encodings.apply_frequency(txns, maps, keep=["ip_address"])
    assert {tuple(r) for r in many.collect()} == {tuple(r) for r in few.collect()}
