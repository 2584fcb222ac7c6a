"""Feed typing rules, the quarantine reasons and the idempotent keyed store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnlens.sources.feed import accepted_rows, parse_feed, rejected_rows
from txnlens.sources.store import KeyedStore
from txnlens.sources.tables import FEED_SCHEMA, TXN_SCHEMA
from txnlens.session import new_output_dir


def _feed_row(i, **kw):
    # Made-up feed rows for the test; every field is text, as delivered.
    row = {f.name: "" for f in FEED_SCHEMA.fields}
    row.update(transaction_id=f"X{i:012d}", timestamp="2025-03-04T05:06:07", sender_account="ACC000000000001",
               receiver_account="ACC000000000002", amount="12.5", transaction_type="payment", merchant_category="retail",
               location="Kestrow", device_used="mobile", is_fraud="False", fraud_type="", time_since_last_transaction="1.5",
               spending_deviation_score="0.2", velocity_score="7", geo_anomaly_score="0.5", payment_channel="card",
               ip_address="10.0.0.1", device_hash="ab" * 16)
    row.update(kw)
    return tuple(row[f.name] for f in FEED_SCHEMA.fields)


def test_feed_parsing_rules(spark):
    rows = [_feed_row(1), _feed_row(2, timestamp="2025-03-04 05:06:07.123456", amount=" 1.250e+01 ", velocity_score="7.0",
                                    device_used=" MOBILE", is_fraud="1"),
            _feed_row(3, timestamp="2025-03-04T05:06Z", amount="inf", time_since_last_transaction="NA", payment_channel="N/A"),
            _feed_row(4, timestamp="04/03/2025 05:06"), _feed_row(5, amount="1,012.50"), _feed_row(6, amount="12.5d"),
            _feed_row(7, is_fraud="maybe"), _feed_row(8, is_fraud=""), _feed_row(9, spending_deviation_score="abc"),
            _feed_row(10, velocity_score="7.5"), _feed_row(11, timestamp="2025-02-30T01:00:00"), _feed_row(1)]
    parsed = parse_feed(spark.createDataFrame(rows, FEED_SCHEMA))
    ok = {r.transaction_id: r for r in accepted_rows(parsed).collect()}
    bad = {r.transaction_id: r.reason for r in rejected_rows(parsed).collect()}
    assert set(ok) == {"X000000000001", "X000000000002", "X000000000003"}
    assert bad == {"X000000000004": "bad_timestamp", "X000000000005": "bad_amount", "X000000000006": "bad_amount",
                   "X000000000007": "bad_label", "X000000000008": "bad_label", "X000000000009": "bad_number",
                   "X000000000010": "bad_number", "X000000000011": "bad_timestamp"}
    two, three = ok["X000000000002"], ok["X000000000003"]
    assert two.amount == 12.5 and two.velocity_score == 7 and two.device_used == "mobile" and two.is_fraud is True
    assert two.timestamp == dt.datetime(2025, 3, 4, 5, 6, 7, 123456)
    assert three.amount == float("inf") and three.time_since_last_transaction is None and three.payment_channel is None
    assert three.timestamp == dt.datetime(2025, 3, 4, 5, 6, 0)
    assert "fraud_type" not in accepted_rows(parsed).columns


def test_keyed_store_merges_idempotently(spark):
    store = KeyedStore(spark, new_output_dir(spark, "store_test"), "k", FEED_SCHEMA.__class__([
        FEED_SCHEMA.fields[0].__class__("k", FEED_SCHEMA.fields[0].dataType), FEED_SCHEMA.fields[0].__class__("v", FEED_SCHEMA.fields[0].dataType)]))
    a = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "b")], "k string, v string")
    b = spark.createDataFrame([("2", "changed"), ("3", "c")], "k string, v string")
    assert store.merge_new(a, "batch-a")
    assert not store.merge_new(a, "batch-a")  # a rerun of a committed batch is skipped
    assert store.merge_new(b, "batch-b")
    assert store.merge_new(a.union(b), "batch-c")  # everything already stored: adds nothing
    got = sorted((r.k, r.v) for r in store.read().collect())
    assert got == [("1", "a"), ("2", "b"), ("3", "c")]


def test_many_batches_stay_few_folders(spark, monkeypatch):
    monkeypatch.setattr("txnlens.sources.store.MERGED_FOLDERS", 3)
    rows = lambda k: spark.createDataFrame([(k % 4, k), (100 + k, k)], "k long, v long").coalesce(1)
    store = KeyedStore(spark, new_output_dir(spark, "store_test"), "k", rows(0).schema)
    for k in range(20):
        assert store.append(rows(k), f"batch-{k}") and store.is_committed(f"batch-{k}")
    assert len(store.manifest()["folders"]) <= 6
    want = {(100 + k, k) for k in range(20)} | {(k % 4, k) for k in range(16, 20)}
    assert {tuple(r) for r in store.latest_per_key([]).collect()} == want
    late = KeyedStore(spark, store.root, "k", store.schema)
    before = late.manifest()
    store.append(rows(20), "batch-20")
    with pytest.raises(RuntimeError):  # a writer that started from an older manifest
        late._publish(before, [], [])


def test_dedupe_store_job_is_rerunnable(spark, sf0001):
    from txnlens import jobs
    first = jobs.txn_dedupe_store(spark, sf0001)
    n1 = first.count()
    second = jobs.txn_dedupe_store(spark, sf0001)
    assert second.count() == n1 == first.select("transaction_id").distinct().count()
    assert second.where(F.isnan("amount")).count() == 0
