"""Small made-up tables with edge values: bucket edges, constants, short columns, infinities,
duplicates, numeric text, a 2 x 2 table and a single class."""

import datetime as dt
import math

from pyspark.sql import functions as F

from txnlens.operators import association, features, profile
from txnlens.sources.tables import TXN_SCHEMA


def _txn(i, gap=1.0, amount=10.0, fraud=False, ts=None, **kw):
    row = {f.name: None for f in TXN_SCHEMA.fields}
    row.update(transaction_id=f"T{i:012d}", timestamp=ts or dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i),
               sender_account=f"ACC{i % 3:012d}", receiver_account=None, amount=amount, transaction_type="payment",
               merchant_category="retail", location="Kestrow", device_used="mobile", is_fraud=fraud, fraud_type=None,
               time_since_last_transaction=gap, spending_deviation_score=0.5, velocity_score=3, geo_anomaly_score=0.1,
               payment_channel="card", ip_address="10.0.0.1", device_hash="ab" * 16)
    row.update(kw)
    return tuple(row[f.name] for f in TXN_SCHEMA.fields)


def test_dormancy_bucket_edges(spark):
    gaps = [-1.0, 0.0, 29.9, 30.0, 180.0, 365.0, float("inf"), None, float("nan")]
    df = spark.createDataFrame([(str(i), g) for i, g in enumerate(gaps)], "transaction_id string, g double")
    got = {r.transaction_id: r.b for r in df.select("transaction_id", features.dormancy_bucket(F.col("g")).alias("b")).collect()}
    assert [got[str(i)] for i in range(len(gaps))] == ["nan", "recent", "recent", "moderate", "dormant", "long_dormant",
                                                       "nan", "nan", "nan"]


def test_infinities_nan_and_validity(spark):
    rows = [_txn(0, amount=float("inf")), _txn(1, amount=float("-inf")), _txn(2, amount=float("nan")), _txn(3, amount=None),
            _txn(4, amount=-3.0), _txn(5, amount=1.0)]
    df = spark.createDataFrame(rows, TXN_SCHEMA).drop("fraud_type")
    v = {r.column_name: r for r in profile.validity(df).collect()}["amount"]
    assert (v.n_nan, v.n_null, v.n_pos_inf, v.n_neg_inf, v.n_negative, v.is_valid) == (1, 1, 1, 1, 1, False)
    q = profile.quality_score(df).first()
    assert math.isclose(q.validity, 80.0)


def test_duplicates_with_nulls_and_numeric_text(spark):
    rows = [_txn(0), _txn(0), _txn(1, receiver_account=None), _txn(1, receiver_account=None), _txn(2)]
    df = spark.createDataFrame(rows, TXN_SCHEMA).drop("fraud_type")
    q = profile.quality_score(df).first()
    assert q.n_duplicates == 2 and math.isclose(q.duplicate_pct, 40.0)
    # receiver_account is entirely null: it counts as an inconsistent text column.
    assert math.isclose(q.consistency, 16 * 100.0 / 17)
    text = spark.createDataFrame([(" 12 ",), ("1e3",), (None,)], "x string")
    assert profile.quality_score(text.withColumn("y", F.lit("a"))).first().consistency == 50.0
    odd = spark.createDataFrame([("1d",), ("12",)], "x string")
    assert profile.quality_score(odd).first().consistency == 100.0


def test_two_by_two_chi_square_uses_yates(spark):
    # Counts a=10, b=20, c=30, d=40 (made up): Yates statistic by hand.
    rows = [("x", "p")] * 10 + [("x", "q")] * 20 + [("y", "p")] * 30 + [("y", "q")] * 40
    df = spark.createDataFrame(rows, "transaction_type string, merchant_category string")
    res = association.chi_square(df, [("transaction_type", "merchant_category")]).first()
    n, obs = 100.0, {("x", "p"): 10, ("x", "q"): 20, ("y", "p"): 30, ("y", "q"): 40}
    rt, ct = {"x": 30, "y": 70}, {"p": 40, "q": 60}
    stat = sum((abs(o - rt[a] * ct[b] / n) - 0.5) ** 2 / (rt[a] * ct[b] / n) for (a, b), o in obs.items())
    assert res.dof == 1 and math.isclose(res.chi2_statistic, stat, rel_tol=1e-12)


def test_absent_cells_count_in_chi_square(spark):
    rows = [("a", "u")] * 5 + [("a", "v")] * 3 + [("b", "u")] * 4 + [("c", "w")] * 6
    df = spark.createDataFrame(rows, "transaction_type string, merchant_category string")
    res = association.chi_square(df, [("transaction_type", "merchant_category")]).first()
    rt, ct = {"a": 8, "b": 4, "c": 6}, {"u": 9, "v": 3, "w": 6}
    obs = {("a", "u"): 5, ("a", "v"): 3, ("b", "u"): 4, ("c", "w"): 6}
    stat = sum((obs.get((a, b), 0) - rt[a] * ct[b] / 18) ** 2 / (rt[a] * ct[b] / 18) for a in rt for b in ct)
    assert res.dof == 4 and math.isclose(res.chi2_statistic, stat, rel_tol=1e-12)
