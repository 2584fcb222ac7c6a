"""Streaming jobs end equal to their batch twins and survive a restart without repeats."""

import datetime as dt

from pyspark.sql import functions as F

from txnlens.functions.risk import with_score
from txnlens.operators import reviews
from txnlens.session import new_output_dir
from txnlens.sources.tables import REVIEW_SCHEMA, TXN_SCHEMA, distinct_transactions, read_reviews, read_transactions
from txnlens.streaming import jobs as streams


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_reviews_equal_batch(spark, sf0001):
    out = new_output_dir(spark, "stream_reviews_test")
    txns = read_transactions(spark, sf0001)
    src = streams.read_stream(spark, sf0001, "analyst_reviews", REVIEW_SCHEMA)
    got, orphans = streams.stream_review_decisions(spark, src, txns, out)
    exp = reviews.review_latest_action(read_reviews(spark, sf0001), txns)
    cols = ["transaction_id", "review_id", "action", "n_reviews"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_account_gap_corrects_late_rows_across_batches(spark):
    # Two made-up files: the second holds an older transaction of the same account.
    base = new_output_dir(spark, "gap_input")
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    def row(i, hours):
        vals = {f.name: None for f in TXN_SCHEMA.fields}
        vals.update(transaction_id=f"T{i}", timestamp=t0 + dt.timedelta(hours=hours), sender_account="ACC1", amount=1.0,
                    is_fraud=False)
        return tuple(vals[f.name] for f in TXN_SCHEMA.fields)
    spark.createDataFrame([row(1, 0), row(2, 48), row(3, 96)], TXN_SCHEMA).coalesce(1).write.parquet(f"{base}/a")
    spark.createDataFrame([row(4, 24)], TXN_SCHEMA).coalesce(1).write.parquet(f"{base}/b")
    src = (spark.readStream.schema(TXN_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
           .parquet(base))
    got = {r.transaction_id: r.gap_days for r in streams.stream_account_gap(spark, src, new_output_dir(spark, "gap_out")).collect()}
    assert got == {"T1": None, "T4": 1.0, "T2": 1.0, "T3": 2.0}


def test_stream_trend_equals_batch(spark, sf0001):
    out = new_output_dir(spark, "stream_trend_test")
    got = streams.stream_trend(spark, streams.read_stream(spark, sf0001, "txn_log", TXN_SCHEMA), out)
    txns = distinct_transactions(read_transactions(spark, sf0001))
    exp = txns.groupBy(F.to_date("timestamp").alias("day")).count()
    assert _rows(got.withColumnRenamed("n", "count"), ["day", "count"]) == _rows(exp, ["day", "count"])


def _in_files(spark, tables: str, name: str) -> str:
    """A copy of a table as a folder of several files, in time order."""
    base = new_output_dir(spark, "stream_folder")
    table = spark.read.parquet(f"{tables}/{name}.parquet")
    order = "reviewed_at" if "reviewed_at" in table.columns else "timestamp"
    cut = [r[0] for r in table.selectExpr(f"explode(percentile_approx(unix_micros({order}), array(0.3, 0.6)))").collect()]
    edges = [None, *cut, None]
    for k, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        t = F.unix_micros(order)
        rows = table.where((F.lit(low is None) | (t >= F.lit(low or 0))) & (F.lit(high is None) | (t < F.lit(high or 0))))
        rows.coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
    return base


def _hourly(txns):
    return {tuple(r) for r in with_score(txns).groupBy(F.date_trunc("hour", "timestamp").alias("h"), "tier").count().collect()}


def test_finished_alert_windows_are_appended_once(spark, sf0001):
    base, out = _in_files(spark, sf0001, "txn_log"), new_output_dir(spark, "s")
    txns = distinct_transactions(read_transactions(spark, sf0001)).persist()
    read = lambda: streams.read_stream(spark, base, "txn_log", TXN_SCHEMA, batch_bytes=1)  # a file at a time
    got = streams.stream_alerts(spark, read(), out)
    want = _hourly(txns)
    assert {(r.window_start, r.tier, r.n) for r in got.collect()} == want and got.count() == len(want)
    finished = spark.read.parquet(f"{out}/alerts").count()
    assert 0 < finished < len(want)
    # A made-up transaction far in the future arrives before a restart: it closes the windows that were open.
    latest = txns.orderBy(F.desc("timestamp")).limit(1).withColumns({
        "transaction_id": F.lit("later"), "timestamp": F.col("timestamp") + F.expr("interval 9 hours")}).persist()
    latest.coalesce(1).write.mode("append").parquet(f"{base}/txn_log.parquet")
    again = streams.stream_alerts(spark, read(), out)
    assert {(r.window_start, r.tier, r.n) for r in again.collect()} == want | _hourly(latest) and again.count() == len(want) + 1
    assert spark.read.parquet(f"{out}/alerts").count() == len(want)


def test_small_files_share_a_batch(spark, sf0001):
    base, out = _in_files(spark, sf0001, "txn_log"), new_output_dir(spark, "s")
    streams.stream_scores(spark, streams.read_stream(spark, base, "txn_log", TXN_SCHEMA), out)
    offsets = spark.read.text(f"{out}/_checkpoint_scores/offsets").select(F.input_file_name().alias("f")).distinct()
    assert len(spark.read.parquet(f"{base}/txn_log.parquet").inputFiles()) == 3 and offsets.count() == 1
