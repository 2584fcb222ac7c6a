"""Streaming versions of the scoring, monitoring, ingest and review jobs.

Every job keeps its progress in a checkpoint folder and writes through an idempotent sink: the
Parquet file sink (exactly-once through its commit log) or ``foreachBatch`` into a keyed store whose
batches are named by the micro-batch id, so a replayed batch after a restart is skipped. Results
that change as data arrives are stored as per-batch updates and read back as the latest row per key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.functions.risk import with_score
from txnlens.operators.rank import ordered_lag
from txnlens.operators.reviews import normalise_action
from txnlens.sources.feed import TYPED_COLUMNS, accepted_rows, parse_feed, rejected_rows
from txnlens.sources.store import KeyedStore
from txnlens.sources.tables import FEED_SCHEMA, REVIEW_SCHEMA, TXN_SCHEMA, table_path

SCORE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("score", T.DoubleType()), T.StructField("tier", T.StringType()),
    T.StructField("decision", T.StringType()),
    T.StructField("factors", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                       T.StructField("points", T.DoubleType())])))])


def read_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                batch_bytes: int = 1 << 30) -> DataFrame:
    """The table ``name``.parquet read as a stream: all files of the folder, those that arrive later too, or the single
    file if the table is one. A micro-batch takes as many whole files as fit into ``batch_bytes``, and one at least, so
    that the number of batches follows the amount of data and not the number of files."""
    path = table_path(tables_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(writer, checkpoint: str, available_now: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    q.awaitTermination()
    return q


# -- scores ---------------------------------------------------------------------------------------

def stream_scores(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Replays dropped (state keyed by transaction_id), each transaction scored once, appended to a
    Parquet table through the exactly-once file sink."""
    scored = with_score(source.dropDuplicates(["transaction_id"])).select(*SCORE_SCHEMA.fieldNames())
    _run(scored.writeStream.format("parquet").option("path", f"{out_dir}/scores").outputMode("append"),
         f"{out_dir}/_checkpoint_scores")
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{out_dir}/scores")


# -- windowed monitoring ------------------------------------------------------------------------------

def _upsert_sink(store: KeyedStore):
    def write(batch: DataFrame, epoch_id: int):
        store.append(batch, f"epoch-{epoch_id:012d}")
    return write


ALERT_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                             T.StructField("tier", T.StringType()), T.StructField("n", T.LongType())])


def stream_alerts(spark: SparkSession, source: DataFrame, out_dir: str, lateness: str = "1 hour") -> DataFrame:
    """Alert counts per tier and tumbling UTC hour; rows later than ``lateness`` behind the largest time seen are dropped.

    A window is appended to the alert table once, when the watermark has passed its end. The result is that table and the
    windows still open when the stream stopped, read from its saved state; the next run goes on from there."""
    watermarked = source.withWatermark("timestamp", lateness).dropDuplicates(["transaction_id", "timestamp"])
    counts = (with_score(watermarked).groupBy(F.window("timestamp", "1 hour").alias("w"), "tier").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tier", "n"))
    checkpoint = f"{out_dir}/_checkpoint_alerts"
    _run(counts.writeStream.format("parquet").option("path", f"{out_dir}/alerts").outputMode("append"), checkpoint)
    finished = spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts")
    return finished.unionByName(open_alerts(spark, checkpoint)).orderBy("window_start", "tier")


def open_alerts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows that the alert stream still counts, from the state at its last checkpoint."""
    operator = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'").first()
    if operator is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    state = spark.read.format("statestore").option("operatorId", operator.operatorId).load(checkpoint)
    window, tier = (F.col("key")[f.name] for f in state.schema["key"].dataType.fields)
    return state.select(window["start"].alias("window_start"), window["end"].alias("window_end"), tier.alias("tier"),
                        F.col("value")[state.schema["value"].dataType.fields[0].name].alias("n"))


def stream_trend(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Daily totals; no watermark, so every late row still updates its day."""
    scored = with_score(source.dropDuplicates(["transaction_id"]))
    flagged, fraud = F.col("tier") == "HIGH", F.col("is_fraud")
    daily = scored.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("n_fraud"), F.count_if(flagged).alias("n_flagged"),
        F.count_if(flagged & fraud).alias("detected"), F.count_if(flagged & ~fraud).alias("false_positives"))
    schema = T.StructType([T.StructField("day", T.DateType())] +
                          [T.StructField(c, T.LongType()) for c in ("n", "n_fraud", "n_flagged", "detected", "false_positives")])
    store = KeyedStore(spark, f"{out_dir}/trend", ["day"], schema)
    _run(daily.writeStream.outputMode("update").foreachBatch(_upsert_sink(store)), f"{out_dir}/_checkpoint_trend")
    return store.latest_per_key([]).orderBy("day")


# -- per-account gap ------------------------------------------------------------------------------

GAP_EVENT_SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType()),
                                 T.StructField("sender_account", T.StringType()),
                                 T.StructField("timestamp", T.TimestampType()),
                                 T.StructField("reported_gap", T.DoubleType())])
GAP_SCHEMA = T.StructType(GAP_EVENT_SCHEMA.fields[:3] + [
    T.StructField("prev_ts", T.TimestampType()), T.StructField("gap_days", T.DoubleType()),
    T.StructField("is_first", T.BooleanType()), T.StructField("reported_gap", T.DoubleType())])


def stream_account_gap(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Per micro-batch: store the new transactions, then recompute the gap of every stored row of an
    affected account from just before its earliest new time onwards. A late, older transaction thus
    corrects its successor; the result table keeps the latest row per transaction."""
    events = KeyedStore(spark, f"{out_dir}/events", "transaction_id", GAP_EVENT_SCHEMA)
    gaps = KeyedStore(spark, f"{out_dir}/gaps", "transaction_id", GAP_SCHEMA)

    def write(batch: DataFrame, epoch_id: int):
        bid = f"epoch-{epoch_id:012d}"
        if gaps.is_committed(bid):
            return
        new = batch.select("transaction_id", "sender_account", "timestamp",
                           F.col("time_since_last_transaction").alias("reported_gap"))
        events.merge_new(new, bid)
        stored = events.read()
        start = new.groupBy("sender_account").agg(F.min("timestamp").alias("_m"))
        mine = stored.join(start, "sender_account")
        cut = mine.where(F.col("timestamp") < F.col("_m")).groupBy("sender_account").agg(F.max("timestamp").alias("_cut"))
        scope = mine.join(cut, "sender_account", "left").where(
            F.col("_cut").isNull() | (F.col("timestamp") >= F.col("_cut")))
        lagged = ordered_lag(scope.select(*GAP_EVENT_SCHEMA.fieldNames(), "_m"),
                             [F.col("sender_account"), F.col("timestamp"), F.col("transaction_id")],
                             "sender_account", ["timestamp"])
        day = 86_400_000_000.0
        out = lagged.where(F.col("timestamp") >= F.col("_m")).select(
            "transaction_id", "sender_account", "timestamp", F.col("prev_timestamp").alias("prev_ts"),
            ((F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / day).alias("gap_days"),
            F.col("prev_timestamp").isNull().alias("is_first"), "reported_gap")
        gaps.append(out, bid)

    _run(source.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint_gap")
    return gaps.latest_per_key([])


# -- text feed ------------------------------------------------------------------------------------

def stream_feed_ingest(spark: SparkSession, source: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Feed rows typed as they arrive; ids seen before are dropped by streaming state; rejected rows go
    to the quarantine with their reason. Returns (typed table, quarantine)."""
    typed_schema = T.StructType([f for f in TXN_SCHEMA.fields if f.name in TYPED_COLUMNS])
    rej_schema = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("reason", T.StringType()),
                               T.StructField("raw_timestamp", T.StringType()), T.StructField("raw_amount", T.StringType())])
    typed = KeyedStore(spark, f"{out_dir}/typed", "transaction_id", typed_schema)
    quarantine = KeyedStore(spark, f"{out_dir}/quarantine", "transaction_id", rej_schema)

    def write(batch: DataFrame, epoch_id: int):
        bid = f"epoch-{epoch_id:012d}"
        parsed = parse_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine.append(rejected_rows(parsed), bid)
            typed.append(accepted_rows(parsed), bid)
        finally:
            parsed.unpersist()

    _run(source.dropDuplicates(["transaction_id"]).writeStream.foreachBatch(write), f"{out_dir}/_checkpoint_feed")
    return typed.read(), quarantine.read()


# -- review decisions -----------------------------------------------------------------------------

DECISION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("review_id", T.LongType()),
    T.StructField("action", T.StringType()), T.StructField("analyst", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()), T.StructField("n_reviews", T.LongType()),
    T.StructField("is_fraud", T.BooleanType())])
ORPHAN_SCHEMA = T.StructType([f for f in REVIEW_SCHEMA.fields if f.name != "note"])


def stream_review_decisions(spark: SparkSession, source: DataFrame, txns: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Upsert of the standing decision per transaction as reviews arrive; reviews of unknown
    transactions go to a quarantine. ``txns`` is the static transaction lookup."""
    decisions = KeyedStore(spark, f"{out_dir}/decisions", "transaction_id", DECISION_SCHEMA)
    orphans = KeyedStore(spark, f"{out_dir}/orphans", "review_id", ORPHAN_SCHEMA)
    known = txns.select("transaction_id", "is_fraud").dropDuplicates(["transaction_id"])

    def write(batch: DataFrame, epoch_id: int):
        bid = f"epoch-{epoch_id:012d}"
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            orphans.append(rows.join(known.select("transaction_id"), "transaction_id", "left_anti")
                           .select(*ORPHAN_SCHEMA.fieldNames()), bid)
            if decisions.is_committed(bid):
                return
            kept = (rows.where(F.col("action").isNotNull()).withColumn("action", normalise_action(F.col("action")))
                    .join(known, "transaction_id"))
            latest = F.max_by(F.struct("review_id", "action", "analyst", "reviewed_at"), F.struct("reviewed_at", "review_id"))
            fresh = kept.groupBy("transaction_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("_n"),
                                                       F.first("is_fraud").alias("is_fraud"))
            current = decisions.latest_per_key([]).join(fresh.select("transaction_id"), "transaction_id")
            both = fresh.join(current.select("transaction_id", F.struct("review_id", "action", "analyst", "reviewed_at").alias("o"),
                                             F.col("n_reviews").alias("_on")), "transaction_id", "left")
            newer = F.col("o").isNull() | (F.struct("l.reviewed_at", "l.review_id") > F.struct("o.reviewed_at", "o.review_id"))
            best = F.when(newer, F.col("l")).otherwise(F.col("o"))
            out = both.select("transaction_id", best.alias("b"), (F.col("_n") + F.coalesce("_on", F.lit(0))).alias("n_reviews"),
                              "is_fraud").select("transaction_id", "b.review_id", "b.action", "b.analyst", "b.reviewed_at",
                                                 "n_reviews", "is_fraud")
            decisions.append(out, bid)
        finally:
            rows.unpersist()

    _run(source.dropDuplicates(["review_id"]).writeStream.foreachBatch(write), f"{out_dir}/_checkpoint_reviews")
    return decisions.latest_per_key([]), orphans.read()
