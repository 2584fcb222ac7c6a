"""Runnable jobs: one function per query, each taking a session and the folder holding the tables
(``txn_log.parquet``, ``txn_feed_text.parquet``, ``analyst_reviews.parquet``) and returning a DataFrame.

Jobs that must persist results write below ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.config import FeatureSettings, ProfileSettings
from txnlens.operators import (accounts, association, categorical, clusters, drift, features, habits, models, neighbours, numeric, oversampling,
                               profile, reactivations, reviews, rules, sampling, scoring, temporal)
from txnlens.plans import eda, feature_job, fraud_model
from txnlens.session import new_output_dir, shared_dir
from txnlens.sources import delimited
from txnlens.sources import feed as feed_mod
from txnlens.sources.store import KeyedStore
from txnlens.sources.tables import (TXN_SCHEMA, REVIEW_SCHEMA, FEED_SCHEMA, distinct_transactions, drop_leaky, nan_as_null,
                                    profiling_input, read_feed_text, read_reviews, read_transactions, table_path)
from txnlens.streaming import jobs as streams

SETTINGS = ProfileSettings()


def _txns(spark, tables_dir) -> DataFrame:
    """Distinct transactions (replays once), all 18 columns."""
    return distinct_transactions(read_transactions(spark, tables_dir))


def _stable_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A per-input folder that survives reruns (for idempotent merges and section reuse)."""
    tag = hashlib.sha256(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}/{tag}"


# -- ingest and storage ---------------------------------------------------------------------------

def _ingest_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    out = new_output_dir(spark, "feed_ingest")
    parsed = feed_mod.parse_feed(read_feed_text(spark, tables_dir))
    feed_mod.accepted_rows(parsed).write.parquet(f"{out}/typed")
    feed_mod.rejected_rows(parsed).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed"), spark.read.parquet(f"{out}/quarantine")


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_feed(spark, tables_dir)[0]


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_feed(spark, tables_dir)[1]


def txn_dedupe_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the log into a store keyed by transaction_id. A rerun over the same files adds nothing; new or changed files
    are merged, which adds the transactions that the store lacks."""
    store = KeyedStore(spark, _stable_dir(spark, "txn_store", tables_dir), "transaction_id", TXN_SCHEMA)
    raw = read_transactions(spark, tables_dir).withColumn("amount", F.nanvl("amount", F.lit(None).cast("double")))
    version = eda.input_fingerprint(spark, [table_path(tables_dir, "txn_log")], SETTINGS)
    store.merge_new(raw, f"txn_log-{version}")
    return store.read()


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the log as delimited text and load it again. Any row that differs stops the job, so the export can replace
    the table."""
    log = nan_as_null(read_transactions(spark, tables_dir))
    path = new_output_dir(spark, "delimited")
    delimited.write_delimited(log, path)
    loaded = delimited.read_delimited(spark, path, TXN_SCHEMA)
    wrong = delimited.differing_rows(log, loaded).first()
    if wrong:
        raise ValueError(f"delimited text changed the table; first difference: {wrong}")
    return loaded


# -- whole jobs -----------------------------------------------------------------------------------

def _analysis(spark: SparkSession, tables_dir: str, stop_after: str | None = None):
    data = profiling_input(spark, tables_dir)
    fp = eda.input_fingerprint(spark, [table_path(tables_dir, "txn_log")], SETTINGS)
    root = f"{_stable_dir(spark, 'eda_sections', tables_dir)}/{fp}"
    return eda.full_analysis(spark, data, root, SETTINGS, stop_after=stop_after), root


def eda_full_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, root = _analysis(spark, tables_dir)
    return eda.sections_table(spark, results, root)


def section_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the first sections, stops, then runs again: the rerun reuses the saved sections."""
    _analysis(spark, tables_dir, stop_after="temporal")
    results, root = _analysis(spark, tables_dir)
    return eda.sections_table(spark, results, root)


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, _ = _analysis(spark, tables_dir)
    return eda.report(spark, results)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, _ = _analysis(spark, tables_dir)
    return eda.run_summary(spark, results)


def _feature_run(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return feature_job.run_feature_job(spark, read_transactions(spark, tables_dir), new_output_dir(spark, "features"))


def feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _feature_run(spark, tables_dir)
    return feature_job.written_tables(spark, paths, feature_job.FEATURE_TABLES)


def feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _feature_run(spark, tables_dir)
    return feature_job.written_tables(spark, paths, feature_job.FEATURE_TABLES + feature_job.STATE_TABLES)


def fit_scope_train_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature job without look-ahead: all that is learned comes from the training period."""
    paths = feature_job.run_feature_job(spark, read_transactions(spark, tables_dir), new_output_dir(spark, "features"),
                                        FeatureSettings(fit_scope="train"))
    return feature_job.split_features(spark, paths)


def new_feed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the feed's transactions for a model trained on the log: what was learned from the log is saved, loaded
    and applied to each new row."""
    out = new_output_dir(spark, "feature_state")
    feature_job.save_feature_state(_txns(spark, tables_dir), out)
    feature_job.features_of_new(feed_ingest(spark, tables_dir), feature_job.load_feature_state(spark, out)).write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def fraud_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probabilities of the later transactions by a model that learned from the earlier ones."""
    paths = fraud_model.train_and_judge(spark, fit_scope_train_features(spark, tables_dir), new_output_dir(spark, "fraud_model"))
    return spark.read.parquet(paths["scores"])


def smote_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New fraud rows for the training period. They are saved together with its real rows as one balanced table."""
    train = fit_scope_train_features(spark, tables_dir).where("split = 'train'").drop("split")
    out = new_output_dir(spark, "balanced_training")
    oversampling.smote(train).write.parquet(f"{out}/new_rows")
    new = spark.read.parquet(f"{out}/new_rows")
    train.unionByName(new.drop("base_id", "neighbour_id", "share"), allowMissingColumns=True).write.parquet(f"{out}/train")
    return new


# -- profiling ------------------------------------------------------------------------------------

def table_profile(spark, tables_dir):
    return profile.table_profile(profiling_input(spark, tables_dir))


def table_bytes(spark, tables_dir):
    return profile.table_bytes(profiling_input(spark, tables_dir))


def column_profile(spark, tables_dir):
    return profile.column_profile(profiling_input(spark, tables_dir))


def column_profile_approx(spark, tables_dir):
    return profile.column_profile_approx(profiling_input(spark, tables_dir))


def quality_score(spark, tables_dir):
    return profile.quality_score(profiling_input(spark, tables_dir))


def validity(spark, tables_dir):
    return profile.validity(profiling_input(spark, tables_dir))


def null_rate_by_label(spark, tables_dir):
    return profile.null_rate_by_label(profiling_input(spark, tables_dir))


def numeric_summary(spark, tables_dir):
    return numeric.numeric_summary(profiling_input(spark, tables_dir))


def approx_numeric_summary(spark, tables_dir):
    return numeric.approx_numeric_summary(profiling_input(spark, tables_dir))


def iqr_outliers(spark, tables_dir):
    return numeric.iqr_outliers(profiling_input(spark, tables_dir))


def zscore_outliers(spark, tables_dir):
    return numeric.zscore_outliers(profiling_input(spark, tables_dir))


def normality(spark, tables_dir):
    return numeric.normality(profiling_input(spark, tables_dir))


def categorical_profile(spark, tables_dir):
    return categorical.categorical_profile(profiling_input(spark, tables_dir))


def topn_values(spark, tables_dir):
    return categorical.topn_values(profiling_input(spark, tables_dir))


def time_coverage(spark, tables_dir):
    return temporal.time_coverage(profiling_input(spark, tables_dir))


def calendar_distribution(spark, tables_dir):
    return temporal.calendar_distribution(profiling_input(spark, tables_dir))


def class_balance(spark, tables_dir):
    return profile.class_balance(profiling_input(spark, tables_dir))


def crosstab(spark, tables_dir):
    return association.crosstab(profiling_input(spark, tables_dir))


def chi_square(spark, tables_dir):
    return association.chi_square(profiling_input(spark, tables_dir))


def significant_tests(spark, tables_dir):
    return association.significant_tests(profiling_input(spark, tables_dir))[0]


def significant_test_count(spark, tables_dir):
    found, tested = association.significant_tests(profiling_input(spark, tables_dir))
    return found.agg(F.lit(tested).alias("n_tests"), F.count("rank").cast("int").alias("n_significant"))


def leak_free_columns(spark, tables_dir):
    return association.leak_free_columns(read_transactions(spark, tables_dir))


def pearson_pairs(spark, tables_dir):
    return association.pearson_pairs(profiling_input(spark, tables_dir)).drop("pair_no")


def spearman_pairs(spark, tables_dir):
    return association.spearman_pairs(profiling_input(spark, tables_dir)).drop("pair_no")


def strong_pairs(spark, tables_dir):
    data = profiling_input(spark, tables_dir)
    return association.strong_pairs(association.pearson_pairs(data), association.spearman_pairs(data))


def variance_rank(spark, tables_dir):
    return association.variance_rank(profiling_input(spark, tables_dir))


def mutual_info(spark, tables_dir):
    return association.mutual_info(profiling_input(spark, tables_dir))


def neighbour_mutual_info(spark, tables_dir):
    return neighbours.neighbour_mutual_info(profiling_input(spark, tables_dir))


def rf_importance(spark, tables_dir):
    return models.rf_importance(profiling_input(spark, tables_dir))


def gbt_importance(spark, tables_dir):
    return models.gbt_importance(profiling_input(spark, tables_dir))


def pca_variance(spark, tables_dir):
    return models.pca_variance(profiling_input(spark, tables_dir))


def pca_projection(spark, tables_dir):
    return models.pca_projection(profiling_input(spark, tables_dir))


def hourly_fraud_rate(spark, tables_dir):
    return temporal.hourly_fraud_rate(_txns(spark, tables_dir))


def hour_risk_bucket(spark, tables_dir):
    return temporal.hour_risk_bucket(_txns(spark, tables_dir))


def frame_validation(spark, tables_dir):
    return profile.frame_validation(read_transactions(spark, tables_dir))


def head_sample(spark, tables_dir):
    return profile.head_sample(profiling_input(spark, tables_dir), 100)


def model_readiness(spark, tables_dir):
    data = profiling_input(spark, tables_dir)
    n_features = association.leak_free_columns(data).where(F.col("role") == "feature").count()
    return rules.model_readiness(data, n_features, SETTINGS)


def recommendations(spark, tables_dir):
    data = profiling_input(spark, tables_dir)
    pairs = association.pearson_pairs(data)
    strong = association.strong_pairs(pairs, pairs.withColumnRenamed("pearson", "spearman"))  # only their number counts
    metrics = eda.recommendation_metrics(data, profile.quality_score(data), profile.null_rate_by_label(data),
                                         strong, profile.class_balance(data))
    return rules.recommendations(spark, metrics, SETTINGS)


def recommendation_counts(spark, tables_dir):
    return rules.recommendation_counts(recommendations(spark, tables_dir))


# -- features -------------------------------------------------------------------------------------

def temporal_features(spark, tables_dir):
    return temporal.temporal_features(_txns(spark, tables_dir))


def non_fraud_median(spark, tables_dir):
    return features.non_fraud_median(_txns(spark, tables_dir))


def _dormancy(spark, tables_dir):
    txns = _txns(spark, tables_dir)
    median = features.non_fraud_median(txns).first()["median"]
    return features.dormancy_features(txns, median)


def dormancy_features(spark, tables_dir):
    return _dormancy(spark, tables_dir)


def bucket_dist(spark, tables_dir):
    return features.bucket_distribution(_dormancy(spark, tables_dir))


def freq_encode(spark, tables_dir):
    txns = _txns(spark, tables_dir)
    out = new_output_dir(spark, "frequency_maps")
    features.frequency_maps(txns).write.partitionBy("column_name").parquet(out)
    maps = spark.read.parquet(out)
    return features.apply_frequency(txns, maps)


def identifier_frequency_range(spark, tables_dir):
    return features.frequency_range(_txns(spark, tables_dir))


def label_encode(spark, tables_dir):
    txns = _txns(spark, tables_dir)
    dorm = _dormancy(spark, tables_dir).select("transaction_id", "dormancy_bucket")
    table = txns.select("transaction_id", *features.LOW_CARDINALITY_COLUMNS).join(dorm, "transaction_id")
    cols = list(features.LOW_CARDINALITY_COLUMNS) + ["dormancy_bucket"]
    out = new_output_dir(spark, "label_maps")
    features.label_maps(table, cols).write.partitionBy("column_name").parquet(out)
    return features.apply_labels(table, spark.read.parquet(out), cols)


def amount_features(spark, tables_dir):
    return features.amount_features(_txns(spark, tables_dir))


def _robust_input(spark, tables_dir):
    txns = _txns(spark, tables_dir)
    median = features.non_fraud_median(txns).first()["median"]
    dorm = features.dormancy_features(txns, median).select("transaction_id", F.col("gap_filled").alias(features.GAP))
    freq = features.apply_frequency(txns, features.frequency_maps(txns, ["ip_address"]),
                                    {"ip_address": "ip_freq"})
    base = txns.select("transaction_id", F.nanvl("amount", F.lit(None).cast("double")).alias("amount"),
                       features.amount_log(F.col("amount")).alias("amount_log"), "spending_deviation_score",
                       F.col("velocity_score").cast("double").alias("velocity_score"), "geo_anomaly_score")
    return base.join(dorm, "transaction_id").join(freq, "transaction_id")


def robust_scale(spark, tables_dir):
    table = _robust_input(spark, tables_dir)
    out = new_output_dir(spark, "robust_scaler")
    features.robust_parameters(table).write.parquet(out)
    return features.apply_robust(table, spark.read.parquet(out))


def standard_scale(spark, tables_dir):
    return features.standard_scale(_txns(spark, tables_dir))


def mean_impute(spark, tables_dir):
    return features.mean_impute(_txns(spark, tables_dir))


def feature_matrix(spark, tables_dir):
    return features.feature_matrix(_txns(spark, tables_dir))


# -- sampling -------------------------------------------------------------------------------------

def stratified_sample(spark, tables_dir):
    return sampling.stratified_sample(_txns(spark, tables_dir), n=200_000, seed=42)


def uniform_sample(spark, tables_dir):
    return sampling.uniform_sample(_txns(spark, tables_dir), n=10_000, seed=42)


def random_split(spark, tables_dir):
    return sampling.random_split(_txns(spark, tables_dir), 0.2, seed=42)


def time_split(spark, tables_dir):
    """The time split, plus the train and test feature and label tables written by the feature job."""
    paths = _feature_run(spark, tables_dir)
    split = spark.read.parquet(paths["X_train"].rsplit("/", 1)[0] + "/_split")
    return split.select("transaction_id", "row_index", "split")


def time_series_folds(spark, tables_dir):
    return sampling.time_series_folds(_txns(spark, tables_dir), folds=5)


def feature_drift(spark, tables_dir):
    return drift.feature_drift(_txns(spark, tables_dir))


def class_weights(spark, tables_dir):
    return sampling.class_weights(_txns(spark, tables_dir))


def _clusters(spark, tables_dir):
    """Standardised transactions and the best k-means fit for each number of clusters."""
    s = SETTINGS
    points = clusters.scaled_points(_txns(spark, tables_dir))
    return points, clusters.fit_clusters(points, range(s.min_clusters, s.max_clusters), s.kmeans_starts, s.seed)


def kmeans_sweep(spark, tables_dir):
    return clusters.inertias(spark, _clusters(spark, tables_dir)[1])


def silhouette(spark, tables_dir):
    return clusters.silhouettes(*_clusters(spark, tables_dir), SETTINGS.silhouette_sample, SETTINGS.seed)


def _best_clusters(spark, tables_dir):
    points, fits = _clusters(spark, tables_dir)
    return points, fits, clusters.best_k(clusters.silhouettes(points, fits, SETTINGS.silhouette_sample, SETTINGS.seed))


def cluster_labels(spark, tables_dir):
    return clusters.cluster_labels(*_best_clusters(spark, tables_dir))


def cluster_sizes(spark, tables_dir):
    return clusters.cluster_sizes(*_best_clusters(spark, tables_dir))


# -- scoring and monitoring -----------------------------------------------------------------------

def risk_score(spark, tables_dir):
    out = new_output_dir(spark, "risk_scores")
    scoring.risk_score(_txns(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def factor_contributions(spark, tables_dir):
    return scoring.factor_contributions(_txns(spark, tables_dir))


def daily_trend(spark, tables_dir):
    return scoring.daily_trend(read_transactions(spark, tables_dir))


def fraud_by_category(spark, tables_dir):
    return scoring.fraud_by_category(_txns(spark, tables_dir))


def recent_alerts(spark, tables_dir):
    return scoring.recent_alerts(read_transactions(spark, tables_dir))


def evaluation_metrics(spark, tables_dir):
    return scoring.evaluation_metrics(_txns(spark, tables_dir))


def kpi(spark, tables_dir):
    return scoring.kpi(_txns(spark, tables_dir))


# -- reviews --------------------------------------------------------------------------------------

def review_latest_action(spark, tables_dir):
    txns, revs = read_transactions(spark, tables_dir), read_reviews(spark, tables_dir)
    out = new_output_dir(spark, "review_decisions")
    reviews.review_orphans(revs, txns).write.parquet(f"{out}/quarantine")
    reviews.review_latest_action(revs, txns).write.parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")


def review_orphans(spark, tables_dir):
    return reviews.review_orphans(read_reviews(spark, tables_dir), read_transactions(spark, tables_dir))


def analyst_accuracy(spark, tables_dir):
    return reviews.analyst_accuracy(read_reviews(spark, tables_dir), read_transactions(spark, tables_dir))


def unreviewed_high_risk(spark, tables_dir):
    return reviews.unreviewed_high_risk(_txns(spark, tables_dir), read_reviews(spark, tables_dir))


# -- accounts -------------------------------------------------------------------------------------

def account_profile(spark, tables_dir):
    return accounts.account_profile(_txns(spark, tables_dir))


def account_amount_zscore(spark, tables_dir):
    return accounts.account_amount_zscore(_txns(spark, tables_dir))


def rolling_velocity_30d(spark, tables_dir):
    return accounts.rolling_velocity(_txns(spark, tables_dir), 30)


def shared_ip_accounts(spark, tables_dir):
    return accounts.shared_ip_accounts(_txns(spark, tables_dir))


def linked_accounts(spark, tables_dir):
    return accounts.linked_accounts(_txns(spark, tables_dir))


def dormancy_reactivations(spark, tables_dir):
    return reactivations.dormancy_reactivations(_txns(spark, tables_dir))


def device_location_change(spark, tables_dir):
    return habits.device_location_change(_txns(spark, tables_dir))


# -- streams --------------------------------------------------------------------------------------

def stream_scores(spark, tables_dir):
    src = streams.read_stream(spark, tables_dir, "txn_log", TXN_SCHEMA)
    return streams.stream_scores(spark, src, new_output_dir(spark, "stream_scores"))


def stream_alerts(spark, tables_dir):
    src = streams.read_stream(spark, tables_dir, "txn_log", TXN_SCHEMA)
    return streams.stream_alerts(spark, src, new_output_dir(spark, "stream_alerts"))


def stream_trend(spark, tables_dir):
    src = streams.read_stream(spark, tables_dir, "txn_log", TXN_SCHEMA)
    return streams.stream_trend(spark, src, new_output_dir(spark, "stream_trend"))


def account_gap(spark, tables_dir):
    src = streams.read_stream(spark, tables_dir, "txn_log", TXN_SCHEMA)
    return streams.stream_account_gap(spark, src, new_output_dir(spark, "account_gap"))


def stream_feed_ingest(spark, tables_dir):
    src = streams.read_stream(spark, tables_dir, "txn_feed_text", FEED_SCHEMA)
    return streams.stream_feed_ingest(spark, src, new_output_dir(spark, "stream_feed"))[0]


def stream_review_decisions(spark, tables_dir):
    src = streams.read_stream(spark, tables_dir, "analyst_reviews", REVIEW_SCHEMA)
    return streams.stream_review_decisions(spark, src, read_transactions(spark, tables_dir),
                                           new_output_dir(spark, "stream_reviews"))[0]
