"""The profiling job: thirteen ordered sections from load to recommendations.

Each section produces small result tables, saved as Parquet as soon as the section finishes under
``<checkpoint root>/<fingerprint>/<section>/<table>``. The fingerprint covers the settings and the
input files (paths, sizes, modification times), so a restarted run reuses finished sections, and a
change of input or settings starts a fresh set. The input is read once and cached for the run.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.config import LEAKY_COLUMNS, MODEL_FEATURES, ProfileSettings
from txnlens.operators import (association, categorical, clusters, models, numeric, profile, rules, temporal)
from txnlens.operators.rules import PRIORITY_ORDER

SECTIONS = ("load", "metadata", "quality", "numeric", "categorical", "temporal", "correlation", "importance",
            "pca", "clustering", "statistical_tests", "readiness", "recommendations")

CONCLUSIONS = ("readiness", "recommendations")  # drawn from the sections before them
SECTIONS_AT_A_TIME = 4


def input_fingerprint(spark: SparkSession, paths: list[str], settings: ProfileSettings) -> str:
    """Hash of the settings and of every input file's path, size and modification time."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        for status in fs.listStatus(p) if fs.getFileStatus(p).isDirectory() else [fs.getFileStatus(p)]:
            entries.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    blob = json.dumps({"settings": dataclasses.asdict(settings), "files": sorted(entries)}, sort_keys=True)
    return hashlib.sha256(blob.encode("utf-8")).hexdigest()[:16]


class SectionCheckpoints:
    """Saved section tables below one fingerprinted folder; a marker file ends each section."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _attempt(self, section: str) -> str | None:
        fs, p = self._fs(f"{self.root}/{section}")
        if not fs.exists(p):
            return None
        done = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith("_DONE_"))
        return done[0][len("_DONE_"):] if done else None

    def done(self, section: str) -> bool:
        return self._attempt(section) is not None

    def load(self, section: str) -> dict[str, DataFrame]:
        base = f"{self.root}/{section}/{self._attempt(section)}"
        fs, p = self._fs(base)
        names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
        return {n.split("=", 1)[1]: self.spark.read.parquet(f"{base}/{n}") for n in names}

    def save(self, section: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables to a fresh attempt folder, then mark that attempt as the section's result.
        A stop before the marker leaves an unused folder and the section is computed again."""
        attempt = uuid.uuid4().hex[:8]
        for i, (name, df) in enumerate(tables.items()):
            df.write.parquet(f"{self.root}/{section}/{attempt}/{i:02d}={name}")
        fs, p = self._fs(f"{self.root}/{section}/_DONE_{attempt}")
        fs.create(p, False).close()
        return self.load(section)


def recommendation_metrics(profile_df: DataFrame, quality: DataFrame, null_rates: DataFrame,
                           strong: DataFrame, balance: DataFrame) -> dict:
    q = quality.first()
    b = balance.first()
    rates = {("fraud" if r.is_fraud else "non-fraud"): r.null_gap_pct for r in null_rates.collect()}
    soft = any(r.soft_leak for r in null_rates.collect())
    strong_n = strong.where(~F.col("is_structural")).count()
    return {"leaky_present": [c for c in profile_df.columns if c in LEAKY_COLUMNS and c != "is_fraud"],
            "soft_leak": soft, "null_rates": rates, "completeness": q.completeness,
            "duplicate_pct": q.duplicate_pct, "n_fraud": b.n_fraud, "fraud_rate": b.fraud_rate,
            "strong_pairs_excluding_structural": strong_n,
            "has_timestamp": any(t in ("timestamp", "timestamp_ntz") for _, t in profile_df.dtypes)}


def full_analysis(spark: SparkSession, profile_df: DataFrame, checkpoint_root: str,
                  settings: ProfileSettings = ProfileSettings(), stop_after: str | None = None) -> dict[str, dict[str, DataFrame]]:
    """Run (or resume) the thirteen sections; returns section -> table name -> saved DataFrame.

    ``stop_after`` ends the run after the named section (as a stop would)."""
    ck = SectionCheckpoints(spark, checkpoint_root)
    data = profile_df.persist(StorageLevel.MEMORY_AND_DISK)
    results: dict[str, dict[str, DataFrame]] = {}
    s = settings

    def build(section: str) -> dict[str, DataFrame]:
        if section == "load":
            return {"frame_validation": profile.frame_validation(data),
                    "head_sample": profile.head_sample(data, 100),
                    "run_stamp": spark.range(1).select(F.current_timestamp().alias("run_at"),
                                                       F.lit(checkpoint_root).alias("results"))}
        if section == "metadata":
            return {"table_profile": profile.table_profile(data), "column_profile": profile.column_profile(data)}
        if section == "quality":
            return {"quality_score": profile.quality_score(data), "null_rate_by_label": profile.null_rate_by_label(data),
                    "validity": profile.validity(data), "class_balance": profile.class_balance(data)}
        if section == "numeric":
            return {"numeric_summary": numeric.numeric_summary(data),
                    "iqr_outliers": numeric.iqr_outliers(data, multiplier=s.iqr_multiplier),
                    "zscore_outliers": numeric.zscore_outliers(data, threshold=s.zscore_threshold),
                    "normality": numeric.normality(data)}
        if section == "categorical":
            return {"categorical_profile": categorical.categorical_profile(data),
                    "topn_values": categorical.topn_values(data, n=s.top_n)}
        if section == "temporal":
            return {"time_coverage": temporal.time_coverage(data),
                    "calendar_distribution": temporal.calendar_distribution(data)}
        if section == "correlation":
            p = association.pearson_pairs(data)
            r = association.spearman_pairs(data)
            return {"pearson_pairs": p, "spearman_pairs": r,
                    "strong_pairs": association.strong_pairs(p, r, s.correlation_threshold, s.max_strong_pairs)}
        if section == "importance":
            has_positive = data.where(F.col("is_fraud")).limit(1).count() > 0 if "is_fraud" in data.columns else False
            if has_positive:
                # Boosting is a long chain of small jobs, so it fits beside the forest.
                with ThreadPoolExecutor(2) as pool:
                    forest, boosted = [pool.submit(inheritable_thread_target(spark)(lambda f=f: f(data, seed=s.seed)))
                                       for f in (models.rf_importance, models.gbt_importance)]
                return {"rf_importance": forest.result(), "gbt_importance": boosted.result(),
                        "mutual_info": association.mutual_info(data),
                        "leak_free_columns": association.leak_free_columns(data)}
            return {"variance_rank": association.variance_rank(data, limit=s.top_features),
                    "leak_free_columns": association.leak_free_columns(data)}
        if section == "pca":
            return {"pca_variance": models.pca_variance(data, target=s.pca_variance_target),
                    "pca_projection": models.pca_projection(data)}
        if section == "clustering":
            points = clusters.scaled_points(data.dropDuplicates(["transaction_id"])).persist(StorageLevel.MEMORY_AND_DISK)
            fits = clusters.fit_clusters(points, range(s.min_clusters, s.max_clusters), s.kmeans_starts, s.seed)
            scores = clusters.silhouettes(points, fits, s.silhouette_sample, s.seed)
            return {"kmeans_sweep": clusters.inertias(spark, fits), "silhouette": scores,
                    "cluster_sizes": clusters.cluster_sizes(points, fits, clusters.best_k(scores))}
        if section == "statistical_tests":
            pairs = association.chi_square_pairs(data, max_cardinality=s.max_chi_square_cardinality,
                                                 max_tests=s.max_chi_square_tests)
            return {"chi_square": association.chi_square(data, pairs, s.significance),
                    "crosstab": association.crosstab(data, pairs)}
        if section == "readiness":
            n_features = results["importance"]["leak_free_columns"].where(F.col("role") == "feature").count()
            return {"model_readiness": rules.model_readiness(data, n_features, s)}
        if section == "recommendations":
            m = recommendation_metrics(data, results["quality"]["quality_score"],
                                       results["quality"]["null_rate_by_label"],
                                       results["correlation"]["strong_pairs"], results["quality"]["class_balance"])
            return {"recommendations": rules.recommendations(spark, m, s)}
        raise KeyError(section)

    def run(section: str) -> dict[str, DataFrame]:
        return ck.load(section) if ck.done(section) else ck.save(section, build(section))

    wanted = SECTIONS[:SECTIONS.index(stop_after) + 1] if stop_after else SECTIONS
    try:
        # Most sections need only the data. Many of their jobs are short, so several sections share the cluster.
        with ThreadPoolExecutor(SECTIONS_AT_A_TIME) as pool:
            started = {s: pool.submit(inheritable_thread_target(spark)(run), s) for s in wanted if s not in CONCLUSIONS}
            results.update({s: job.result() for s, job in started.items()})
        for section in wanted:
            if section in CONCLUSIONS:
                results[section] = run(section)
    finally:
        data.unpersist()
    return results


def sections_table(spark: SparkSession, results: dict[str, dict[str, DataFrame]], checkpoint_root: str) -> DataFrame:
    rows = [(i + 1, sec, name, f"{checkpoint_root}/{sec}")
            for i, sec in enumerate(SECTIONS) if sec in results for name in results[sec]]
    return spark.createDataFrame(rows, "section_no int, section string, table_name string, location string")


# Ranking applied when a saved table is presented (column, ascending).
REPORT_ORDER = {"rf_importance": ("rank", True), "gbt_importance": ("rank", True),
                "mutual_info": ("mutual_info", False), "variance_rank": ("rank", True), "topn_values": ("rank", True),
                "pearson_pairs": ("pair_no", True), "spearman_pairs": ("pair_no", True), "strong_pairs": ("ordinal", True),
                "pca_variance": ("component", True),
                "kmeans_sweep": ("k", True), "silhouette": ("silhouette", False), "chi_square": ("chi2_statistic", False),
                "numeric_summary": ("column_name", True), "calendar_distribution": ("n", False)}


def report(spark: SparkSession, results: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Saved section tables presented as ranked rows: (section_no, section, table_name, row_no, item, detail).
    ``item`` is the table's first column, ``detail`` the rest of the row as JSON."""
    from pyspark.sql import Window
    parts = []
    for i, section in enumerate(SECTIONS):
        for name, df in results.get(section, {}).items():
            order_col, asc = REPORT_ORDER.get(name, (df.columns[0], True))
            order = F.col(order_col).asc_nulls_last() if asc else F.col(order_col).desc_nulls_last()
            if name == "recommendations":  # most urgent first
                order = F.array_position(F.array(*map(F.lit, PRIORITY_ORDER)), F.col("priority"))
            w = Window.orderBy(order, *[F.col(c) for c in df.columns if c != order_col and
                                        not isinstance(df.schema[c].dataType, (T.ArrayType, T.MapType))][:1])
            rest = df.columns[1:]
            ranked = df.select(F.lit(i + 1).alias("section_no"), F.lit(section).alias("section"),
                               F.lit(name).alias("table_name"), F.row_number().over(w).cast("int").alias("row_no"),
                               F.col(df.columns[0]).cast("string").alias("item"),
                               (F.to_json(F.struct(*rest)) if rest else F.lit("{}")).alias("detail"))
            parts.append(ranked)
    if not parts:
        return spark.createDataFrame([], "section_no int, section string, table_name string, row_no int, item string, detail string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("section_no", "table_name", "row_no")


def run_summary(spark: SparkSession, results: dict[str, dict[str, DataFrame]]) -> DataFrame:
    tp = results["metadata"]["table_profile"].first()
    q = results["quality"]["quality_score"].first()
    tc = results["temporal"]["time_coverage"].first()
    imp = results["importance"]
    ranked = imp.get("rf_importance", imp.get("variance_rank"))
    name_col = "feature"
    top = [r[name_col] for r in ranked.orderBy("rank").limit(5).collect()]
    ready = results["readiness"]["model_readiness"].first()
    recs = results["recommendations"]["recommendations"].groupBy("priority").count().collect()
    by = {r.priority: r["count"] for r in recs}
    row = (tp.n_rows, tp.n_columns, q.overall, q.completeness, tc.first_ts, tc.last_ts, tc.span_days, top,
           ready.readiness, ready.n_passed, by.get("CRITICAL", 0), by.get("HIGH", 0), by.get("MEDIUM", 0), by.get("LOW", 0))
    return spark.createDataFrame([row], "n_rows bigint, n_columns int, overall_quality double, completeness double, "
                                        "first_ts timestamp, last_ts timestamp, span_days bigint, top_features array<string>, "
                                        "readiness string, n_checks_passed int, n_critical int, n_high int, n_medium int, n_low int")
