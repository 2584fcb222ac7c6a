"""Leak-free features of each transaction: inactivity, calendar, amount, encodings and scaling.

Fitted state (medians, frequency maps, label codes, scaler parameters) is returned as DataFrames so
it can be saved as tables and applied again at scoring time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.config import FREQUENCY_COLUMNS, LOW_CARDINALITY_COLUMNS, MODEL_FEATURES
from txnlens.functions import calendar as cal
from txnlens.functions.stats import sample_skewness
from txnlens.operators.joins import skew_safe_join
from txnlens.operators.rank import exact_quantiles, ordered_prefix, quantile_columns
from txnlens.operators.temporal import with_calendar
from txnlens.operators.values import as_text, unpivot_text, unpivot_numbers, value_counts
from txnlens.sources.tables import finite_or_null, is_finite, is_missing

GAP = "time_since_last_transaction"
DORMANCY_BUCKETS = ("recent", "moderate", "dormant", "long_dormant")
DORMANCY_RISK = {"recent": 0, "moderate": 1, "dormant": 2, "long_dormant": 3}
ROBUST_COLUMNS = ("amount", "amount_log", "time_since_last_transaction", "spending_deviation_score",
                  "velocity_score", "geo_anomaly_score", "ip_freq")
# The 23 numeric model features, in matrix order.
MATRIX_FEATURES = ("amount", "time_since_last_transaction", "spending_deviation_score", "velocity_score",
                   "geo_anomaly_score", "hour", "day_of_week", "month", "is_weekend", "is_high_risk_hour",
                   "is_first_transaction", "dormancy_risk_score", "ip_freq", "amount_log",
                   "transaction_type_enc", "merchant_category_enc", "location_enc", "device_used_enc",
                   "payment_channel_enc", "sender_account_freq", "receiver_account_freq", "device_hash_freq",
                   "dormancy_bucket_enc")


# -- inactivity -----------------------------------------------------------------------------------

def non_fraud_median(txns: DataFrame, column: str = GAP, label: str = "is_fraud") -> DataFrame:
    """Exact median of ``column`` over non-fraud rows (NaN and null left out; infinities kept)."""
    vals = txns.where(~F.col(label)).select(F.nanvl(F.col(column), F.lit(None).cast("double")).alias("v"))
    q = exact_quantiles(vals, [], "v", [0.5])
    counts = vals.agg(F.count("v").alias("n"))
    return counts.join(q.select(F.col("quantile").alias("median")), how="left").select("n", "median")


def dormancy_bucket(gap) -> "F.Column":
    """[0,30) recent, [30,180) moderate, [180,365) dormant, [365, inf) long_dormant, else 'nan'."""
    finite = gap.isNotNull() & ~F.isnan(gap) & (gap != float("inf"))
    return (F.when(~finite | (gap < 0), "nan").when(gap < 30, "recent").when(gap < 180, "moderate")
            .when(gap < 365, "dormant").otherwise("long_dormant"))


def dormancy_features(txns: DataFrame, median: float | None, column: str = GAP,
                      key: str = "transaction_id", keep=()) -> DataFrame:
    """First-transaction flag (taken before filling), filled gap, bucket and ordinal risk. ``keep`` columns ride along."""
    gap = F.col(column)
    filled = F.coalesce(F.nanvl(gap, F.lit(None).cast("double")), F.lit(median).cast("double"))
    bucket = dormancy_bucket(F.col("gap_filled"))
    risk = F.coalesce(F.create_map(*[x for k, v in DORMANCY_RISK.items() for x in (F.lit(k), F.lit(v))])[bucket],
                      F.lit(0))
    out = txns.select(key, *keep, is_missing(gap).cast("int").alias("is_first_transaction"), filled.alias("gap_filled"))
    return out.withColumn("dormancy_bucket", bucket).withColumn("dormancy_risk_score", risk.cast("int"))


def bucket_distribution(dormancy: DataFrame) -> DataFrame:
    per = dormancy.groupBy("dormancy_bucket").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("_all"))
    return per.crossJoin(total).select("dormancy_bucket", "n", (F.col("n") * 100.0 / F.col("_all")).alias("pct"))


# -- encodings ------------------------------------------------------------------------------------

def frequency_maps(txns: DataFrame, columns=tuple(FREQUENCY_COLUMNS)) -> DataFrame:
    """Value-to-count map of each identifier column: (column_name, value, n)."""
    return value_counts(txns, list(columns))


def apply_frequency(txns: DataFrame, maps: DataFrame, columns: dict = FREQUENCY_COLUMNS,
                    key: str = "transaction_id", unseen: int = 1, keep=()) -> DataFrame:
    """(key, keep..., <col>_freq...) with a null or unseen value counted as ``unseen``.

    Values with that very count needn't be looked up, which leaves small maps for identifiers that are mostly unique. A
    map within ``BROADCAST_MAP_ROWS`` is broadcast. The columns of larger ones are unpivoted, joined once to the maps (hot
    values by broadcast), and what was found is joined back."""
    maps = maps.where((F.col("n") != unseen) & F.col("column_name").isin(*columns))
    sizes = {r.column_name: r.n for r in maps.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    small = {c: f"_v{i}" for i, c in enumerate(columns) if sizes.get(c, 0) <= BROADCAST_MAP_ROWS}
    large = [c for c in columns if c not in small]
    out = txns.select(key, *keep, *[as_text(txns, c).alias(v) for c, v in small.items()])
    for c, v in small.items():
        m = maps.where(F.col("column_name") == c).select(F.col("value").alias(v), F.col("n").alias(columns[c]))
        out = out.join(F.broadcast(m), v, "left").drop(v)
    if large:
        stats = maps.select("column_name", "value", F.col("n").alias("freq"), F.col("n").alias("_rows"))
        found = skew_safe_join(unpivot_text(txns, large, extra=[key]).withColumnRenamed(key, "_key"), stats, ["column_name", "value"], "inner")
        found = found.groupBy("_key").agg(*[F.max(F.when(F.col("column_name") == c, F.col("freq"))).alias(columns[c]) for c in large])
        out = out.join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
    return out.select(key, *keep, *[F.coalesce(F.col(f), F.lit(unseen)).cast("long").alias(f) for f in columns.values()])


def frequency_range(txns: DataFrame, columns=tuple(FREQUENCY_COLUMNS)) -> DataFrame:
    """Distinct values of each identifier column, and the smallest and largest frequency that a transaction gets for it.
    A missing identifier has frequency 1."""
    counts = unpivot_text(txns, list(columns)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    freq = F.when(F.col("value").isNull(), F.lit(1)).otherwise(F.col("n")).cast("long")
    return counts.groupBy("column_name").agg(F.count("value").alias("n_values"), F.min(freq).alias("min_freq"), F.max(freq).alias("max_freq"))


def label_maps(txns: DataFrame, columns) -> DataFrame:
    """Value-to-code map per column: code = 0-based position of the value's text (null as 'nan')
    among the column's distinct texts in code-point order. Distributed for any cardinality."""
    long = unpivot_text(txns, list(columns)).withColumn("value", F.coalesce("value", F.lit("nan")))
    distinct = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = ordered_prefix(distinct.withColumn("_one", F.lit(1).cast("long")), ["column_name", "value"], ["_one"])
    offsets = ranked.groupBy("column_name").agg(F.min("_one_before").alias("_off"))
    return ranked.join(F.broadcast(offsets), "column_name").select(
        "column_name", "value", (F.col("_one_before") - F.col("_off")).cast("int").alias("code"), "_rows")


# A code map of at most this many entries is shipped whole to every task (a few tens of MB).
BROADCAST_MAP_ROWS = 1_000_000


def apply_labels(txns: DataFrame, maps: DataFrame, columns, key: str = "transaction_id",
                 suffix: str = "_enc", unseen: int = -1, keep=()) -> DataFrame:
    """(key, keep..., <col>_enc...) from the code maps; a value missing from the maps gets ``unseen``.

    Each column is looked up in its own map. The map sizes are read from one small aggregate; a map
    within ``BROADCAST_MAP_ROWS`` is broadcast, so the transaction rows stay where they are, and a
    larger one goes through the hot-key-safe shuffle join.
    """
    columns = list(columns)
    sizes = {r.column_name: r.n for r in maps.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    probe = [f"_v{i}" for i in range(len(columns))]
    out = txns.select(key, *keep, *[F.coalesce(as_text(txns, c), F.lit("nan")).alias(v) for c, v in zip(columns, probe)])
    for c, v in zip(columns, probe):
        m = maps.where(F.col("column_name") == c).select(F.col("value").alias(v), F.col("code").alias(f"{c}{suffix}"), "_rows")
        if sizes.get(c, 0) <= BROADCAST_MAP_ROWS:
            out = out.join(F.broadcast(m.drop("_rows")), v, "left")
        else:
            out = skew_safe_join(out, m, [v], "left")
    return out.select(key, *keep, *[F.coalesce(F.col(f"{c}{suffix}"), F.lit(unseen)).cast("int").alias(f"{c}{suffix}")
                                    for c in columns])


# -- amount ---------------------------------------------------------------------------------------

def amount_log(amount) -> "F.Column":
    """ln(1 + amount); null for null, NaN or amount <= -1; +inf stays +inf."""
    return F.when(amount.isNotNull() & ~F.isnan(amount) & (amount > -1), F.log1p(amount))


def amount_features(txns: DataFrame, key: str = "transaction_id") -> DataFrame:
    base = txns.select(key, amount_log(F.col("amount")).alias("amount_log"))
    fin = finite_or_null(F.col("amount_log"))
    stats = base.agg(F.avg(fin).alias("amount_log_mean"), F.skewness(fin).alias("_g1"), F.count(fin).alias("_n"))
    stats = stats.select("amount_log_mean", sample_skewness(F.col("_g1"), F.col("_n")).alias("amount_log_skew"))
    return base.crossJoin(stats)


# -- scaling --------------------------------------------------------------------------------------

def robust_parameters(table: DataFrame, columns=ROBUST_COLUMNS) -> DataFrame:
    """(column_name, median, q1, q3, scale) of the finite values; scale = q3 - q1, or 1 when 0."""
    long = unpivot_numbers(table, list(columns), lambda c: finite_or_null(F.col(c))).where(F.col("value").isNotNull())
    q = quantile_columns(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select("column_name", "median", "q1", "q3", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def apply_robust(table: DataFrame, params: DataFrame, columns=ROBUST_COLUMNS, key: str = "transaction_id",
                 keep=()) -> DataFrame:
    """(x - median) / scale per column; null stays null, infinities keep their sign. The
    parameters are at most one row per column, collected and inlined as literals, so scaling is a
    projection: ``keep`` columns ride along instead of being joined back."""
    p = {r.column_name: (r.median, r.scale) for r in params.collect()}
    out = [F.col(key), *[F.col(c) for c in keep]]
    for c in columns:
        x = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        med, scale = p.get(c, (None, 1.0))
        out.append(((x - F.lit(med)) / F.lit(scale)).alias(c) if med is not None else F.lit(None).cast("double").alias(c))
    return table.select(*out)


def standard_parameters(table: DataFrame, columns=MODEL_FEATURES) -> DataFrame:
    """(column_name, mean, std) of each column after filling missing values with the finite mean;
    std is the population deviation of the filled column (sum of squares of the finite values over
    all rows), from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        fin = finite_or_null(F.col(c))
        aggs += [F.avg(fin).alias(f"m_{c}"), F.var_pop(fin).alias(f"v_{c}"), F.count(fin).alias(f"n_{c}")]
    one = table.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean"),
                     F.sqrt(F.try_divide(F.coalesce(F.col(f"v_{c}"), F.lit(0.0)) * F.col(f"n_{c}"), F.col("_rows"))).alias("std"))
            for c in columns]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def apply_standard(table: DataFrame, params: DataFrame, columns=MODEL_FEATURES, key: str | None = "transaction_id",
                   keep=()) -> DataFrame:
    """z = (filled - mean) / std, 0 for a constant column; parameters inlined as literals."""
    p = {r.column_name: (r.mean, r.std) for r in params.collect()}
    out = ([F.col(key)] if key else []) + [F.col(k) for k in keep]
    for c in columns:
        mean, std = p[c]
        filled = F.coalesce(finite_or_null(F.col(c)), F.lit(mean).cast("double"))
        if mean is None or not std:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((filled - F.lit(mean)) / F.lit(std)).alias(c))
    return table.select(*out)


def standard_scale(txns: DataFrame, columns=MODEL_FEATURES, key: str = "transaction_id") -> DataFrame:
    table = with_calendar(txns)
    return apply_standard(table, standard_parameters(table, columns), columns, key)


def mean_impute(txns: DataFrame, columns=MODEL_FEATURES, key: str = "transaction_id") -> DataFrame:
    """The features with missing and infinite values replaced by the mean of the others."""
    table = with_calendar(txns)
    means = {r.column_name: r.mean for r in standard_parameters(table, columns).collect()}
    return table.select(key, *[F.coalesce(finite_or_null(F.col(c)), F.lit(means[c]).cast("double")).alias(c) for c in columns])


# -- the feature matrix ---------------------------------------------------------------------------

def learn_features(fit: DataFrame, key: str = "transaction_id") -> dict[str, DataFrame]:
    """All that the features learn from data, as tables: the non-fraud gap median, the count of each identifier and the
    code of each text. ``fit`` are distinct transactions."""
    median_row = non_fraud_median(fit).first()
    median = median_row["median"] if median_row else None
    coded = dormancy_features(fit, median, key=key, keep=LOW_CARDINALITY_COLUMNS)
    return {"frequency_maps": frequency_maps(fit), "label_maps": label_maps(coded, [*LOW_CARDINALITY_COLUMNS, "dormancy_bucket"]).drop("_rows"),
            "gap_median": fit.sparkSession.createDataFrame([(median,)], "median double")}


def apply_features(txns: DataFrame, state: dict[str, DataFrame], key: str = "transaction_id", label: str = "is_fraud", keep=()) -> DataFrame:
    """The features of ``txns`` (unscaled), with what ``learn_features`` found, maybe on other rows and long ago. A row's
    features depend on no other row of ``txns``. ``keep`` columns ride along."""
    learned = state["gap_median"].first()
    t = F.col("timestamp")
    base = txns.select(
        key, *keep, "timestamp", F.col(label).cast("int").alias(label), F.nanvl("amount", F.lit(None).cast("double")).alias("amount"),
        "spending_deviation_score", F.col("velocity_score").cast("double").alias("velocity_score"),
        "geo_anomaly_score", cal.hour(t).alias("hour"), cal.day_of_week(t).alias("day_of_week"),
        cal.month(t).alias("month"), cal.is_weekend(t).cast("int").alias("is_weekend"),
        cal.is_high_risk_hour(t).cast("int").alias("is_high_risk_hour"),
        amount_log(F.col("amount")).alias("amount_log"), *LOW_CARDINALITY_COLUMNS, *FREQUENCY_COLUMNS,
        F.col("time_since_last_transaction").alias("_gap"))
    out = dormancy_features(base, learned["median"] if learned else None, "_gap", key, keep=[c for c in base.columns if c not in (key, "_gap")])
    coded = [*LOW_CARDINALITY_COLUMNS, "dormancy_bucket"]
    maps = state["label_maps"].withColumn("_rows", F.lit(1))  # few texts per column
    out = apply_labels(out, maps, coded, key, keep=[c for c in out.columns if c != key and c not in LOW_CARDINALITY_COLUMNS])
    out = apply_frequency(out, state["frequency_maps"], key=key, keep=[c for c in out.columns if c != key and c not in FREQUENCY_COLUMNS])
    return out.withColumnRenamed("gap_filled", GAP)


def build_features(txns: DataFrame, fit: DataFrame | None = None, key: str = "transaction_id",
                   label: str = "is_fraud") -> tuple[DataFrame, dict[str, DataFrame]]:
    """All per-transaction features of the model matrix (unscaled) and the fitted state.

    ``txns`` are distinct transactions; ``fit`` (default: the same rows) is where medians, maps and
    codes are learned, so a caller can fit on the training period only.
    """
    state = learn_features(txns if fit is None else fit, key)
    return apply_features(txns, state, key, label), state


def feature_matrix(txns: DataFrame, key: str = "transaction_id", label: str = "is_fraud") -> DataFrame:
    """transaction_id, the 23 numeric features and the integer label, before scaling and splitting."""
    feats, _ = build_features(txns, key=key, label=label)
    return feats.select(key, *[F.col(c).cast("double").alias(c) for c in MATRIX_FEATURES], F.col(label))
