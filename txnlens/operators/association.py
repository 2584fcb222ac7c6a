"""Pairwise association of features and of categorical columns.

* Pearson and Spearman coefficients of every pair of the leak-free numeric features, each over the
  rows where both values are finite (pairwise complete);
* variance ranking and binned mutual information with the label;
* contingency tables and chi-square independence tests of low-cardinality categorical columns.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.config import CHI_SQUARE_CANDIDATES, LEAKY_COLUMNS, MODEL_FEATURES
from txnlens.functions import calendar as cal
from txnlens.functions.stats import chi2_sf
from txnlens.operators.joins import skew_safe_join
from txnlens.operators.profile import is_numeric_type
from txnlens.operators.rank import value_ranks
from txnlens.operators.temporal import with_calendar
from txnlens.session import ship_package
from txnlens.sources.tables import bool_text, finite_or_null


def feature_pairs(features=MODEL_FEATURES) -> list[tuple[str, str]]:
    return list(combinations(list(features), 2))


def leak_free_columns(df: DataFrame, ts: str = "timestamp", leaky=LEAKY_COLUMNS) -> DataFrame:
    """role 'feature' for non-leaky numeric columns with a value (calendar parts included),
    role 'leaky' for label-carrying columns present in the table."""
    full = with_calendar(df, ts) if ts in df.columns else df
    numeric = [f.name for f in full.schema.fields if is_numeric_type(f.dataType) and f.name not in leaky]
    counts = full.agg(*[F.count(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))).alias(c)
                        for c in numeric]) if numeric else None
    rows = []
    for c in df.columns:
        if c in leaky:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("leaky").alias("role"), F.lit(1).alias("_keep")))
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit("feature").alias("role"),
                        (F.col(c) > 0).cast("int").alias("_keep")) for c in numeric] + rows
    if counts is None:
        counts = df.sparkSession.range(1)
    out = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.where(F.col("_keep") == 1).drop("_keep")


def usable_features(df: DataFrame, features=MODEL_FEATURES) -> list[str]:
    """Names of the features that have at least one value (a small driver-side list)."""
    lf = leak_free_columns(df).where(F.col("role") == "feature").collect()
    present = {r.column_name for r in lf}
    return [f for f in features if f in present]


def _finite_features(df: DataFrame, features, ts: str = "timestamp", extra=()) -> DataFrame:
    full = with_calendar(df, ts)
    return full.select(*extra, *[finite_or_null(F.col(c)).alias(c) for c in features])


def pearson_pairs(df: DataFrame, features=MODEL_FEATURES, ts: str = "timestamp") -> DataFrame:
    """All pairs i < j in one aggregation. Population covariance over the pair's complete rows
    divided by the product of the population deviations over the same rows; null when a side is
    constant there or fewer than two rows remain."""
    features = list(features)
    vals = _finite_features(df, features, ts)
    pairs = feature_pairs(features)
    # Long form: one (pair, x, y) row per complete pair of each row; four aggregates per pair group.
    entries = F.array(*[F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                               F.struct(F.lit(k + 1).alias("pair_no"), F.col(a).alias("x"), F.col(b).alias("y")))
                        for k, (a, b) in enumerate(pairs)])
    long = vals.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    stats = long.groupBy("pair_no").agg(F.count(F.lit(1)).alias("n_pairs"), F.covar_pop("x", "y").alias("c"),
                                        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
                                        (F.min("x") < F.max("x")).alias("x_varies"),
                                        (F.min("y") < F.max("y")).alias("y_varies"))
    names = df.sparkSession.createDataFrame([(k + 1, a, b) for k, (a, b) in enumerate(pairs)],
                                            "pair_no int, feature1 string, feature2 string")
    # A constant side is detected exactly by min == max; its streaming deviation can be a tiny non-zero.
    ok = (F.col("n_pairs") >= 2) & F.col("x_varies") & F.col("y_varies") & (F.col("sx") > 0) & (F.col("sy") > 0)
    # greatest/least skip nulls, so the undefined case is applied outside the clipping.
    r = F.when(ok, F.least(F.greatest(F.col("c") / (F.col("sx") * F.col("sy")), F.lit(-1.0)), F.lit(1.0)))
    return names.join(F.broadcast(stats), "pair_no", "left").select(
        "pair_no", "feature1", "feature2", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        r.alias("pearson")).orderBy("pair_no")


def spearman_pairs(df: DataFrame, features=MODEL_FEATURES, ts: str = "timestamp",
                   key: str = "transaction_id") -> DataFrame:
    """Pearson coefficient of average ranks, ranks taken within each pair's complete rows.

    Rows sharing ``key`` are copies; they are collapsed with a multiplicity weight. A feature gets
    one rank set per distinct set of rows it is paired over (its own finite rows, narrowed by each
    partner that can be missing). Ranks come from a distributed sort of (set, value) counts, are
    centred on their exact mean (n + 1) / 2, and joined back with hot values broadcast.
    """
    features = list(features)
    pairs = feature_pairs(features)
    vals = _finite_features(df, features, ts, extra=[key])
    rows = vals.groupBy(key).agg(F.count(F.lit(1)).alias("_w"), *[F.first(c).alias(c) for c in features])
    missing_counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
    can_miss = {c for c in features if missing_counts[c] > 0}

    set_ids: dict[tuple[str, str | None], int] = {}
    for a, b in pairs:
        set_ids.setdefault((a, b if b in can_miss else None), len(set_ids))
        set_ids.setdefault((b, a if a in can_miss else None), len(set_ids))
    entries = []
    for (feat, mask), sid in set_ids.items():
        cond = F.col(feat).isNotNull()
        if mask is not None:
            cond = cond & F.col(mask).isNotNull()
        entries.append(F.when(cond, F.struct(F.lit(sid).alias("set_id"), F.col(feat).alias("value"))))
    long = (rows.select(key, "_w", F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
            .select(key, "_w", "e.set_id", "e.value"))
    ranks = value_ranks(long, ["set_id"], "value", weight_col="_w")
    centred = ranks.select("set_id", "value", (F.col("avg_rank") - (F.col("_n") + 1) / 2.0).alias("rc"),
                           F.col("_c").alias("_rows"))
    ranked = skew_safe_join(long, centred, ["set_id", "value"], "inner")
    wide = ranked.groupBy(key).agg(F.first("_w").alias("_w"), *[
        F.max(F.when(F.col("set_id") == sid, F.col("rc"))).alias(f"r_{sid}") for sid in set_ids.values()])
    aggs = []
    for k, (a, b) in enumerate(pairs):
        ra = F.col(f"r_{set_ids[(a, b if b in can_miss else None)]}")
        rb = F.col(f"r_{set_ids[(b, a if a in can_miss else None)]}")
        both = ra.isNotNull() & rb.isNotNull()
        w = F.col("_w")
        aggs += [F.sum(F.when(both, w).otherwise(0)).alias(f"n_{k}"), F.sum(F.when(both, w * ra * rb)).alias(f"ab_{k}"),
                 F.sum(F.when(both, w * ra * ra)).alias(f"aa_{k}"), F.sum(F.when(both, w * rb * rb)).alias(f"bb_{k}")]
    one = wide.agg(*aggs)
    out = []
    for k, (a, b) in enumerate(pairs):
        ok = (F.col(f"n_{k}") >= 2) & (F.col(f"aa_{k}") > 0) & (F.col(f"bb_{k}") > 0)
        rho = F.col(f"ab_{k}") / F.sqrt(F.col(f"aa_{k}") * F.col(f"bb_{k}"))
        rho = F.when(ok, F.least(F.greatest(rho, F.lit(-1.0)), F.lit(1.0)))
        out.append(F.struct(F.lit(k + 1).alias("pair_no"), F.lit(a).alias("feature1"), F.lit(b).alias("feature2"),
                            F.col(f"n_{k}").cast("long").alias("n_pairs"), rho.alias("spearman")))
    return one.select(F.explode(F.array(*out)).alias("p")).select("p.*").orderBy("pair_no")


def strong_pairs(pearson: DataFrame, spearman: DataFrame, threshold: float = 0.5,
                 limit: int = 10) -> DataFrame:
    """Pairs with |pearson| > threshold in pair order, at most ``limit``, with both coefficients;
    month-quarter is flagged as structural (one is derived from the other)."""
    both = pearson.join(spearman.select("feature1", "feature2", "spearman"), ["feature1", "feature2"], "left")
    strong = both.where(F.col("pearson").isNotNull() & (F.abs("pearson") > threshold))
    strong = strong.orderBy("pair_no").limit(limit)
    structural = ((F.least("feature1", "feature2") == "month") & (F.greatest("feature1", "feature2") == "quarter"))
    from pyspark.sql import Window
    w = Window.orderBy("pair_no")  # at most ``limit`` rows
    return strong.select(F.row_number().over(w).cast("int").alias("ordinal"), "feature1", "feature2",
                         "pearson", "spearman", structural.alias("is_structural"))


def variance_rank(df: DataFrame, features=MODEL_FEATURES, ts: str = "timestamp", limit: int = 15) -> DataFrame:
    """Sample variance after mean imputation, from one aggregation: imputed cells sit on the mean, so
    the sum of squares is that of the finite values and only the divisor changes."""
    features = list(features)
    vals = _finite_features(df, features, ts)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in features:
        aggs += [F.count(c).alias(f"n_{c}"), F.var_samp(c).alias(f"v_{c}")]
    one = vals.agg(*aggs)
    rows = []
    for c in features:
        m2 = F.coalesce(F.col(f"v_{c}") * (F.col(f"n_{c}") - 1), F.lit(0.0))
        var = F.when(F.col(f"n_{c}") > 0, F.try_divide(m2, F.col("_rows") - 1))
        rows.append(F.struct(F.lit(c).alias("feature"), var.alias("variance"), F.col(f"n_{c}").alias("_n")))
    out = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where(F.col("_n") > 0).drop("_n")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("variance").desc_nulls_last(), "feature")  # at most 9 rows
    return out.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit).orderBy("rank")


def mutual_info(df: DataFrame, features=MODEL_FEATURES, label: str = "is_fraud", ts: str = "timestamp",
                bins: int = 10) -> DataFrame:
    """Plug-in mutual information (nats) between each feature cut into ``bins`` equal-width bins
    (missing values one more bin) and the label."""
    features = list(features)
    vals = _finite_features(df, features, ts, extra=[label])
    bounds = vals.agg(*[F.min(c).alias(f"lo_{c}") for c in features], *[F.max(c).alias(f"hi_{c}") for c in features])
    joined = vals.crossJoin(F.broadcast(bounds))
    entries = []
    for c in features:
        x, lo, hi = F.col(c), F.col(f"lo_{c}"), F.col(f"hi_{c}")
        width = (hi - lo) / bins
        k = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1))
        b = F.when(x.isNull(), F.lit(-1)).when(hi == lo, F.lit(0)).otherwise(k).cast("int")
        entries.append(F.struct(F.lit(c).alias("feature"), b.alias("bin")))
    long = joined.select(F.col(label).alias("_y"), F.explode(F.array(*entries)).alias("e")).select("e.feature", "e.bin", "_y")
    cells = long.groupBy("feature", "bin", "_y").agg(F.count(F.lit(1)).alias("c"))
    by_bin = cells.groupBy("feature", "bin").agg(F.sum("c").alias("cb"))
    by_y = cells.groupBy("feature", "_y").agg(F.sum("c").alias("cy"))
    tot = cells.groupBy("feature").agg(F.sum("c").alias("N"))
    m = cells.join(by_bin, ["feature", "bin"]).join(by_y, ["feature", "_y"]).join(tot, "feature")
    term = F.col("c") / F.col("N") * F.log(F.col("c") * F.col("N") / (F.col("cb") * F.col("cy")))
    mi = m.groupBy("feature").agg(F.sum(term).alias("mutual_info"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("mutual_info").desc(), "feature")  # one row per feature
    return mi.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def with_weekend_text(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn("is_weekend", bool_text(cal.is_weekend(F.col(ts))))


def chi_square_pairs(df: DataFrame, candidates=CHI_SQUARE_CANDIDATES, max_cardinality: int = 20,
                     max_tests: int | None = 10) -> list[tuple[str, str]]:
    """The tested pairs: candidates with 2..max_cardinality-1 distinct values, pairs i < j, first
    ``max_tests`` (None: all). Reads one small aggregate of distinct counts."""
    derive = "is_weekend" in candidates and "is_weekend" not in df.columns and "timestamp" in df.columns
    table = with_weekend_text(df) if derive else df
    present = [c for c in candidates if c in table.columns]
    if not present:
        return []
    counts = table.agg(*[F.count_distinct(F.col(c).cast("string")).alias(c) for c in present]).first()
    kept = [c for c in present if 1 < counts[c] < max_cardinality]
    return list(combinations(kept, 2))[:max_tests]


def crosstab(df: DataFrame, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Long contingency counts (variable1, variable2, value1, value2, n) for each tested pair, from one
    exploded aggregation whose groups are bounded by pairs x cardinality^2."""
    pairs = chi_square_pairs(df) if pairs is None else pairs
    wants_weekend = any("is_weekend" in pair for pair in pairs) and "is_weekend" not in df.columns
    table = with_weekend_text(df) if wants_weekend else df
    schema = "variable1 string, variable2 string, value1 string, value2 string, n bigint"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    cells = F.array(*[F.struct(F.lit(a).alias("variable1"), F.lit(b).alias("variable2"),
                               F.col(a).cast("string").alias("value1"), F.col(b).cast("string").alias("value2"))
                      for a, b in pairs])
    long = table.select(F.explode(cells).alias("c")).select("c.*").where(
        F.col("value1").isNotNull() & F.col("value2").isNotNull())
    return long.groupBy("variable1", "variable2", "value1", "value2").agg(F.count(F.lit(1)).alias("n"))


def chi_square(df: DataFrame, pairs: list[tuple[str, str]] | None = None, significance: float = 0.05) -> DataFrame:
    """Chi-square test per pair from the long contingency table.

    Absent cells (observed 0) are accounted for in closed form, so the r x c grid is never built:
    sum over absent cells of (E - c)^2 / E = (n - sum E) - 2c(rc - k) + c^2 (n S_R S_C - sum 1/E),
    with S_R, S_C the sums of reciprocal row and column totals and k the number of present cells.
    """
    ship_package(df.sparkSession)
    pairs = chi_square_pairs(df) if pairs is None else pairs
    ct = crosstab(df, pairs)
    order = {p: i for i, p in enumerate(pairs)}
    keys = ["variable1", "variable2"]
    rows = ct.groupBy(*keys, "value1").agg(F.sum("n").alias("_row_total"))
    cols = ct.groupBy(*keys, "value2").agg(F.sum("n").alias("_col_total"))
    rsum = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_rows"), F.sum(1.0 / F.col("_row_total")).alias("_inv_rows"),
                                   F.sum("_row_total").alias("_total"))
    csum = cols.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_cols"), F.sum(1.0 / F.col("_col_total")).alias("_inv_cols"))
    cell = ct.join(rows, [*keys, "value1"]).join(cols, [*keys, "value2"]).join(rsum, keys).join(csum, keys)
    dof = (F.col("_n_rows") - 1) * (F.col("_n_cols") - 1)
    corr = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    e = F.col("_row_total") * F.col("_col_total") / F.col("_total")
    cell = cell.withColumn("_expected", e).withColumn("_yates", corr).withColumn("_dof", dof)
    present = F.pow(F.abs(F.col("n") - F.col("_expected")) - F.col("_yates"), 2) / F.col("_expected")
    per = cell.groupBy(*keys).agg(
        F.sum(present).alias("_present"), F.sum("_expected").alias("_sum_e"), F.sum(1.0 / F.col("_expected")).alias("_sum_inv_e"),
        F.count(F.lit(1)).alias("_k"), F.first("_total").alias("_total"), F.first("_n_rows").alias("_n_rows"),
        F.first("_n_cols").alias("_n_cols"), F.first("_inv_rows").alias("_inv_rows"), F.first("_inv_cols").alias("_inv_cols"),
        F.first("_yates").alias("_yates"), F.first("_dof").alias("dof"))
    cc = F.col("_yates")
    absent = ((F.col("_total") - F.col("_sum_e")) - 2 * cc * (F.col("_n_rows") * F.col("_n_cols") - F.col("_k"))
              + cc * cc * (F.col("_total") * F.col("_inv_rows") * F.col("_inv_cols") - F.col("_sum_inv_e")))
    stat = F.greatest(F.col("_present") + absent, F.lit(0.0))
    p = F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_sf(stat, F.col("dof").cast("double")))
    pos = F.create_map(*[x for (a, b), i in order.items() for x in (F.lit(f"{a}|{b}"), F.lit(i))]) if order else None
    res = per.select(*keys, stat.alias("chi2_statistic"), F.col("dof").cast("int").alias("dof"), p.alias("p_value"))
    res = res.withColumn("significant", F.col("p_value") < significance)
    if pos is not None:
        res = res.orderBy(pos[F.concat_ws("|", "variable1", "variable2")])
    return res


def significant_tests(df: DataFrame, significance: float = 0.05) -> tuple[DataFrame, int]:
    """The pairs of candidate columns that depend on each other significantly, strongest first, and the number of pairs
    tested. All pairs are tested, not only the first few."""
    from pyspark.sql import Window
    pairs = chi_square_pairs(df, max_tests=None)
    w = Window.orderBy(F.desc("chi2_statistic"), "variable1", "variable2")  # at most one row per tested pair
    found = chi_square(df, pairs, significance).where("significant") if pairs else df.sparkSession.createDataFrame(
        [], "variable1 string, variable2 string, chi2_statistic double, dof int, p_value double")
    return found.select(F.row_number().over(w).cast("int").alias("rank"), "variable1", "variable2", "chi2_statistic", "dof",
                        "p_value"), len(pairs)
