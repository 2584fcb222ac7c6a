"""Table shape, column completeness, data-quality score, validity and label-wise null rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.operators.values import unpivot_text, value_counts
from txnlens.sources.tables import is_missing, nan_as_null

NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?(inf|infinity|nan)$"


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_categorical_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.BooleanType))


def is_timestamp_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in exclude]


def categorical_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_categorical_type(f.dataType) and f.name not in exclude]


def table_profile(df: DataFrame) -> DataFrame:
    """Rows, columns and columns per kind (numeric, categorical, timestamp)."""
    kinds = [f.dataType for f in df.schema.fields]
    n_num = sum(is_numeric_type(k) for k in kinds)
    n_cat = sum(is_categorical_type(k) for k in kinds)
    n_ts = sum(is_timestamp_type(k) for k in kinds)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(kinds)).alias("n_columns"), F.lit(n_num).alias("n_numeric"),
        F.lit(n_cat).alias("n_categorical"), F.lit(n_ts).alias("n_timestamp"))


def _null_counts(df: DataFrame) -> DataFrame:
    """(column_name, data_type, non_null, null_count, rows) with NaN counted as null."""
    df = nan_as_null(df)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"nn_{i}")
                                                 for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.lit(i).alias("position"), F.col(f"nn_{i}").alias("non_null"))
        for i, c in enumerate(df.columns)]))
    return one.select("_rows", stack.alias("s")).select(
        "s.column_name", "s.data_type", "s.position", "s.non_null",
        (F.col("_rows") - F.col("s.non_null")).alias("null_count"), F.col("_rows").alias("rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null and null counts, exact distinct count and their shares."""
    nulls = _null_counts(df)
    distinct = value_counts(nan_as_null(df), df.columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_unique"))
    total_null = nulls.agg(F.sum("null_count").alias("total_null"))
    out = nulls.join(F.broadcast(distinct), "column_name", "left").crossJoin(total_null)
    pct = lambda c: F.coalesce(F.try_divide(F.col(c) * 100.0, F.col("rows")), F.lit(0.0))
    return out.select(
        "column_name", "data_type", "non_null", "null_count", pct("null_count").alias("null_pct"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        F.coalesce(F.try_divide(F.coalesce("n_unique", F.lit(0)) * 100.0, F.col("rows")),
                   F.lit(0.0)).alias("unique_pct"),
        "total_null").orderBy("position")


def column_profile_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As ``column_profile`` with HyperLogLog++ distinct counts (relative standard deviation ``rsd``,
    so about 2 x rsd at 95 % confidence). Values are unpivoted and sketched per column: map-side
    partial sketches are merged, no value is shuffled."""
    clean = nan_as_null(df)
    nulls = _null_counts(df)
    long = unpivot_text(clean, clean.columns).where(F.col("value").isNotNull())
    sketches = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("u"))
    out = nulls.join(F.broadcast(sketches), "column_name", "left")
    u = F.coalesce("u", F.lit(0)).cast("long")
    return out.orderBy("position").select(
        "column_name", "non_null", "null_count", u.alias("n_unique_approx"),
        F.coalesce(F.try_divide(u * 100.0, F.col("rows")), F.lit(0.0)).alias("unique_pct_approx"))


def quality_score(df: DataFrame) -> DataFrame:
    """Completeness, duplicates, consistency, validity and the weighted overall score.

    Every figure is derived from one aggregation of the distinct rows with their multiplicity, so
    the table is shuffled once.
    """
    clean = nan_as_null(df)
    cols = clean.columns
    n_cols = len(cols)
    grouped = clean.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    m = F.col("_m")
    text_cols = [c for c in cols if isinstance(clean.schema[c].dataType, T.StringType)]
    num_cols = numeric_columns(clean)
    aggs = [F.sum(m).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    aggs += [F.sum(F.when(F.col(c).isNotNull(), m).otherwise(0)).alias(f"nn_{i}") for i, c in enumerate(cols)]
    aggs += [F.count(F.col(c)).alias(f"tn_{i}") for i, c in enumerate(text_cols)]
    aggs += [F.count_if(F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(NUMBER_TEXT)).alias(f"tx_{i}")
             for i, c in enumerate(text_cols)]
    aggs += [F.count_if(F.abs(F.col(c).cast("double")) == float("inf")).alias(f"inf_{i}")
             for i, c in enumerate(num_cols)]
    one = grouped.agg(*aggs)
    non_null = sum((F.col(f"nn_{i}") for i in range(n_cols)), F.lit(0))
    completeness = F.coalesce(F.try_divide(non_null * 100.0, F.col("rows") * n_cols), F.lit(0.0))
    # A text column whose every value reads as a number (or which is all null) is inconsistent.
    numeric_text = sum((F.when((F.col(f"tn_{i}") == 0) | (F.col(f"tx_{i}") == 0), 1).otherwise(0)
                        for i in range(len(text_cols))), F.lit(0))
    consistency = (F.lit(n_cols) - numeric_text) * 100.0 / n_cols
    if num_cols:
        valid = sum((F.when(F.col(f"inf_{i}") == 0, 1).otherwise(0) for i in range(len(num_cols))), F.lit(0))
        validity = valid * 100.0 / len(num_cols)
    else:
        validity = F.lit(100.0)
    dups = F.col("rows") - F.col("distinct_rows")
    res = one.select(completeness.alias("completeness"), dups.alias("n_duplicates"), "rows",
                     consistency.alias("consistency"), validity.alias("validity"))
    res = res.withColumn("duplicate_pct", F.coalesce(F.try_divide(F.col("n_duplicates") * 100.0, F.col("rows")), F.lit(0.0)))
    res = res.withColumn("uniqueness", F.coalesce(F.try_divide((F.col("rows") - F.col("n_duplicates")) * 100.0,
                                                               F.col("rows")), F.lit(0.0)))
    overall = 0.4 * F.col("completeness") + 0.2 * (F.col("uniqueness") + F.col("consistency") + F.col("validity"))
    return res.select("completeness", F.col("n_duplicates").cast("long"), "duplicate_pct", "uniqueness",
                      "consistency", "validity", overall.alias("overall"))


def validity(df: DataFrame) -> DataFrame:
    """Per numeric column: NaN, null, +inf, -inf and negative finite counts."""
    cols = numeric_columns(df)
    rows = []
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count_if(F.isnan(x)).alias(f"nan_{i}"), F.count_if(x.isNull()).alias(f"null_{i}"),
                 F.count_if(x == float("inf")).alias(f"pinf_{i}"), F.count_if(x == float("-inf")).alias(f"ninf_{i}"),
                 F.count_if((x < 0) & (x != float("-inf"))).alias(f"neg_{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"nan_{i}").alias("n_nan"),
                             F.col(f"null_{i}").alias("n_null"), F.col(f"pinf_{i}").alias("n_pos_inf"),
                             F.col(f"ninf_{i}").alias("n_neg_inf"), F.col(f"neg_{i}").alias("n_negative")))
    one = df.agg(*aggs)
    out = one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    return out.withColumn("is_valid", (F.col("n_pos_inf") + F.col("n_neg_inf")) == 0)


def null_rate_by_label(df: DataFrame, column: str = "time_since_last_transaction",
                       label: str = "is_fraud", points: float = 5.0) -> DataFrame:
    """Share of missing ``column`` per label class and the soft-leak flag (classes differ by
    more than ``points`` percentage points)."""
    missing = is_missing(F.col(column))
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.avg(F.when(missing, 100.0).otherwise(0.0)).alias("_rate"))
    spread = per.agg((F.max("_rate") - F.min("_rate")).alias("_spread"), F.count(F.lit(1)).alias("_k"))
    flag = (F.col("_k") == 2) & (F.col("_spread") > points)
    return per.crossJoin(spread).select(label, "n_rows", F.round("_rate", 2).alias("null_gap_pct"),
                                        flag.alias("soft_leak"))


def class_balance(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label)).alias("n_fraud")).select(
        "n_rows", "n_fraud", F.coalesce(F.try_divide(F.col("n_fraud").cast("double"), F.col("n_rows")),
                                        F.lit(0.0)).alias("fraud_rate"))


class InvalidFrame(ValueError):
    """The input table cannot be profiled."""


def frame_validation(df: DataFrame, raise_on_invalid: bool = True) -> DataFrame:
    """Not empty, at least three columns, warn below ten rows. Reads at most ten rows."""
    n_cols = len(df.columns)
    seen = df.limit(10).count()
    if raise_on_invalid and (seen == 0 or n_cols < 3):
        raise InvalidFrame(f"input is not usable: {seen} rows seen, {n_cols} columns")
    spark = df.sparkSession
    return spark.createDataFrame(
        [(n_cols, seen > 0, seen > 0 and n_cols >= 3, seen < 10)],
        "n_columns int, has_rows boolean, is_valid boolean, small_warning boolean")


def head_sample(df: DataFrame, n: int = 100, key: str = "transaction_id") -> DataFrame:
    """The ``n`` distinct rows first in key order (a top-k, evaluated with a partial sort per task)."""
    return df.dropDuplicates([key]).orderBy(key).limit(n)


def table_bytes(df: DataFrame) -> DataFrame:
    """Size of all values: a text has its UTF-8 bytes, a boolean 1, any other value 8, a missing one 0."""
    clean = nan_as_null(df)

    def size(field: T.StructField):
        c = F.col(field.name)
        width = {T.StringType: F.octet_length(c), T.BooleanType: F.lit(1)}.get(type(field.dataType), F.lit(8))
        return F.when(c.isNotNull(), width).otherwise(0).cast("long")

    total = F.coalesce(F.sum(sum(map(size, clean.schema.fields), F.lit(0))), F.lit(0))
    return clean.agg(total.cast("long").alias("total_bytes"), F.count(F.lit(1)).alias("n")).select(
        "total_bytes", (F.col("total_bytes") / 1048576).alias("total_mb"), F.try_divide("total_bytes", "n").alias("bytes_per_row"))
