"""Calendar features, time coverage and calendar distributions of the event timestamp (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.config import HIGH_RISK_HOURS
from txnlens.functions import calendar as cal


def with_calendar(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Adds hour, day_of_week (Monday 0), month and quarter."""
    return df.withColumns(cal.calendar_columns(F.col(ts)))


def temporal_features(df: DataFrame, ts: str = "timestamp", key: str = "transaction_id") -> DataFrame:
    t = F.col(ts)
    return df.select(
        key, cal.hour(t).alias("hour"), cal.day_of_week(t).alias("day_of_week"), cal.month(t).alias("month"),
        cal.quarter(t).alias("quarter"), cal.is_weekend(t).cast("int").alias("is_weekend"),
        cal.is_high_risk_hour(t).cast("int").alias("is_high_risk_hour"), cal.day_name(t).alias("day_name"),
        cal.month_name(t).alias("month_name"))


def time_coverage(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """First/last time, whole days between them, busiest hour/weekday/month (ties: smallest) and
    weekend share, in one aggregation."""
    t = F.col(ts)
    one = df.agg(
        F.min(t).alias("first_ts"), F.max(t).alias("last_ts"),
        F.mode(cal.hour(t), True).alias("peak_hour"), F.mode(cal.day_name(t), True).alias("peak_day"),
        F.mode(cal.month_name(t), True).alias("peak_month"),
        F.avg(F.when(cal.is_weekend(t), 100.0).otherwise(0.0)).alias("weekend_pct"))
    span = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(86_400_000_000))
    return one.select("first_ts", "last_ts", span.cast("long").alias("span_days"),
                      F.col("peak_hour").cast("int"), "peak_day", "peak_month", "weekend_pct")


def calendar_distribution(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Row counts per hour, weekday name and month name (long form: unit, value, n)."""
    t = F.col(ts)
    parts = F.array(
        F.struct(F.lit("hour").alias("unit"), cal.hour(t).cast("string").alias("value")),
        F.struct(F.lit("day").alias("unit"), cal.day_name(t).alias("value")),
        F.struct(F.lit("month").alias("unit"), cal.month_name(t).alias("value")))
    long = df.select(F.explode(parts).alias("p")).select("p.unit", "p.value")
    return long.groupBy("unit", "value").agg(F.count(F.lit(1)).alias("n")).orderBy("unit", F.col("n").desc(), "value")


def hourly_fraud_rate(df: DataFrame, ts: str = "timestamp", label: str = "is_fraud") -> DataFrame:
    """Fraud rate per UTC hour and its lift over the overall rate."""
    per = df.groupBy(cal.hour(F.col(ts)).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label)).alias("n_fraud"))
    overall = Window.partitionBy()  # over at most 24 rows
    rate_all = F.sum("n_fraud").over(overall) / F.sum("n").over(overall)
    return per.select(
        F.col("hour").cast("int"), "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("fraud_rate"),
        F.col("hour").isin(*HIGH_RISK_HOURS).alias("is_high_risk_hour"),
        F.when(rate_all > 0, (F.col("n_fraud") / F.col("n")) / rate_all).alias("lift")).orderBy("hour")


def hour_risk_bucket(df: DataFrame, ts: str = "timestamp", label: str = "is_fraud") -> DataFrame:
    """Transactions and fraud rate per part of the UTC day; the night holds the high-risk hours."""
    t = F.col(ts)
    hour = cal.hour(t)
    bucket = F.when(cal.is_high_risk_hour(t), "night").when(hour < 12, "morning").when(hour < 18, "day").otherwise("evening")
    return df.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label)).alias("n_fraud")).withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))
