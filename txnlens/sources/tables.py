"""Typed readers of the three raw tables and load-time rules (NaN handling, leak drop, replays)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.config import DROP_ON_LOAD

TXN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("sender_account", T.StringType()),
    T.StructField("receiver_account", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("device_used", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("time_since_last_transaction", T.DoubleType()),
    T.StructField("spending_deviation_score", T.DoubleType()),
    T.StructField("velocity_score", T.LongType()),
    T.StructField("geo_anomaly_score", T.DoubleType()),
    T.StructField("payment_channel", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device_hash", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

FEED_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in TXN_SCHEMA.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(path)
    # Parquet may store timestamps without time zone; the tables are defined in UTC.
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log as stored: all rows, replays included, NaN kept."""
    return _read(spark, table_path(tables_dir, "txn_log"), TXN_SCHEMA)


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "analyst_reviews"), REVIEW_SCHEMA)


def read_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delimited text feed, every column read as text (declared schema, nothing inferred)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "txn_feed_text"))


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Treat NaN as a missing value in every floating column (the profiling convention)."""
    doubles = set(double_columns(df))
    return df.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in doubles else F.col(c)
                       for c in df.columns])


def drop_leaky(df: DataFrame, columns=DROP_ON_LOAD) -> DataFrame:
    """Drop post-event columns that would leak the label into any analysis."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def distinct_transactions(df: DataFrame) -> DataFrame:
    """One row per transaction_id. Replays are exact copies, so any copy is the transaction."""
    return df.dropDuplicates(["transaction_id"])


def profiling_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiling view of the log: all rows, fraud_type dropped on load."""
    return drop_leaky(read_transactions(spark, tables_dir))


def is_finite(c: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c.cast("double"))


def is_missing(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


def bool_text(c: Column) -> Column:
    """Boolean as Python-style text: 'True' / 'False'."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))
