"""Typing of the delimited text feed, with a quarantine for rows that cannot be typed.

Rules: every field is trimmed; the missing-value tokens below mean null; timestamps must be
ISO-8601 (date, 'T' or space, hours and minutes, optional seconds and fraction, optional 'Z') and
are read as UTC; numbers are an optional sign, digits, optional fraction and exponent, or
inf / -inf; the label is true/1 or false/0 in any case; category columns are lower-cased.
The first failing check names the reason: bad_timestamp, bad_amount, bad_label, bad_number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.sources.tables import TXN_SCHEMA

# Text tokens that stand for a missing value in the feed.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN")
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z?$"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INFINITY = r"^[+-]?(?i)inf$"
INTEGER = r"^[+-]?\d+(\.0+)?$"
CATEGORY_COLUMNS = ("transaction_type", "merchant_category", "location", "device_used", "payment_channel")
NUMBER_COLUMNS = ("time_since_last_transaction", "spending_deviation_score", "geo_anomaly_score")
TYPED_COLUMNS = [f.name for f in TXN_SCHEMA.fields if f.name != "fraud_type"]


def clean_text(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def _number_ok(t: Column) -> Column:
    return t.isNull() | t.rlike(NUMBER) | t.rlike(INFINITY)


def _to_double(t: Column) -> Column:
    inf = F.when(F.lower(t).rlike(r"^-inf$"), F.lit(float("-inf"))).when(
        F.lower(t).rlike(r"^\+?inf$"), F.lit(float("inf")))
    return F.coalesce(inf, F.when(t.rlike(NUMBER), t.try_cast("double")))


def _to_timestamp(t: Column) -> Column:
    body = F.regexp_replace(F.regexp_replace(t, "Z$", ""), "T", " ")
    body = F.when(F.length(body) == 16, F.concat(body, F.lit(":00"))).otherwise(body)
    return F.when(t.rlike(ISO_TIMESTAMP), body.try_cast("timestamp"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed columns plus ``_reason`` (null when the row is accepted) and the raw texts."""
    c = {name: clean_text(F.col(name)) for name in feed.columns}
    ts = _to_timestamp(c["timestamp"])
    label_text = F.lower(c["is_fraud"])
    label = F.when(label_text.isin("true", "1"), F.lit(True)).when(label_text.isin("false", "0"), F.lit(False))
    numbers_ok = F.lit(True)
    for name in NUMBER_COLUMNS:
        numbers_ok = numbers_ok & _number_ok(c[name])
    velocity_ok = c["velocity_score"].isNull() | c["velocity_score"].rlike(INTEGER)
    reason = (F.when(ts.isNull(), "bad_timestamp").when(~_number_ok(c["amount"]), "bad_amount")
              .when(label.isNull(), "bad_label").when(~(numbers_ok & velocity_ok), "bad_number"))
    typed = {
        "transaction_id": c["transaction_id"], "timestamp": ts, "sender_account": c["sender_account"],
        "receiver_account": c["receiver_account"], "amount": _to_double(c["amount"]), "is_fraud": label,
        "velocity_score": F.regexp_replace(c["velocity_score"], r"\.0+$", "").try_cast("long"),
        "ip_address": c["ip_address"], "device_hash": c["device_hash"],
    }
    for name in CATEGORY_COLUMNS:
        typed[name] = F.lower(c[name])
    for name in NUMBER_COLUMNS:
        typed[name] = _to_double(c[name])
    return feed.select(*[typed[n].alias(n) for n in TYPED_COLUMNS], reason.alias("_reason"),
                       F.col("timestamp").alias("raw_timestamp"), F.col("amount").alias("raw_amount"))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows, one per transaction_id (rows sharing an id are copies)."""
    return parsed.where(F.col("_reason").isNull()).select(*TYPED_COLUMNS).dropDuplicates(["transaction_id"])


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine: one row per rejected transaction_id with its first failing check."""
    return (parsed.where(F.col("_reason").isNotNull())
            .select("transaction_id", F.col("_reason").alias("reason"), "raw_timestamp", "raw_amount")
            .dropDuplicates(["transaction_id"]))
