"""What a transaction breaks with: kinds of device that its sender never used, places other than the usual one.

Both need the sender's whole history in time order. The transactions are sorted by sender and time and cut into slices of
equal size, whoever the sender is. What a sender did in earlier slices reaches a slice as a short list of counts, so a
sender with a large share of all rows is worked on by many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.operators.rank import row_index
from txnlens.session import new_output_dir, ship_package

NEW_DEVICE_POINTS = 12
UNUSUAL_LOCATION_POINTS = 8
SLICE_ROWS = 100_000


class History:
    """Values that an account has used so far, with counts, and the most frequent one (of equals the smallest)."""

    def __init__(self):
        self.counts: dict[str, int] = {}
        self.usual: str | None = None

    def add(self, value: str | None, times: int = 1) -> None:
        if value is None:
            return
        n = self.counts[value] = self.counts.get(value, 0) + times
        most = self.counts.get(self.usual, 0)
        if n > most or n == most and value < self.usual:
            self.usual = value


def _earlier_counts(rows: DataFrame) -> DataFrame:
    """Per slice and account that began in an earlier slice: how often it used each value before the slice."""
    long = rows.select("slice", "account", F.explode(F.array(
        F.struct(F.lit("device").alias("kind"), F.col("device").alias("value")),
        F.struct(F.lit("location").alias("kind"), F.col("location").alias("value")))).alias("e")).select("slice", "account", "e.*")
    used = long.groupBy("slice", "account", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    spans = rows.groupBy("account").agg(F.min("slice").alias("first"), F.max("slice").alias("last")).where("first < last")
    used = used.join(spans, "account")
    # A line for each later slice and value, so that a running sum can carry the counts on.
    later = (used.select("account", "first", "last", "kind", "value").distinct()
             .select("account", "kind", "value", F.explode(F.sequence("first", "last")).alias("slice"), F.lit(0).cast("long").alias("n")))
    before = Window.partitionBy("account", "kind", "value").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return (used.select("account", "kind", "value", "slice", "n").unionByName(later).groupBy("account", "kind", "value", "slice")
            .agg(F.sum("n").alias("n")).withColumn("n", F.sum("n").over(before)).where("n > 0"))


def _scan(rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
    known: dict[tuple[str, str], History] = {}
    for account, kind, value, n in zip(earlier["account"], earlier["kind"], earlier["value"], earlier["n"]):
        known.setdefault((account, kind), History()).add(value, n)
    rows = rows.sort_values("place")
    fresh, usual = [], []
    current, devices, locations = object(), History(), History()
    for account, device, location in zip(rows["account"], rows["device"], rows["location"]):
        if account != current:
            current = account
            devices, locations = (known.get((account, kind), History()) for kind in ("device", "location"))
        fresh.append(bool(devices.counts) and device is not None and device not in devices.counts)
        usual.append(locations.usual)
        devices.add(device)
        locations.add(location)
    return pd.DataFrame({"transaction_id": rows["transaction_id"], "is_new_device": fresh, "usual_location": usual, "location": rows["location"]})


def device_location_change(txns: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per transaction: is its kind of device new to the sender, which location is the sender's usual one so far, is this
    another, and the risk points of both. Case and outer spaces don't matter. A sender's first transaction is neither.
    A missing device or location is no habit and breaks none."""
    spark = txns.sparkSession
    ship_package(spark)
    clean = lambda c: F.lower(F.trim(F.col(c)))
    rows = txns.select("transaction_id", F.col("sender_account").alias("account"), "timestamp",
                       clean("device_used").alias("device"), clean("location").alias("location"))
    path = new_output_dir(spark, "habits")
    (row_index(rows, [F.col("account"), F.col("timestamp"), F.col("transaction_id")], name="place")
     .withColumn("slice", F.floor(F.col("place") / slice_rows).cast("int")).drop("timestamp").write.parquet(f"{path}/rows"))
    _earlier_counts(spark.read.parquet(f"{path}/rows")).write.parquet(f"{path}/earlier")
    rows, earlier = (spark.read.parquet(f"{path}/{part}") for part in ("rows", "earlier"))
    found = rows.groupBy("slice").cogroup(earlier.groupBy("slice")).applyInPandas(
        _scan, "transaction_id string, is_new_device boolean, usual_location string, location string")
    unusual = F.coalesce(F.col("usual_location") != F.col("location"), F.lit(False))
    points = F.when(F.col("is_new_device"), NEW_DEVICE_POINTS).otherwise(0) + F.when(unusual, UNUSUAL_LOCATION_POINTS).otherwise(0)
    return found.select("transaction_id", "is_new_device", "usual_location", unusual.alias("is_unusual_location"), points.cast("int").alias("points"))
