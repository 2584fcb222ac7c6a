"""Does the test period still look like the training period?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.config import LOW_CARDINALITY_COLUMNS, NUMERIC_COLUMNS
from txnlens.operators.rank import value_ranks
from txnlens.operators.sampling import time_split
from txnlens.sources.tables import finite_or_null

LEAST_SHARE = 0.0001


def _long(rows: DataFrame, columns, value) -> DataFrame:
    """One row per transaction and feature."""
    return rows.select("is_train", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in columns])))


def feature_drift(txns: DataFrame, test_fraction: float = 0.2, bins: int = 10) -> DataFrame:
    """Population stability index of each raw feature between the earlier transactions, which train a model, and the later
    ones, which test it: 0 for equal distributions; above 0.25 is commonly seen as a shift that calls for new training.

    Numbers fall into ``bins`` ranges that hold equal shares of the training rows, missing ones into a range of their
    own; categories are compared value by value. A share of less than 0.0001 counts as 0.0001. Without transactions
    every index is 0."""
    features = NUMERIC_COLUMNS + LOW_CARDINALITY_COLUMNS
    rows = time_split(txns, test_fraction, keep=features).withColumn("is_train", F.col("split") == "train")
    numbers = _long(rows, NUMERIC_COLUMNS, lambda c: finite_or_null(F.col(c)))
    ranks = value_ranks(numbers.where("is_train"), ["feature"], "value")
    reached = (F.col("_start") + F.col("_c")) * bins
    cuts = ranks.groupBy("feature").agg(F.array(*[F.min(F.when(reached >= F.col("_n") * i, F.col("value"))) for i in range(1, bins)]).alias("cuts"))
    below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut < F.col("value")))
    binned = numbers.join(F.broadcast(cuts), "feature", "left").select(  # one row of cuts per feature
        "is_train", "feature", F.when(F.col("value").isNotNull(), below).cast("string").alias("value"))
    cells = (binned.unionByName(_long(rows, LOW_CARDINALITY_COLUMNS, F.col)).groupBy("feature", "value")
             .agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test")))
    totals = cells.groupBy("feature").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))
    share = lambda n, total: F.greatest(F.coalesce(F.try_divide(n, total), F.lit(0.0)), F.lit(LEAST_SHARE))
    p, q = share(F.col("train"), F.col("n_train")), share(F.col("test"), F.col("n_test"))
    index = cells.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_bins"), F.sum((q - p) * F.log(q / p)).alias("psi"))
    names = txns.sparkSession.range(1).select(F.explode(F.lit(list(features))).alias("feature"))
    return names.join(index, "feature", "left").select("feature", F.coalesce("n_bins", F.lit(0)).alias("n_bins"), F.coalesce("psi", F.lit(0.0)).alias("psi"))
