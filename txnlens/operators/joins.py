"""Joins of per-key statistics back onto the rows, safe against hot keys.

One sender, address or device may carry a large share of all rows. A plain shuffle join sends all
of them to one task. Here keys whose row count exceeds a quarter of an even partition share are
joined by broadcast (there can be at most 4 x partitions such keys, so the broadcast is bounded),
and the rest by an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.session import shuffle_partitions


def skew_safe_join(big: DataFrame, stats: DataFrame, on: list[str], how: str = "left",
                   weight_col: str = "_rows") -> DataFrame:
    """Join ``stats`` (one row per key, ``weight_col`` = rows of ``big`` with that key) onto ``big``.
    ``weight_col`` is dropped from the result."""
    spark = big.sparkSession
    total = stats.agg(F.sum(weight_col)).first()[0] or 0
    threshold = max(1, total // (4 * shuffle_partitions(spark)))
    hot = stats.where(F.col(weight_col) > threshold).drop(weight_col)
    cold = stats.where(F.col(weight_col) <= threshold).drop(weight_col)
    hot_keys = F.broadcast(hot.select(*on))
    big_hot = big.join(hot_keys, on, "left_semi").join(F.broadcast(hot), on, how)
    big_cold = big.join(hot_keys, on, "left_anti").join(cold, on, how)
    return big_hot.unionByName(big_cold)
