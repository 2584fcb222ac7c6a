"""The explainable rule-based risk score: dormancy, amount and hour points, tier and decision.

Points (days of inactivity, amount, UTC hour) are the weights shown on the risk dashboard:
dormancy 35 / 20 / 10 / 0 for more than 180 / 90 / 30 days, amount 25 / 15 / 5 for more than
500 / 200 / otherwise, hour 20 before 06:00 or after 22:00 else 5. The score is clamped to [1, 99.9];
above 70 is HIGH (blocked), above 40 MEDIUM (pending), otherwise LOW (approved).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTORS = ("dormancy", "amount", "time")


def dormancy_points(gap_days: Column) -> Column:
    known = gap_days.isNotNull() & ~F.isnan(gap_days)
    return (F.when(~known, 0.0).when(gap_days > 180, 35.0).when(gap_days > 90, 20.0)
            .when(gap_days > 30, 10.0).otherwise(0.0))


def amount_points(amount: Column) -> Column:
    known = amount.isNotNull() & ~F.isnan(amount)
    return F.when(~known, 5.0).when(amount > 500, 25.0).when(amount > 200, 15.0).otherwise(5.0)


def time_points(ts: Column) -> Column:
    h = F.hour(ts)
    return F.when((h < 6) | (h > 22), 20.0).otherwise(5.0)


def tier(score: Column) -> Column:
    return F.when(score > 70, "HIGH").when(score > 40, "MEDIUM").otherwise("LOW")


def decision(tier_col: Column) -> Column:
    return (F.when(tier_col == "HIGH", "BLOCKED").when(tier_col == "MEDIUM", "PENDING")
            .otherwise("APPROVED"))


def with_points(df: DataFrame, gap="time_since_last_transaction", amount="amount",
                ts="timestamp") -> DataFrame:
    """Adds the three unclamped factor points."""
    return df.withColumns({
        "dormancy_points": dormancy_points(F.col(gap)),
        "amount_points": amount_points(F.col(amount)),
        "time_points": time_points(F.col(ts)),
    })


def with_score(df: DataFrame, gap="time_since_last_transaction", amount="amount",
               ts="timestamp") -> DataFrame:
    """Adds score, tier, decision and the factor breakdown (array of name/points structs)."""
    p = with_points(df, gap, amount, ts)
    total = F.col("dormancy_points") + F.col("amount_points") + F.col("time_points")
    p = p.withColumn("score", F.least(F.greatest(total, F.lit(1.0)), F.lit(99.9)))
    p = p.withColumn("tier", tier(F.col("score")))
    p = p.withColumn("decision", decision(F.col("tier")))
    factors = F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(f"{name}_points").alias("points"))
        for name in FACTORS])
    return p.withColumn("factors", factors)
