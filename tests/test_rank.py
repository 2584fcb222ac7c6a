"""The distributed ordering helpers agree with pandas on skewed, tied and null-bearing input."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from txnlens.operators import rank


def _frame(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    # One group holds most rows (a hot key); values repeat a lot (ties).
    pdf = pd.DataFrame({"g": rng.choice(["hot", "b", "c"], n, p=[0.8, 0.15, 0.05]),
                        "v": rng.integers(0, 40, n).astype(float), "t": np.arange(n)})
    pdf.loc[::97, "v"] = None
    return pdf, spark.createDataFrame(pdf, "g string, v double, t long")


def test_exact_quantiles_match_pandas(spark):
    pdf, df = _frame(spark)
    got = rank.exact_quantiles(df, ["g"], "v", [0.1, 0.25, 0.5, 0.9]).toPandas()
    for (g, p), q in got.set_index(["g", "prob"])["quantile"].items():
        assert abs(q - pdf[pdf.g == g]["v"].dropna().quantile(p)) < 1e-12


def test_average_ranks_match_pandas(spark):
    pdf, df = _frame(spark)
    got = rank.value_ranks(df, ["g"], "v").toPandas()
    exp = pdf.dropna().assign(r=lambda x: x.groupby("g")["v"].rank())[["g", "v", "r"]].drop_duplicates()
    merged = exp.merge(got, on=["g", "v"])
    assert len(merged) == len(exp)
    assert (merged["r"] - merged["avg_rank"]).abs().max() < 1e-12


def test_row_index_and_lag(spark):
    pdf, df = _frame(spark)
    idx = rank.row_index(df, [F.col("g"), F.col("t")]).toPandas()
    exp = pdf.sort_values(["g", "t"]).reset_index(drop=True)
    exp["row_index"] = np.arange(len(exp))
    assert idx.merge(exp, on=["g", "t"]).eval("row_index_x == row_index_y").all()
    lag = rank.ordered_lag(df, [F.col("g"), F.col("t")], "g", ["t"]).toPandas()
    exp["prev"] = exp.groupby("g")["t"].shift(1)
    m = lag.merge(exp, on=["g", "t"])
    assert ((m["prev_t"].fillna(-1)) == m["prev"].fillna(-1)).all()


def test_descending_order(spark):
    _, df = _frame(spark, 500)
    idx = rank.row_index(df, [F.col("t").desc()]).toPandas()
    assert (idx["row_index"] == 499 - idx["t"]).all()
