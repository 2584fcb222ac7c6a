"""New fraud rows against a search of all pairs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnlens.operators import oversampling
from txnlens.operators.features import ROBUST_COLUMNS


def _train(spark, n_fraud, n_rest, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_fraud, 7)) * [1, 5, 1, 1, 0.1, 1, 2]
    x[5:15] = x[4]  # more equal rows than a row has neighbours
    x[20:23] = x[20]
    rows = [(f"F{k:04}", 1, *map(float, v), k % 24) for k, v in enumerate(x)]
    rows += [("odd", 1, float("nan"), *[0.0] * 6, 3), ("odder", 1, None, *[0.0] * 6, 3)]
    rows += [(f"N{k}", 0, *[0.0] * 7, 1) for k in range(n_rest)]
    return x, spark.createDataFrame(rows, "transaction_id string, label int, " + ", ".join(f"{c} double" for c in ROBUST_COLUMNS) + ", hour int")


@pytest.mark.parametrize("region_rows", [4000, 20])
def test_new_rows_lie_between_true_neighbours(spark, region_rows):
    x, train = _train(spark, 400, 1500)
    rows = oversampling.smote(train, region_rows=region_rows).collect()
    assert sorted(r.new_id for r in rows) == list(range(1, 1500 - 402 + 1))
    uses = Counter(r.base_id for r in rows)
    assert len(uses) == 400 and max(uses.values()) - min(uses.values()) <= 1
    picks = Counter()
    for r in rows:
        base, other = int(r.base_id[1:]), int(r.neighbour_id[1:])
        far = np.sqrt(((x - x[base])**2).sum(1))
        assert base != other and far[other] <= np.sort(np.delete(far, base))[4] + 1e-12 and 0 <= r.share < 1
        assert [r[c] for c in ROBUST_COLUMNS] == pytest.approx(x[base] + r.share * (x[other] - x[base]))
        assert (r.label, r.hour) == (1, base % 24)
        picks[int((np.delete(far, base) < far[other]).sum())] += 1
    assert min(picks[k] for k in range(5)) > len(rows) / 8 and 0.45 < np.mean([r.share for r in rows]) < 0.55
    assert set(rows) == set(oversampling.smote(train.repartition(3), region_rows=region_rows).collect())


def test_no_new_rows_without_a_pair(spark):
    _, train = _train(spark, 30, 10)
    assert oversampling.smote(train).count() == 0
    assert oversampling.smote(train.where("label = 0 or transaction_id = 'F0001'")).count() == 0
    assert oversampling.smote(train.limit(0)).count() == 0
    two = train.where("label = 0 or transaction_id in ('F0001', 'F0002')")
    assert {(r.base_id, r.neighbour_id) for r in oversampling.smote(two).collect()} == {("F0001", "F0002"), ("F0002", "F0001")}


def test_regions_without_rows_have_no_neighbours(spark):
    x = np.random.default_rng(3).normal(size=(300, 7))
    x[:, 0] = np.where(np.arange(300) < 100, 0.0, 100.0)  # the first cut lies at the largest value, so nothing lies beyond it
    points = spark.createDataFrame([(f"F{k:03}", [*map(float, v)]) for k, v in enumerate(x)], "id string, x array<double>")
    found = {tuple(r.x): [n.id for n in r.near] for r in oversampling.nearest_rows(points, k=3, region_rows=50).collect()}
    for v in x:
        assert found[tuple(v)] == [f"F{k:03}" for k in np.argsort(np.sqrt(((x - v)**2).sum(1)))[:4]]
