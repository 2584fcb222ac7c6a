"""New fraud rows between similar real ones, for training data in which fraud is rare (SMOTE).

Nearest neighbours are exact. Space is cut into regions of about equal numbers of rows. The neighbours within a row's own
region bound how far its true ones can be, and only regions within that distance are searched too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.operators.features import ROBUST_COLUMNS
from txnlens.operators.joins import skew_safe_join
from txnlens.operators.rank import row_index
from txnlens.session import new_output_dir, ship_package
from txnlens.sources.tables import is_finite

REGION_ROWS = 4000
SAMPLE_ROWS = 100_000  # rows that place the borders of regions; results don't depend on them


class Regions(NamedTuple):
    """A balanced tree of cuts, each at one value of one feature, and the corners of the regions below it."""

    features: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        while len(self.cuts) and node.size and node[0] < len(self.cuts):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.features[node]] > self.cuts[node])
        return node - len(self.cuts)

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero(np.sqrt((outside**2).sum(1)) <= radius * (1 + 1e-12))


def plan_regions(sample: np.ndarray, levels: int) -> Regions:
    """Cut at the median of the feature that spreads most, ``levels`` times over."""
    inner = 2**levels - 1
    features, cuts = np.zeros(inner, int), np.zeros(inner)
    low = np.full((2 * inner + 1, sample.shape[1]), -np.inf)
    high, parts = -low, {0: sample}
    for node in range(inner):
        part = parts.pop(node)
        feature = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
        cut = np.median(part[:, feature]) if len(part) else np.clip(0, low[node, feature], high[node, feature])
        features[node], cuts[node] = feature, cut
        for child, inside in ((2 * node + 1, part[:, feature] <= cut), (2 * node + 2, part[:, feature] > cut)):
            low[child], high[child], parts[child] = low[node], high[node], part[inside]
        high[2 * node + 1, feature] = low[2 * node + 2, feature] = cut
    return Regions(features, cuts, low[inner:], high[inner:])


def _nearest(queries: np.ndarray, points: np.ndarray, k: int):
    """For a few queries at a time: their places, those of their k nearest points, and the distances."""
    step, k = max(1, 2_000_000 // max(1, len(points))), min(k, len(points))
    for a in range(0, len(queries), step):
        part = queries[a:a + step]
        far = np.sqrt(sum((part[:, None, d] - points[None, :, d])**2 for d in range(points.shape[1])))
        near = np.argpartition(far, k - 1, axis=1)[:, :k]
        yield np.arange(a, a + len(part)), near, np.take_along_axis(far, near, 1)


def nearest_rows(points: DataFrame, k: int = 5, region_rows: int = REGION_ROWS) -> DataFrame:
    """x, near, _rows: for each distinct vector ``x`` of ``points`` (id, x) the k + 1 nearest rows as (far, id, x), nearest
    first, rows with this very vector included, and the number of rows that have it. Of equal vectors k + 1 rows at most
    are listed, as no row needs more."""
    spark = points.sparkSession
    ship_package(spark)
    path, total, keep = new_output_dir(spark, "nearest"), points.count(), k + 1
    first_ids = lambda ids: F.slice(F.array_sort(ids), 1, keep).alias("ids")
    (points.groupBy("x", F.pmod(F.xxhash64("id"), F.lit(total // 10_000 + 1))).agg(first_ids(F.collect_set("id")), F.count(F.lit(1)).alias("n"))
     .groupBy("x").agg(first_ids(F.flatten(F.collect_list("ids"))), F.sum("n").alias("_rows")).write.parquet(f"{path}/vectors"))
    vectors = spark.read.parquet(f"{path}/vectors")
    sample = [r.x for r in vectors.select("x").orderBy(F.xxhash64("x")).limit(SAMPLE_ROWS).collect()]
    levels = max(0, min(int(np.ceil(np.log2(max(1, total) / region_rows))), int(np.log2(max(1, len(sample) / 16)))))
    regions = plan_regions(np.array(sample, float).reshape(len(sample), len(sample[0]) if sample else 1), levels)

    def place(batches):
        for rows in batches:
            if len(rows):
                yield rows.assign(region=regions.of(np.stack(rows["x"])))

    def visit(rows):  # all regions that may hold a neighbour of these vectors
        x, radius = np.stack(rows["x"]), np.full(len(rows), np.inf)
        if len(rows) >= keep:
            for at, _, far in _nearest(x, x, keep):
                radius[at] = far.max(1)
        seen = [regions.within(point, r) for point, r in zip(x, radius)]
        return pd.DataFrame({"query": rows["x"].repeat([len(s) for s in seen]), "region": np.concatenate(seen)})

    def search(asked, rows):
        out = []
        if len(asked) and len(rows):
            ids, x = rows["ids"].to_numpy(), rows["x"].to_numpy()
            queries = asked["query"].to_numpy()
            for at, near, far in _nearest(np.stack(queries), np.stack(x), keep):
                out.append(pd.DataFrame({"query": queries[at.repeat(near.shape[1])], "far": far.ravel(), "ids": ids[near.ravel()], "x": x[near.ravel()]}))
        # Without rows a column has no type of its own, and lists can't be made from numbers.
        return pd.concat(out) if out else pd.DataFrame({"query": [], "far": [], "ids": [], "x": []}, dtype=object)

    vectors.select("x", "ids").mapInPandas(place, "x array<double>, ids array<string>, region long").write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    asked = placed.groupBy("region").applyInPandas(visit, "query array<double>, region long")
    found = asked.groupBy("region").cogroup(placed.groupBy("region")).applyInPandas(
        search, "query array<double>, far double, ids array<string>, x array<double>")
    # At most k + 1 vectors come from each region that was searched for a vector.
    near = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "ids", "x"))), 1, keep).alias("near"))
    rows = F.flatten(F.transform("near", lambda v: F.transform(v["ids"], lambda i: F.struct(v["far"].alias("far"), i.alias("id"), v["x"].alias("x")))))
    return near.select(F.col("query").alias("x"), rows.alias("near")).join(vectors.select("x", "_rows"), "x")


def smote(train: DataFrame, k: int = 5, seed: int = 42, region_rows: int = REGION_ROWS) -> DataFrame:
    """New fraud rows that make up for what ``train`` (transaction_id, label, features) has less of fraud than of other rows.

    Each lies at a random place between a fraud row and one of its ``k`` nearest others, measured over the scaled features;
    the other features are the first row's. Rows with a missing or infinite scaled feature take no part. There are no new
    rows if fewer than two take part. A repeated run gives the same rows."""
    finite = F.lit(True)
    for c in ROBUST_COLUMNS:
        finite = finite & is_finite(F.col(c))
    others = [c for c in train.columns if c not in ("transaction_id", "label", *ROBUST_COLUMNS)]
    x = F.array(*[F.col(c) + F.lit(0.0) for c in ROBUST_COLUMNS])
    usable = train.where((F.col("label") == 1) & finite).select(F.col("transaction_id").alias("id"), x.alias("x"), *others)
    fraud, rest = train.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    n = usable.count()
    wanted = max(0, rest - fraud) if n >= 2 else 0
    each, more = divmod(wanted, max(n, 1))
    bases = row_index(usable, [F.col("id")], name="place")
    turns = F.lit(each) + (F.col("place") < more).cast("long")
    rows = (skew_safe_join(bases, nearest_rows(usable.select("id", "x"), k, region_rows), ["x"], "inner")
            .withColumn("near", F.slice(F.filter("near", lambda r: r["id"] != F.col("id")), 1, k)).where(turns > 0)
            .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), turns - 1))))
    pick = F.pmod(F.xxhash64(F.lit(seed), "id", "turn"), F.size("near")).cast("int")
    share = F.shiftrightunsigned(F.xxhash64("turn", "id", F.lit(seed + 1)), 11) / F.lit(float(1 << 53))
    rows = rows.withColumns({"other": F.get("near", pick), "share": share})
    between = [(F.col("x")[i] + F.col("share") * (F.col("other.x")[i] - F.col("x")[i])).alias(c) for i, c in enumerate(ROBUST_COLUMNS)]
    return rows.select((F.col("turn") * n + F.col("place") + 1).alias("new_id"), F.col("id").alias("base_id"),
                       F.col("other.id").alias("neighbour_id"), "share", F.lit(1).alias("label"), *between, *others)
