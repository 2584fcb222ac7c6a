"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Anchors meet all rows in tiles of bounded size. The inner products of a tile are one matrix product over whole numbers,
found by Strassen's recursion. A tile keeps only its best rows per anchor, or per score window; such short lists merge
in any order, so the tiles of an anchor can lie in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.session import ship_package, shared_dir

LEAF = 32  # matrices with a side this short are multiplied directly
ANCHORS, ROWS = 4096, 16384  # size of a tile
STRIP = 512, 2048  # part of a tile whose products are held at once
EXACT = 1 << 53  # a double holds every whole number up to here
LIMIT = float(1 << 31)


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven products of halves. Odd sides get a row or column of zeros.
    Sums that don't fit 64 bits wrap, as they do in direct multiplication."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * k
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < EXACT else a @ b
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = (n + 1) // 2, (k + 1) // 2, (m + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l] = p1 + p4 - p5 + p7
    out[:i, l:] = p3 + p5
    out[i:, :l] = p2 + p4
    out[i:, l:] = p1 - p2 + p3 + p6
    return out[:n, :m]


def best(owner: np.ndarray, score: np.ndarray, row: np.ndarray, keep: int) -> np.ndarray:
    """Places of the first ``keep`` entries of each owner: highest score first, ties by smaller row id."""
    order = np.lexsort((row, -score, owner))
    ranked = owner[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])
    place = np.arange(len(ranked)) - np.repeat(first, np.diff(np.append(first, len(ranked))))
    return order[place < keep]


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Whole-number vectors, one per row; missing components at the end are 0."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    values = np.floor(lists.flatten().to_numpy().astype(float) * scale)
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -LIMIT, LIMIT)
    return out


def _strips(table: pa.Table, scale: int) -> Iterator[tuple]:
    """Parts of a tile: anchor rows of the table, ids and labels of some rows, and all their inner products."""
    width = max(int(np.max(table["vector"].combine_chunks().value_lengths().to_numpy(), initial=0)), 1)
    is_anchor = table["is_anchor"].to_numpy()
    sides = [table.filter(pa.array(side)) for side in (is_anchor, ~is_anchor)]
    left, right = (_matrix(t["vector"], width, scale) for t in sides)
    ids, labels = (sides[1][c].to_numpy() for c in ("vec_id", "label"))
    for a in range(0, len(left), STRIP[0]):
        for b in range(0, len(right), STRIP[1]):
            part = slice(b, b + STRIP[1])
            yield sides[0].slice(a, STRIP[0]), ids[part], labels[part], multiply(left[a:a + STRIP[0]], right[part].T)


def _tiles(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int):
    """Anchors and rows dealt to tiles: every anchor meets every row in exactly one of them."""
    across, down = -(-n_anchors // ANCHORS) or 1, -(-n_rows // ROWS) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", F.lit(True).alias("is_anchor"), part(across).alias("across")).select("*", each(down).alias("down"))
    right = rows.select("*", F.lit(False).alias("is_anchor"), part(down).alias("down")).select("*", each(across).alias("across"))
    return left.unionByName(right, allowMissingColumns=True).groupBy("across", "down")


def _first(found: DataFrame, keys: list[str], score: str, row: str, keep: int) -> DataFrame:
    """Merge the short lists of all tiles: rank the best ``keep`` rows per key."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores, for every row of ``vectors`` that ``is_anchor`` admits.

    Takes vec_id, label (whole numbers) and embedding; other columns are ignored. A score is the inner product with the
    anchor after each component x became floor(``scale`` * x); higher scores come first, ties by smaller vec_id. An
    anchor's positives are its first ``positives`` other rows of the same label. Its negatives for one of them are the
    first ``negatives`` rows of other labels that score between ``low`` and ``high`` percent of the positive.

    Rows with a null vec_id, label or vector, or a component that is null or not finite, take no part. Of rows that share
    a vec_id, that with the smallest label and vector counts. Vectors of different length are filled up with zeros,
    scaled components beyond 2^31 are cut to it. An empty table, or anchors without partners, give no rows."""
    spark = vectors.sparkSession
    shared_dir(spark)
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .filter("vec_id is not null and label is not null and embedding is not null").filter(finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.label", F.col("row.embedding").alias("vector")).checkpoint())
    chosen = rows.filter(is_anchor)
    n_rows, n_anchors = rows.count(), chosen.count()

    def nearest(table: pa.Table) -> pa.Table:
        kept = []
        for some, ids, labels, scores in _strips(table, scale):
            own = some["vec_id"].to_numpy()
            a, b = np.nonzero((some["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids))
            top = best(a, scores[a, b], ids[b], positives)
            kept.append((own[a[top]], ids[b[top]], scores[a[top], b[top]]))
        return _table(kept, ["anchor_id", "positive_id", "positive_score"])

    def within(table: pa.Table) -> pa.Table:
        kept = []
        for some, ids, labels, scores in _strips(table, scale):
            own, other = some["vec_id"].to_numpy(), some["label"].to_numpy()[:, None] != labels
            for k, partners in enumerate(some["positives"].to_pylist()):
                for partner in partners:
                    goal = partner["score"]
                    fits = np.flatnonzero(other[k] & (scores[k] >= -(-goal * low // 100)) & (scores[k] <= goal * high // 100))
                    fits = fits[best(np.zeros(len(fits), np.int8), scores[k, fits], ids[fits], negatives)]
                    same = np.ones(len(fits), np.int64)
                    kept.append((own[k] * same, partner["id"] * same, goal * same, ids[fits], scores[k, fits]))
        return _table(kept, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = _tiles(chosen, rows, n_anchors, n_rows).applyInArrow(nearest, "anchor_id long, positive_id long, positive_score long")
    partners = (_first(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id")
                .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))
    paired = chosen.join(partners, chosen.vec_id == partners.anchor_id).drop("anchor_id").checkpoint()
    found = _tiles(paired, rows, n_anchors, n_rows).applyInArrow(
        within, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"))


def _table(kept: list[tuple], names: list[str]) -> pa.Table:
    """The lists of all strips of a tile as one table."""
    columns = [np.concatenate(c) for c in zip(*kept, strict=True)] if kept else [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns, strict=True)))
