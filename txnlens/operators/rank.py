"""Global order without a single-task window.

A window without PARTITION BY, or one partitioned by a hot key, runs in one task. These helpers
range-partition the rows on the ordering key instead, so every task holds one slice of the order
(a hot key is spread over many slices), compute running sums inside each slice with numpy, and add
the totals of all earlier slices from a table of at most ``spark.sql.shuffle.partitions`` rows.

The ranged data is checkpointed to the shared folder before the slice totals are read, so the
partition numbering cannot change between the two uses (a lost executor recomputes nothing).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.session import new_output_dir, ship_package, shared_dir, shuffle_partitions

_PID = "_slice"


def _ranged(df: DataFrame, order: list, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ship_package(spark)
    n = partitions or shuffle_partitions(spark)
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def _materialise(df: DataFrame) -> DataFrame:
    """Write to a fresh folder below the shared folder and read back (cuts the lineage once)."""
    spark = df.sparkSession
    path = new_output_dir(spark, "ordered")
    df.write.parquet(path)
    return spark.read.parquet(path)


def ordered_prefix(df: DataFrame, order: list, weights: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Adds ``<w>_before`` per weight column: the sum of ``w`` over all rows strictly earlier in
    ``order`` (a list of columns or sort expressions that should be unique per row).

    Weight columns must be non-null numbers.
    """
    shared_dir(df.sparkSession)
    ranged = _ranged(df, order, partitions)
    fields = list(df.schema.fields) + [T.StructField(_PID, T.IntegerType())]
    wtypes = {w: df.schema[w].dataType for w in weights}
    fields += [T.StructField(f"_local_{w}", wtypes[w]) for w in weights]
    out_schema = T.StructType(fields)

    def running_sums(batches):
        pid = TaskContext.get().partitionId()
        carry = {w: 0 for w in weights}
        for pdf in batches:
            pdf[_PID] = np.int32(pid)
            for w in weights:
                s = pdf[w]
                pdf[f"_local_{w}"] = s.cumsum() - s + carry[w]
                carry[w] = carry[w] + s.sum()
            yield pdf

    local = _materialise(ranged.mapInPandas(running_sums, out_schema))
    totals = local.groupBy(_PID).agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[
        F.coalesce(F.sum(f"_tot_{w}").over(earlier), F.lit(0)).cast(wtypes[w]).alias(f"_off_{w}")
        for w in weights])
    joined = local.join(F.broadcast(offsets), _PID)
    return joined.select(*[F.col(c) for c in df.columns],
                         *[(F.col(f"_off_{w}") + F.col(f"_local_{w}")).alias(f"{w}_before")
                           for w in weights])


def row_index(df: DataFrame, order: list, name: str = "row_index",
              partitions: int | None = None) -> DataFrame:
    """0-based position of each row in ``order`` (which must be unique per row)."""
    with_one = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = ordered_prefix(with_one, order, ["_one"], partitions)
    return ranked.withColumnRenamed("_one_before", name).drop("_one")


def value_ranks(values: DataFrame, group_cols: list[str], value_col: str,
                weight_col: str | None = None) -> DataFrame:
    """Per group, the distinct values with their counts and 1-based average rank (ties share the
    mean of their positions). Returns group cols, value, ``_c`` (count), ``_n`` (group size),
    ``_start`` (0-based position of the first copy) and ``avg_rank``.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    counts = values.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.sum(w).cast("long").alias("_c"))
    pref = ordered_prefix(counts, [*group_cols, value_col], ["_c"])
    groups = pref.groupBy(*group_cols).agg(F.min("_c_before").alias("_goff"), F.sum("_c").alias("_n"))
    joined = pref.join(F.broadcast(groups), group_cols) if group_cols else pref.crossJoin(groups)
    start = F.col("_c_before") - F.col("_goff")
    return joined.select(*group_cols, value_col, "_c", "_n", start.alias("_start"),
                         (start + (F.col("_c") + 1) / 2.0).alias("avg_rank"))


def exact_quantiles(values: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float]) -> DataFrame:
    """Linear-interpolation quantiles of the non-null ``value_col`` per group, exactly.

    Output: group cols, ``prob``, ``quantile``, ``n``. Quantile p lies at 0-based position
    h = (n-1)p between order statistics floor(h) and ceil(h).
    """
    vals = values.where(F.col(value_col).isNotNull())
    counts = vals.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    pref = ordered_prefix(counts, [*group_cols, value_col], ["_c"])
    groups = pref.groupBy(*group_cols).agg(F.min("_c_before").alias("_goff"), F.sum("_c").alias("_n"))
    h = (F.col("_n") - 1).cast("double") * F.col("prob")
    targets = (groups.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
               .withColumn("_lo", F.floor(h).cast("long"))
               .withColumn("_hi", F.ceil(h).cast("long"))
               .withColumn("_frac", h - F.floor(h))
               .withColumn("_side", F.explode(F.array(F.lit("lo"), F.lit("hi"))))
               .withColumn("_k", F.col("_goff") + F.when(F.col("_side") == "lo", F.col("_lo"))
                           .otherwise(F.col("_hi"))))
    # Each target position falls in exactly one distinct value's run of copies.
    hit = (F.col("_k") >= F.col("_c_before")) & (F.col("_k") < F.col("_c_before") + F.col("_c"))
    t = F.broadcast(targets.select(*[F.col(g).alias(f"_t_{g}") for g in group_cols],
                                   "prob", "_frac", "_side", "_k", "_n"))
    cond = hit
    for g in group_cols:
        cond = cond & (F.col(g) == F.col(f"_t_{g}"))
    picked = pref.join(t, cond)
    agg = picked.groupBy(*[F.col(f"_t_{g}").alias(g) for g in group_cols], "prob").agg(
        F.max(F.when(F.col("_side") == "lo", F.col(value_col))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col(value_col))).alias("_vhi"),
        F.first("_frac").alias("_frac"), F.first("_n").alias("n"))
    vlo, vhi, frac = F.col("_vlo"), F.col("_vhi"), F.col("_frac")
    q = F.when((frac == 0) | (vlo == vhi), vlo).otherwise(vlo + frac * (vhi - vlo))
    return agg.select(*group_cols, "prob", q.alias("quantile"), "n")


def quantile_columns(values: DataFrame, group_cols: list[str], value_col: str,
                     probs: dict[str, float]) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per named probability."""
    q = exact_quantiles(values, group_cols, value_col, list(probs.values()))
    aggs = [F.max(F.when(F.abs(F.col("prob") - p) < 1e-12, F.col("quantile"))).alias(name)
            for name, p in probs.items()]
    if group_cols:
        return q.groupBy(*group_cols).agg(*aggs, F.max("n").alias("n"))
    return q.agg(*aggs, F.max("n").alias("n"))


def ordered_lag(df: DataFrame, order: list, partition_col: str, value_cols: list[str],
                partitions: int | None = None) -> DataFrame:
    """Adds ``prev_<c>`` for each value column: the value on the previous row of the same
    ``partition_col`` in ``order`` (whose first element must be ``partition_col``), like
    ``lag(c) over (partition by partition_col order by ...)`` but without putting a hot key in one task.
    """
    shared_dir(df.sparkSession)
    ranged = _ranged(df, order, partitions)
    ptype = df.schema[partition_col].dataType
    fields = list(df.schema.fields) + [T.StructField(_PID, T.IntegerType()),
                                       T.StructField("_is_head", T.BooleanType())]
    fields += [T.StructField(f"prev_{c}", df.schema[c].dataType) for c in value_cols]
    out_schema = T.StructType(fields)

    def lag_in_slice(batches):
        pid = TaskContext.get().partitionId()
        last_key = None
        last_vals = {c: None for c in value_cols}
        first = True
        for pdf in batches:
            keys = pdf[partition_col]
            prev_key = keys.shift(1)
            if len(pdf):
                prev_key.iloc[0] = last_key
            same = (keys == prev_key) & keys.notna()
            pdf[_PID] = np.int32(pid)
            head = pd.Series(False, index=pdf.index)
            if first and len(pdf):
                head.iloc[0] = True
                first = False
            pdf["_is_head"] = head
            for c in value_cols:
                prev = pdf[c].shift(1).astype(object)
                if len(pdf):
                    prev.iloc[0] = last_vals[c]
                pdf[f"prev_{c}"] = prev.where(same, None)
            if len(pdf):
                last_key = keys.iloc[-1]
                for c in value_cols:
                    last_vals[c] = pdf[c].iloc[-1]
            yield pdf

    local = _materialise(ranged.mapInPandas(lag_in_slice, out_schema))
    # The last row of each slice continues into the head row of the next non-empty slice.
    tails = local.groupBy(_PID).agg(
        F.max_by(F.struct(F.col(partition_col).alias("k"), *[F.col(c).alias(c) for c in value_cols]),
                 F.struct(*order)).alias("_tail"))
    nxt = Window.orderBy(_PID)
    carry = tails.select(F.lead(_PID).over(nxt).alias(_PID), "_tail").where(F.col(_PID).isNotNull())
    joined = local.join(F.broadcast(carry), _PID, "left")
    from_prev_slice = F.col("_is_head") & (F.col("_tail.k") == F.col(partition_col))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(from_prev_slice, F.col(f"_tail.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
          for c in value_cols])
