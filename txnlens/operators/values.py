"""The value-count table: one (column_name, value, n) row per distinct non-null value of each column.

One unpivot and one aggregation serve distinct counts, top values, entropy and frequency maps;
map-side partial aggregation collapses low-cardinality columns and hot values before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.sources.tables import bool_text


def as_text(df: DataFrame, name: str) -> Column:
    """A column's value as text, compared as stored: booleans 'True'/'False', -0.0 as 0.0."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return bool_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    return c.cast("string")


def unpivot_text(df: DataFrame, columns: list[str], name_col: str = "column_name",
                 value_col: str = "value", extra: list[str] = ()) -> DataFrame:
    """Long form (extra..., column_name, value) of the given columns, values as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), as_text(df, c).alias(value_col))
                      for c in columns])
    return df.select(*extra, F.explode(pairs).alias("_kv")).select(*extra, f"_kv.{name_col}",
                                                                   f"_kv.{value_col}")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value of the given columns."""
    long = unpivot_text(df, columns)
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def unpivot_numbers(df: DataFrame, columns: list[str], value_expr=None,
                    name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form (column_name, value) of numeric columns as double; ``value_expr`` maps each column."""
    fn = value_expr or (lambda c: F.col(c).cast("double"))
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), fn(c).cast("double").alias(value_col))
                      for c in columns])
    return df.select(F.explode(pairs).alias("_kv")).select(f"_kv.{name_col}", f"_kv.{value_col}")
