"""Tables as delimited text that loses nothing.

Plain delimited text can't tell a missing value from an empty text, and a line break inside a field forbids reading a
file in parts. Here a backslash starts a code: ``\\N`` is a missing value, ``\\E`` an empty text, ``\\n``, ``\\r`` and ``\\0``
are control characters and ``\\b`` is the backslash itself. So every record is one line, and large files are read by many
tasks. Delimiters and quotes inside a field are quoted as usual. Times are written in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING, EMPTY = "\\N", "\\E"
CODES = {"\\": "\\b", "\n": "\\n", "\r": "\\r", "\0": "\\0"}  # the backslash is encoded first and decoded last
OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "encoding": "UTF-8", "maxCharsPerColumn": "-1"}
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _encode(name: str, kind: T.DataType) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(kind, T.TimestampType):
        text = F.expr(f"cast({EPOCH} + make_dt_interval(0, 0, 0, unix_micros(`{name}`) / cast(1000000 as decimal(7, 0))) as string)")
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        text = F.when(~F.isnan(c), c.cast("string"))
    elif isinstance(kind, T.StringType):
        text = c
        for plain, code in CODES.items():
            text = F.replace(text, F.lit(plain), F.lit(code))
        text = F.when(text == "", EMPTY).otherwise(text)
    elif isinstance(kind, (T.IntegralType, T.BooleanType, T.DateType, T.DecimalType)):
        text = c.cast("string")
    else:
        raise TypeError(f"column {name} is a {kind.simpleString()}, which delimited text can't hold")
    return F.coalesce(text, F.lit(MISSING)).alias(name)


def _decode(name: str, kind: T.DataType) -> Column:
    text = F.when(F.col(f"`{name}`") != MISSING, F.col(f"`{name}`"))
    if isinstance(kind, T.StringType):
        text = F.when(text == EMPTY, "").otherwise(text)
        for plain, code in reversed(CODES.items()):
            text = F.replace(text, F.lit(code), F.lit(plain))
        return text.alias(name)
    if isinstance(kind, T.TimestampType):
        since = text.cast("timestamp_ntz") - F.expr(EPOCH)
        part = lambda unit, micros: (F.extract(F.lit(unit), since) * F.lit(micros).cast("long")).cast("long")
        return F.timestamp_micros(part("DAY", 86_400_000_000) + part("HOUR", 3_600_000_000) + part("MINUTE", 60_000_000)
                                  + part("SECOND", 1_000_000)).alias(name)
    return text.cast(kind).alias(name)


def write_delimited(table: DataFrame, path: str, separator: str = ",") -> None:
    """Write a table of plain columns to the new folder ``path``. NaN counts as missing."""
    table.select(*[_encode(f.name, f.dataType) for f in table.schema.fields]).write.options(**OPTIONS, sep=separator).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, separator: str = ",") -> DataFrame:
    """Read what ``write_delimited`` wrote. Types come from ``schema``; nothing is inferred from the data. A field that
    doesn't fit its type ends the job."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(texts).options(**OPTIONS, sep=separator, mode="FAILFAST", enforceSchema="false").csv(path)
    return raw.select(*[_decode(f.name, f.dataType) for f in schema.fields])


def differing_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, with the surplus of ``a`` (negative: of ``b``)."""
    both = a.withColumn("surplus", F.lit(1)).unionByName(b.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")
