"""Delimited text returns every value as it was."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from txnlens.sources.delimited import differing_rows, read_delimited, write_delimited
from txnlens.session import new_output_dir

SCHEMA = T.StructType([T.StructField("a text", T.StringType()), T.StructField("x", T.DoubleType()), T.StructField("n", T.LongType()),
                       T.StructField("yes", T.BooleanType()), T.StructField("t", T.TimestampType())])
# Made up to be hard to write as delimited text.
TEXTS = [None, "", " ", "null", "NA", "nan", "\\N", "\\E", "\\", "\\\\n", "\\b", "a\nb", "a\r\nb", "\0", '"', '""', 'a"b', '"a"', ",", "a,b", ", ", "#x",
         "é中🙂", "\t", " padded ", "a\\\"b", "'", "\\,", "﻿x", "\x0b\x85 ", "x" * 100_000]


@pytest.fixture(scope="module")
def table(spark):
    numbers = [None, 0.1, -1e-300, 1.7976931348623157e308, float("inf"), float("-inf"), 1 / 3, 5e-324]
    times = [None, *[dt.datetime(y, m, 26, 1, 59, 58, us, tzinfo=dt.timezone.utc) for y, m, us in
                     ((1969, 12, 1), (2025, 10, 999_999), (2025, 3, 0), (1, 2, 7), (9999, 11, 120_000))]]
    rows = [(t, numbers[k % 8], None if k % 5 == 0 else k * 10**17 % 2**63, (None, True, False)[k % 3], times[k % 6])
            for k, t in enumerate(TEXTS + TEXTS[:3])]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(3)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_every_value_comes_back(spark, table, zone, separator):
    path = new_output_dir(spark, "delimited-test")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        write_delimited(table, path, separator)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York" if zone != "UTC" else zone)
        loaded = read_delimited(spark, path, SCHEMA, separator)
        assert loaded.schema == SCHEMA and loaded.count() == table.count()
        assert differing_rows(table, loaded).collect() == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_differences_are_found(spark, table):
    assert [r.surplus for r in differing_rows(table, table.filter("n != 100000000000000000")).collect()].count(1) > 0
    assert differing_rows(table.limit(0), table.limit(0)).count() == 0


def test_nested_columns_are_refused(spark):
    with pytest.raises(TypeError):
        write_delimited(spark.sql("select array(1) as a"), new_output_dir(spark, "delimited-test"))
