"""Exact medians against Python's own, on groups that are hard to select from."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tabspark.operators.aggregates import exact_median, median_of

INF = float("inf")
GROUPS = {
    "mostly one value": [7.25] * 5000 + [float(i) for i in range(300)],
    "between two values": [1.0] * 50 + [2.0] * 50,
    "close together": [1e9 + i / 1024 for i in range(999)],
    "both signs": [(-1) ** i * 1.7 ** (i % 90 - 45) for i in range(1001)],
    "around zero": [-0.0, 0.0, 5e-324, -5e-324],
    "huge": [1.7e308, 1.75e308],
    "endless": [-INF, INF, INF],
    "one": [3.5],
    None: [4.0, 1.0, None, 3.0, 2.0],
    "nothing": [None, None],
}


@pytest.fixture(scope="module")
def medians(spark):
    df = spark.createDataFrame([(g, v) for g, values in GROUPS.items() for v in values], "g string, x double")
    return {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "x").collect()}


@pytest.mark.parametrize("group", GROUPS, ids=str)
def test_median_of_group(medians, group):
    values = sorted(v for v in GROUPS[group] if v is not None)
    n, median = medians[group]
    assert n == len(values)
    if not values:
        assert median is None
    else:
        low, high = statistics.median_low(values), statistics.median_high(values)
        assert median == ((low + high) / 2 if math.isfinite(low + high) or low == high else low / 2 + high / 2)


def test_nan_is_the_greatest_value(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (2.0,)], "x double")
    assert median_of(df, "x").first()["median"] == 2.0


def test_large_hot_group(spark):
    df = spark.range(400_001).select(F.when(F.col("id") % 3 == 0, 5.0).otherwise((F.col("id") * 7919) % 400_001 / 1000).alias("x"))
    expected = df.agg(F.median("x")).first()[0]
    assert median_of(df, "x").first()["median"] == expected


def test_no_rows(spark):
    assert tuple(median_of(spark.createDataFrame([], "x double"), "x").first()) == (0, None)
