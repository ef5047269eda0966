import pytest


def test_skewness_and_boxcox_examples(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 10)], "x double")
    from tabspark.operators.aggregates import continuous_profile
    r = continuous_profile(df, ["x"]).first()
    assert abs(r["skewness"] - 0.551) < 1e-3
    assert r["lambda"] == -0.1
