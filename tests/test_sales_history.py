"""Completeness of the sales feed, and sales as they were known at the end of each month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabspark.plans import sales, sales_history
from tabspark.sources.tables import load
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_readiness_matches_duckdb(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(sales_history.store_request_readiness(spark, data_dir), sales_history.STORE_REQUEST_READINESS_SQL, data_dir,
                ["shop_days", "shop_requests", "shops"])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_lag_features_match_duckdb(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(sales_history.shop_sales_lag_features(spark, data_dir), sales_history.SHOP_SALES_LAG_FEATURES_SQL, data_dir,
                ["shop_days", "shop_requests"])


def test_longest_gap_is_the_earliest_and_reaches_the_ends(spark):
    day = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(10)]
    history = spark.createDataFrame([(1, day[0]), (1, day[3]), (1, day[6]), (1, day[9]), (2, day[4]), (3, day[1])], "store_id long, sale_date date")
    requests = spark.createDataFrame([(1,), (1,), (2,), (9,)], "store_id long")
    got = {r.store_id: tuple(r)[1:] for r in sales_history.request_readiness(requests, history, spark.createDataFrame([(2,)], "store_id long")).collect()}
    assert got == {1: (2, 4, 6, 2, day[1], False), 2: (1, 1, 9, 5, day[5], True), 9: (1, 0, 10, 10, day[0], False)}


def month(day):
    return day.replace(day=1)


def following(day):
    return month(day + dt.timedelta(32))


def as_known_one_by_one(rows):
    last = max(month(r.recorded_at.date()) for r in rows)
    for sale_month in sorted({month(r.sale_date) for r in rows}):
        known = sale_month
        while known <= max(last, sale_month):
            kept = {}
            for r in rows:
                if month(r.sale_date) == sale_month and r.recorded_at.date() < following(known):
                    key = r.store_id, r.sale_date
                    if key not in kept or kept[key].recorded_at < r.recorded_at:
                        kept[key] = r
            yield (sale_month, known, len(kept), sum(r.sales or 0.0 for r in kept.values()),
                   sum(month(r.recorded_at.date()) == known for r in kept.values()))
            known = following(known)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_as_known_equals_counting_each_month_anew(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    checked = sales.validate_shop_days(load(spark, data_dir, "shop_days", declared=True)).where("reason IS NULL")
    rows = checked.select("store_id", F.col("_date").alias("sale_date"), "sales", "recorded_at").distinct().collect()
    got = sorted(map(tuple, sales_history.shop_sales_as_known(spark, data_dir).collect()))
    expected = list(as_known_one_by_one(rows))
    assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected])
