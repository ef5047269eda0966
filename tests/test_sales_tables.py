import pytest
from pyspark.sql import functions as F

from tabspark.plans import sales as S
from tests.oracle import assert_same, duck

TABLES = ["shop_days", "shop_requests", "shops"]

CASES = [
    (S.shop_days_ingest, S.SHOP_DAYS_INGEST_SQL),
    (S.shop_days_holdout_split, S.SHOP_DAYS_HOLDOUT_SPLIT_SQL),
    (S.shop_history_request_union, S.SHOP_HISTORY_REQUEST_UNION_SQL),
    (S.shop_request_dates, S.SHOP_REQUEST_DATES_SQL),
    (S.shop_sales_features, S.SHOP_SALES_FEATURES_SQL),
    (S.store_promo_lift_fit, S.STORE_PROMO_LIFT_FIT_SQL),
    (S.sales_naive_baseline_metrics, S.SALES_NAIVE_BASELINE_METRICS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, TABLES)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, TABLES)


def test_ingest_quarantines_bad_rows(spark, tmp_path):
    import datetime as dt
    ts = dt.datetime(2015, 1, 2, 3, 0)
    rows = [
        (1, 5, "2015-01-02", 10.0, 3, 1, 0, "0", 0, ts),            # good
        (1, 5, "2015-01-02", 12.0, 3, 1, 0, "0", 0, ts + dt.timedelta(days=3)),  # correction
        (1, 5, "2015-01-02", 10.0, 3, 1, 0, "0", 0, ts),            # exact resend
        (2, 4, "2015-01-02", 1.0, 1, 1, 0, "0", 0, ts),             # wrong weekday
        (3, 1, "2015-02-30", 1.0, 1, 1, 0, "0", 0, ts),             # impossible date
        (4, 5, "2015-01-02", -1.0, 1, 1, 0, "0", 0, ts),            # negative sales
        (5, 5, "2015-01-02", 1.0, 1, 2, 0, "0", 0, ts),             # bad flag
    ]
    from tabspark.sources.tables import SHOP_DAYS_SCHEMA
    raw = spark.createDataFrame(rows, SHOP_DAYS_SCHEMA)
    latest, quarantine = S.ingest_shop_days(raw)
    got = latest.collect()
    assert len(got) == 1 and got[0]["sales"] == 12.0 and got[0]["versions"] == 2
    assert quarantine.count() == 4
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_split_independent_of_partitioning(spark, sf001):
    a = S.shop_days_holdout_split(spark, sf001)
    h = S.latest_shop_days(spark, sf001).repartition(13, "sale_date")
    b = S.holdout_split(h).select("store_id", "sale_date", "part")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_deciles_rank_bound(spark, sf001):
    est = S.store_sales_quantiles_approx(spark, sf001).collect()
    assert est and len(est) % 9 == 0
    for r in est:
        _, vals = duck(f"""WITH h AS ({S._LATEST_SQL}) SELECT sales FROM h JOIN shops USING (store_id)
                          WHERE is_open = 1 AND store_type = '{r['store_type']}' ORDER BY 1""",
                       sf001, TABLES)
        vals = [v[0] for v in vals]
        n = len(vals)
        assert r["days"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["sales_estimate"]]
        assert min(abs(k - r["decile"] * n) for k in ranks) <= 0.01 * n + 1
