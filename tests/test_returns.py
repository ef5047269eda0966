import glob
import os

import pytest

from tabspark.plans import returns as R
from tests.oracle import assert_same

TABLES = ["return_history", "return_series"]

CASES = [
    (R.return_target_medians, R.RETURN_TARGET_MEDIANS_SQL),
    (R.return_median_forecast, R.RETURN_MEDIAN_FORECAST_SQL),
    (R.return_adjusted_median_forecast, R.RETURN_ADJUSTED_MEDIAN_FORECAST_SQL),
    (R.return_window_forecast, R.RETURN_WINDOW_FORECAST_SQL),
    (R.return_window_median_forecast, R.RETURN_WINDOW_MEDIAN_FORECAST_SQL),
    (R.return_row_stats, R.RETURN_ROW_STATS_SQL),
    (R.return_minutes_long, R.RETURN_MINUTES_LONG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, TABLES, digits=9)


@pytest.mark.parametrize("job,sql", CASES[:2] + CASES[3:6], ids=[c[0].__name__ for c in CASES[:2] + CASES[3:6]])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, TABLES, digits=9)


def test_window_example(spark):
    # minutes 1, NULL, 2 and daily returns 5, 20 give 12 for horizons 61 and 62
    from tabspark.plans.returns import OBSERVED
    row = {c: None for c in OBSERVED}
    row.update({"m_002": 1.0, "m_004": 2.0})
    cols = ["series_id", "ret_day_minus2", "ret_day_minus1"] + OBSERVED
    df = spark.createDataFrame([tuple([7, 5.0, 20.0] + [row[c] for c in OBSERVED])],
                               ", ".join([f"{c} {'long' if c == 'series_id' else 'double'}" for c in cols]))
    out = {r["horizon"]: r["predicted"] for r in R.window_forecast(df).collect()}
    assert out[61] == 12.0 and out[62] == 12.0
    assert out[1] == 1.5 and out[2] == 2.0 and out[3] == 2.0 and out[4] is None


def test_median_approx_rank_bound(spark, sf001):
    from tests.oracle import duck
    est = {r["horizon"]: r for r in R.return_target_medians_approx(spark, sf001).collect()}
    for h, col in zip(R.HORIZONS, R.TARGETS):
        _, vals = duck(f"SELECT {col} FROM return_history WHERE {col} IS NOT NULL ORDER BY 1",
                       sf001, ["return_history"])
        vals = [v[0] for v in vals]
        n = len(vals)
        r = est[h]
        assert r["n"] == n
        m = r["median_estimate"]
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_export_writes_one_ordered_file(spark, sf0001, tmp_path):
    lines = R.return_forecast_export(spark, sf0001, str(tmp_path))
    files = glob.glob(os.path.join(str(tmp_path), "forecast_csv", "part-*.csv"))
    assert len(files) == 1
    text = open(files[0]).read().splitlines()
    assert text[0] == "Id,Predicted"
    assert len(text) - 1 == lines.count()
    assert "e-" not in "".join(text) and "E" not in "".join(text[1:])
    ids = [t.split(",")[0] for t in text[1:]]
    keys = [tuple(int(x) for x in i.split("_")) for i in ids]
    assert keys == sorted(keys)


def test_export_makes_the_forecast_once(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    def forecast(batches):
        for pdf in batches:
            made.add(len(pdf))
            yield pdf.assign(predicted=0.5)

    rows = spark.createDataFrame([(s, h) for s in (10, 2) for h in (2, 1)], "series_id long, horizon int")
    lines = R.export_forecast(rows.mapInPandas(forecast, "series_id long, horizon int, predicted double"), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in lines.collect()) == [(1, "2_1", 0.5), (2, "2_2", 0.5), (3, "10_1", 0.5), (4, "10_2", 0.5)]
    [file] = (tmp_path / "out").glob("part-*.csv")
    assert file.read_text().split() == ["Id,Predicted", "2_1,0.5", "2_2,0.5", "10_1,0.5", "10_2,0.5"]
    assert made.value == 4
