import os

import pytest

from tabspark.sources.tables import load
from tabspark.streaming import feeds as S
from tests.oracle import assert_same


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_upsert_and_totals_match_duckdb(spark, request, tmp_path, data):
    d = request.getfixturevalue(data)
    out = str(tmp_path / "stream")
    up = S.shop_days_stream_upsert(spark, d, out)
    assert_same(up, S.SHOP_DAYS_STREAM_UPSERT_SQL, d, ["shop_days"])
    assert_same(S.store_totals(spark, out), S.SHOP_DAYS_STREAM_STORE_TOTALS_SQL, d, ["shop_days"])


def test_restart_does_not_double_count(spark, sf0001, tmp_path):
    out = str(tmp_path / "stream")
    first = S.shop_days_stream_store_totals(spark, sf0001, out)
    rows1 = sorted(first.collect())
    again = S.shop_days_stream_store_totals(spark, sf0001, out)
    assert sorted(again.collect()) == rows1


def test_visit_profile_matches_duckdb(spark, sf0001, tmp_path):
    out = str(tmp_path / "basket")
    prof = S.basket_visit_stream_profile(spark, sf0001, out)
    assert_same(prof, S.BASKET_VISIT_STREAM_PROFILE_SQL, sf0001, ["basket_lines"])
    assert os.path.isdir(os.path.join(out, "checkpoint"))


def test_tables_of_several_part_files_are_streamed(spark, sf0001, tmp_path):
    for name in ("shop_days", "basket_lines"):
        load(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    d = str(tmp_path / "in")
    out = str(tmp_path / "stream")
    assert_same(S.shop_days_stream_upsert(spark, d, out), S.SHOP_DAYS_STREAM_UPSERT_SQL, sf0001, ["shop_days"])
    assert_same(S.store_totals(spark, out), S.SHOP_DAYS_STREAM_STORE_TOTALS_SQL, sf0001, ["shop_days"])
    assert_same(S.basket_visit_stream_profile(spark, d, str(tmp_path / "basket")), S.BASKET_VISIT_STREAM_PROFILE_SQL,
                sf0001, ["basket_lines"])


def test_batch_cut_short_is_run_again(spark, sf0001, tmp_path):
    """The second of three batches wrote its rows, but the stream died before it noted that."""
    d, out = str(tmp_path / "in"), str(tmp_path / "stream")
    load(spark, sf0001, "shop_days").repartition(3).write.parquet(f"{d}/shop_days.parquet")
    S.upsert_shop_days(spark, d, out, files_per_batch=1)
    assert spark.read.parquet(f"{out}/target").select("batch").distinct().count() == 3
    for name in ("commits/1", "commits/2", "offsets/2", "commits/.1.crc", "commits/.2.crc", "offsets/.2.crc"):
        (tmp_path / "stream" / "checkpoint" / name).unlink(missing_ok=True)
    S.upsert_shop_days(spark, d, out, files_per_batch=1)
    assert_same(S.upserted_days(spark, out).select(*S.TARGET_COLUMNS), S.SHOP_DAYS_STREAM_UPSERT_SQL, sf0001, ["shop_days"])
    assert_same(S.store_totals(spark, out), S.SHOP_DAYS_STREAM_STORE_TOTALS_SQL, sf0001, ["shop_days"])
