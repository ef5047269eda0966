"""Questions about the daily sales feed itself: is it complete, and what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.functions.dates import parse_us_date
from tabspark.plans.sales import SHOP_DAYS_INGEST_SQL, SHOP_REQUEST_DATES_SQL, latest_shop_days, validate_shop_days
from tabspark.sources.tables import load


def request_readiness(requests: DataFrame, history: DataFrame, shops: DataFrame) -> DataFrame:
    """For each requested store, whether it has a profile and a history without gaps.

    The calendar runs over all dates in ``history``, of any store.  Every date of a
    store is followed by its next one, and the dates between them are missing; the
    days just outside the calendar stand in for a first and a last date."""
    stores = requests.groupBy("store_id").agg(F.count("*").alias("requests"))
    calendar = history.agg(F.min("sale_date").alias("since"), F.max("sale_date").alias("until"))
    ends = stores.crossJoin(F.broadcast(calendar)).select("store_id", F.explode(F.array(F.date_sub("since", 1), F.date_add("until", 1))).alias("day"))
    days = history.join(stores, "store_id", "left_semi").select("store_id", F.col("sale_date").alias("day")).unionByName(ends)
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = days.select("store_id", "day", (F.datediff(following, "day") - 1).alias("gap"))
    longest = F.min(F.when(F.col("gap") > 0, F.struct((-F.col("gap")).alias("less"), F.date_add("day", 1).alias("start"))))
    found = gaps.groupBy("store_id").agg((F.count("day") - 2).alias("history_days"), F.coalesce(F.sum("gap"), F.lit(0)).alias("missing_days"),
                                         longest.alias("_longest"))
    profiles = shops.select("store_id").distinct().withColumn("_known", F.lit(True))
    return stores.join(found, "store_id", "left").join(profiles, "store_id", "left").select(
        "store_id", "requests", F.greatest("history_days", F.lit(0)).alias("history_days"), "missing_days",
        F.coalesce(-F.col("_longest.less"), F.lit(0)).alias("longest_gap"), F.col("_longest.start").alias("longest_gap_start"),
        F.coalesce("_known", F.lit(False)).alias("has_profile"))


def sales_as_known(raw: DataFrame) -> DataFrame:
    """Sales of each month as they were known at the end of that and every later month.

    A version of a store's day counts from the month in which it was recorded, and
    takes back what the version before it added.  So each version is used once,
    and running sums over the months give every state of knowledge."""
    accepted = validate_shop_days(raw).where(F.col("reason").isNull())
    recorded = F.trunc(F.col("recorded_at").cast("date"), "month")
    rows = accepted.select("store_id", "_date", "sales", "recorded_at", F.trunc("_date", "month").alias("sale_month"), recorded.alias("_recorded"))
    known = F.greatest("sale_month", "_recorded").alias("known_month")
    versions = rows.groupBy("store_id", "_date", "sale_month", known).agg(F.max_by(F.struct("sales", "_recorded"), "recorded_at").alias("_v"))
    before = F.lag("_v.sales").over(Window.partitionBy("store_id", "_date").orderBy("known_month"))
    first = F.row_number().over(Window.partitionBy("store_id", "_date").orderBy("known_month")) == 1
    steps = versions.select("sale_month", "known_month", (F.coalesce("_v.sales", F.lit(0.0)) - F.coalesce(before, F.lit(0.0))).alias("sales"),
                            first.cast("int").alias("new"), (F.col("_v._recorded") == F.col("known_month")).cast("int").alias("changed"))
    steps = steps.groupBy("sale_month", "known_month").agg(F.sum("sales").alias("sales"), F.sum("new").alias("new"), F.sum("changed").alias("changed"))
    last = rows.agg(F.max("_recorded").alias("last"))
    months = rows.select("sale_month").distinct().crossJoin(F.broadcast(last)).select(
        "sale_month", F.explode(F.expr("sequence(sale_month, greatest(sale_month, last), interval 1 month)")).alias("known_month"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    return months.join(steps, ["sale_month", "known_month"], "left").select(
        "sale_month", "known_month", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("store_days"),
        F.coalesce(F.sum("sales").over(so_far), F.lit(0.0)).alias("total_sales"), F.coalesce("changed", F.lit(0)).cast("long").alias("changed_days"))


def lag_features(history: DataFrame, requests: DataFrame, ahead: int = 48) -> DataFrame:
    """Past sales levels of the store for each day of ``history`` and each request.

    A forecast reaches ``ahead`` days, so a row uses open days with sales at least
    that long before its own date, at most a year of them.  Rows without a date, and
    means without any day, are NULL.  All windows share one shuffle by store."""
    shared = ["store_id", "sale_date", "day_of_week", "promo"]
    usable = F.when((F.col("is_open") == 1) & (F.col("sales") > 0), F.col("sales"))
    rows = history.select(*shared, F.lit(None).cast("long").alias("request_id"), usable.alias("_sales")).unionByName(
        requests.select(*shared, "request_id", F.lit(None).cast("double").alias("_sales")))
    rows = rows.withColumn("_day", F.unix_date("sale_date"))

    def past(days: int, *alike: str):
        return Window.partitionBy("store_id", *alike).orderBy("_day").rangeBetween(-ahead - days + 1, -ahead)

    sales = F.avg("_sales")
    return rows.select("store_id", "sale_date", "request_id", F.count("_sales").over(past(365)).alias("usable_days"),
                       sales.over(past(365)).alias("mean_365"), sales.over(past(365, "day_of_week", "promo")).alias("mean_alike"),
                       sales.over(past(90)).alias("mean_90"),
                       sales.over(Window.partitionBy("store_id").orderBy("_day").rangeBetween(-364, -364)).alias("sales_364"))


# ---- registered jobs -------------------------------------------------------

def store_request_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_readiness(load(spark, data_dir, "shop_requests"), latest_shop_days(spark, data_dir), load(spark, data_dir, "shops"))


def shop_sales_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_as_known(load(spark, data_dir, "shop_days", declared=True))


def shop_sales_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales levels that a forecast 48 days ahead may use, for history and requests alike."""
    requests = load(spark, data_dir, "shop_requests").withColumn("sale_date", parse_us_date("sale_date"))
    return lag_features(latest_shop_days(spark, data_dir), requests)


# ---- DuckDB statements of the same results, used as test oracles ------------

STORE_REQUEST_READINESS_SQL = f"""
WITH h AS ({SHOP_DAYS_INGEST_SQL}),
s AS (SELECT store_id, count(*) AS requests FROM shop_requests GROUP BY store_id),
c AS (SELECT unnest(generate_series((SELECT min(sale_date) FROM h), (SELECT max(sale_date) FROM h), INTERVAL 1 DAY))::DATE AS day),
m AS (SELECT s.store_id, c.day, c.day - (row_number() OVER (PARTITION BY s.store_id ORDER BY c.day))::INT AS run
      FROM s CROSS JOIN c WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.store_id = s.store_id AND h.sale_date = c.day)),
g AS (SELECT store_id, min(day) AS start, count(*) AS days FROM m GROUP BY store_id, run),
l AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY days DESC, start) AS place FROM g)
SELECT s.store_id, s.requests, (SELECT count(*) FROM h WHERE h.store_id = s.store_id) AS history_days,
       (SELECT count(*) FROM m WHERE m.store_id = s.store_id) AS missing_days,
       coalesce(l.days, 0)::INT AS longest_gap, l.start AS longest_gap_start,
       s.store_id IN (SELECT store_id FROM shops) AS has_profile
FROM s LEFT JOIN l ON l.store_id = s.store_id AND l.place = 1
"""

SHOP_SALES_LAG_FEATURES_SQL = f"""
WITH h AS ({SHOP_DAYS_INGEST_SQL}),
d AS (SELECT DISTINCT request_id, sale_date FROM ({SHOP_REQUEST_DATES_SQL})),
r AS (SELECT store_id, sale_date, NULL::BIGINT AS request_id, day_of_week, promo FROM h
      UNION ALL SELECT q.store_id, d.sale_date, q.request_id, q.day_of_week, q.promo
      FROM shop_requests q LEFT JOIN d ON d.request_id = q.request_id),
n AS (SELECT *, row_number() OVER () AS i FROM r),
u AS (SELECT * FROM h WHERE is_open = 1 AND sales > 0)
SELECT n.store_id, n.sale_date, n.request_id, count(u.sales) AS usable_days, avg(u.sales) AS mean_365,
       avg(u.sales) FILTER (u.day_of_week = n.day_of_week AND u.promo = n.promo) AS mean_alike,
       avg(u.sales) FILTER (u.sale_date >= n.sale_date - 137) AS mean_90,
       max(u.sales) FILTER (u.sale_date = n.sale_date - 364) AS sales_364
FROM n LEFT JOIN u ON u.store_id = n.store_id AND u.sale_date BETWEEN n.sale_date - 412 AND n.sale_date - 48
GROUP BY n.i, n.store_id, n.sale_date, n.request_id
"""
