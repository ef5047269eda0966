"""Daily store sales: ingest, clean history, features, baselines and forecasts.

The raw feed ``shop_days`` holds late rows, exact resends and corrections, so
every job starts from :func:`latest_shop_days`: validated rows, one per store
and day at its greatest ``recorded_at``.  Deduplication is a ``max_by``
aggregation (combined map-side, so a hot store costs nothing extra).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.dates import iso_weekday, parse_iso_date, parse_us_date
from tabspark.operators.aggregates import approx_quantile, median_of
from tabspark.operators.encoders import LevelEncoder
from tabspark.operators.metrics import regression_summary
from tabspark.operators.sampling import split_stratified
from tabspark.session import work_dir
from tabspark.sources.tables import load

SHOP_DAY_COLUMNS = ["store_id", "sale_date", "day_of_week", "sales", "customers", "is_open",
                    "promo", "state_holiday", "school_holiday", "recorded_at"]
STORE_NUMBERS = ["competition_distance", "competition_open_since_month",
                 "competition_open_since_year", "promo2", "promo2_since_week",
                 "promo2_since_year"]
STORE_LEVELS = ["store_type", "assortment", "promo_interval"]


def _flag_ok(c: str) -> Column:
    return F.coalesce(F.col(c).isin(0, 1), F.lit(False))


def validate_shop_days(raw: DataFrame) -> DataFrame:
    """Add ``_date`` (parsed sale date) and ``reason`` (NULL for a good row)."""
    d = parse_iso_date("sale_date")
    reason = (F.when(d.isNull(), "invalid sale_date")
              .when(F.coalesce(F.col("day_of_week") != iso_weekday(d), F.lit(True)),
                    "day_of_week does not match sale_date")
              .when(~_flag_ok("is_open"), "is_open not 0/1")
              .when(~_flag_ok("promo"), "promo not 0/1")
              .when(~_flag_ok("school_holiday"), "school_holiday not 0/1")
              .when(F.col("sales") < 0, "negative sales")
              .when(F.col("customers") < 0, "negative customers"))
    return raw.withColumn("_date", d).withColumn("reason", reason)


def latest_versions(accepted: DataFrame) -> DataFrame:
    """One row per store and day: the accepted row with the greatest recorded_at,
    plus the number of distinct recorded_at versions."""
    payload = F.struct(*[F.col(c) for c in ["day_of_week", "sales", "customers", "is_open",
                                             "promo", "state_holiday", "school_holiday",
                                             "recorded_at"]])
    agg = (accepted.groupBy("store_id", F.col("_date").alias("sale_date"))
           .agg(F.max_by(payload, F.col("recorded_at")).alias("_r"),
                F.count_distinct("recorded_at").cast("int").alias("versions")))
    return agg.select("store_id", "sale_date", "_r.day_of_week", "_r.sales", "_r.customers",
                      "_r.is_open", "_r.promo", "_r.state_holiday", "_r.school_holiday",
                      "_r.recorded_at", "versions")


def ingest_shop_days(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (latest accepted rows, quarantined rows with a reason)."""
    checked = validate_shop_days(raw)
    quarantine = checked.where(F.col("reason").isNotNull()).drop("_date")
    accepted = checked.where(F.col("reason").isNull())
    return latest_versions(accepted), quarantine


def latest_shop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, deduplicated history (no side outputs)."""
    latest, _ = ingest_shop_days(load(spark, data_dir, "shop_days", declared=True))
    return latest


def holdout_split(history: DataFrame, p: float = 0.75, seed: int = 2015) -> DataFrame:
    """Per store, exactly round(p * days) days (halves to even) are 'train'."""
    return split_stratified(history, ["store_id"], p, seed, ["store_id", "sale_date"])


def history_request_union(days: DataFrame, requests: DataFrame) -> DataFrame:
    """Stack history and requests by column name with an origin marker."""
    hist = days.select(F.lit("history").alias("origin"), F.lit(None).cast("long").alias("request_id"),
                       "store_id", parse_iso_date("sale_date").alias("sale_date"),
                       "day_of_week", "sales", "customers", "is_open", "promo",
                       "state_holiday", "school_holiday")
    req = requests.select(F.lit("request").alias("origin"), "request_id", "store_id",
                          parse_us_date("sale_date").alias("sale_date"), "day_of_week",
                          "is_open", "promo", "state_holiday", "school_holiday")
    return hist.unionByName(req, allowMissingColumns=True).select(*hist.columns)


def request_dates(requests: DataFrame) -> DataFrame:
    d = parse_us_date("sale_date")
    return (requests.select("request_id", d.alias("sale_date"), "day_of_week")
            .select("request_id", "sale_date",
                    F.dayofmonth("sale_date").cast("int").alias("day"),
                    F.month("sale_date").cast("int").alias("month"),
                    F.year("sale_date").cast("int").alias("year"),
                    F.col("sale_date").isNotNull().alias("valid"),
                    F.when(F.col("sale_date").isNotNull(),
                           iso_weekday(F.col("sale_date")) == F.col("day_of_week"))
                    .alias("day_of_week_matches")))


class SalesFeatureMapping:
    """Level codes for the sales model, fitted once on history + requests + shops."""

    def __init__(self, holiday: LevelEncoder, store: LevelEncoder):
        self.holiday = holiday
        self.store = store

    @classmethod
    def fit(cls, raw_days: DataFrame, requests: DataFrame, shops: DataFrame) -> SalesFeatureMapping:
        both = raw_days.select("state_holiday").unionByName(requests.select("state_holiday"))
        return cls(LevelEncoder.fit_sorted(both, ["state_holiday"]),
                   LevelEncoder.fit_sorted(shops, STORE_LEVELS))

    def save(self, path: str) -> None:
        self.holiday.save(os.path.join(path, "holiday"))
        self.store.save(os.path.join(path, "store"))

    @classmethod
    def load(cls, path: str) -> SalesFeatureMapping:
        return cls(LevelEncoder.load(os.path.join(path, "holiday")),
                   LevelEncoder.load(os.path.join(path, "store")))

    def features(self, rows: DataFrame, shops: DataFrame, how: str = "inner") -> DataFrame:
        """Join store profiles, code levels, add date parts; NULL codes and store
        numbers become 0.  ``rows`` carries a parsed ``sale_date``."""
        store = shops.select("store_id", *[self.store.code(c).alias(f"{c}_code")
                                           for c in STORE_LEVELS], *STORE_NUMBERS)
        joined = rows.join(store, "store_id", how)
        fill = {f"{c}_code": 0 for c in STORE_LEVELS}
        fill.update({c: 0 for c in STORE_NUMBERS})
        out = joined.select(
            "*",
            F.dayofmonth("sale_date").cast("int").alias("day"),
            F.month("sale_date").cast("int").alias("month"),
            F.year("sale_date").cast("int").alias("year"),
            F.coalesce(self.holiday.code("state_holiday"), F.lit(0)).alias("state_holiday_code"))
        return out.fillna(fill)


FEATURE_COLUMNS = ["day", "month", "year", "day_of_week", "promo", "school_holiday",
                   "state_holiday_code", "store_type_code", "assortment_code",
                   "promo_interval_code", *STORE_NUMBERS]


def sales_features(spark: SparkSession, data_dir: str,
                   mapping: SalesFeatureMapping | None = None) -> DataFrame:
    raw = load(spark, data_dir, "shop_days", declared=True)
    requests = load(spark, data_dir, "shop_requests")
    shops = load(spark, data_dir, "shops")
    mapping = mapping or SalesFeatureMapping.fit(raw, requests, shops)
    latest, _ = ingest_shop_days(raw)
    feats = mapping.features(latest.where(F.col("sales") > 0), shops)
    return feats.select("store_id", "sale_date", "day", "month", "year", "day_of_week", "promo",
                        "school_holiday", "state_holiday_code", "store_type_code",
                        "assortment_code", "promo_interval_code", *STORE_NUMBERS,
                        F.log1p("sales").alias("log_sales"))


def promo_lift_fit(history: DataFrame) -> DataFrame:
    """Per store OLS of sales on promo and school_holiday with an intercept,
    from population moments (stable, one partial aggregation per store).  A
    constant regressor gets a NULL coefficient; collinear regressors keep promo.
    """
    days = history.where((F.col("is_open") == 1) & (F.col("sales") > 0))
    x1, x2, y = F.col("promo").cast("double"), F.col("school_holiday").cast("double"), F.col("sales")
    m = days.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.avg(y).alias("my"), F.var_pop(x1).alias("v1"), F.var_pop(x2).alias("v2"),
        F.covar_pop(x1, x2).alias("c12"), F.covar_pop(x1, y).alias("c1y"),
        F.covar_pop(x2, y).alias("c2y"), F.var_pop(y).alias("vy"))
    v1, v2, c12 = F.col("v1"), F.col("v2"), F.col("c12")
    det = v1 * v2 - c12 * c12
    both = (v1 > 0) & (v2 > 0) & (det > 1e-12 * v1 * v2)
    only1 = (v1 > 0) & ~both
    only2 = (v1 <= 0) & (v2 > 0)
    b1 = (F.when(both, (F.col("c1y") * v2 - F.col("c2y") * c12) / det)
          .when(only1, F.col("c1y") / v1))
    b2 = (F.when(both, (F.col("c2y") * v1 - F.col("c1y") * c12) / det)
          .when(only2, F.col("c2y") / v2))
    fit = m.select("*", b1.alias("promo_coef"), b2.alias("school_coef"))
    explained = (F.coalesce(F.col("promo_coef") * F.col("c1y"), F.lit(0.0))
                 + F.coalesce(F.col("school_coef") * F.col("c2y"), F.lit(0.0)))
    intercept = (F.col("my") - F.coalesce(F.col("promo_coef") * F.col("m1"), F.lit(0.0))
                 - F.coalesce(F.col("school_coef") * F.col("m2"), F.lit(0.0)))
    return fit.select("store_id", F.col("days").cast("long"), intercept.alias("intercept"),
                      "promo_coef", "school_coef",
                      F.when(F.col("vy") > 0, explained / F.col("vy")).alias("r2"))


def naive_baseline_metrics(history: DataFrame) -> DataFrame:
    """Same-store, same-weekday, same-promo mean of 2013-2014 as a 2015 forecast."""
    good = history.where((F.col("is_open") == 1) & (F.col("sales") > 0))
    year = F.year("sale_date")
    base = (good.where(year.between(2013, 2014))
            .groupBy("store_id", "day_of_week", "promo").agg(F.avg("sales").alias("baseline")))
    ev = (good.where(year == 2015).select("store_id", "day_of_week", "promo", "sales")
          .join(base, ["store_id", "day_of_week", "promo"], "left"))
    fill = median_of(ev, "baseline", "fill").select("fill")
    scored = (ev.crossJoin(F.broadcast(fill))
              .select(F.col("sales").alias("y"),
                      F.coalesce("baseline", "fill").alias("p"),
                      F.col("baseline").isNull().alias("filled")))
    return regression_summary(scored, "y", "p", extra=[
        F.count_if("filled").alias("filled")]).select(
        "rows", "filled", "rmspe", "rmse", "mae", "correlation")


def sales_deciles(history: DataFrame, shops: DataFrame, rel_error: float = 0.001) -> DataFrame:
    open_days = history.where(F.col("is_open") == 1).join(shops.select("store_id", "store_type"),
                                                         "store_id")
    probs = [round(k / 10, 1) for k in range(1, 10)]
    est = approx_quantile(open_days, ["store_type"], "sales", probs, rel_error)
    return est.select("store_type", F.col("prob").alias("decile"), F.col("n").alias("days"),
                      F.col("estimate").alias("sales_estimate"))


# ---- registered jobs -------------------------------------------------------

def shop_days_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, write the quarantine and the deduplicated table, and
    return the table as written."""
    target = out_dir or work_dir(spark, "shop_days_ingest")
    latest, quarantine = ingest_shop_days(load(spark, data_dir, "shop_days", declared=True))
    quarantine.write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    latest.write.mode("overwrite").parquet(os.path.join(target, "shop_days_latest"))
    return spark.read.parquet(os.path.join(target, "shop_days_latest"))


def shop_days_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_split(latest_shop_days(spark, data_dir)).select("store_id", "sale_date", "part")


def shop_history_request_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_request_union(load(spark, data_dir, "shop_days"),
                                 load(spark, data_dir, "shop_requests"))


def shop_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_dates(load(spark, data_dir, "shop_requests"))


def shop_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_features(spark, data_dir)


def store_promo_lift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_lift_fit(latest_shop_days(spark, data_dir))


def sales_naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive_baseline_metrics(latest_shop_days(spark, data_dir))


def store_sales_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_deciles(latest_shop_days(spark, data_dir), load(spark, data_dir, "shops"))


# ---- DuckDB statements of the same results, used as test oracles ------------

_LATEST_SQL = """
  WITH v AS (
    SELECT *, CASE WHEN regexp_full_match(sale_date, '\\d{4}-\\d{2}-\\d{2}')
                   THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END AS d
    FROM shop_days),
  ok AS (
    SELECT * FROM v
    WHERE d IS NOT NULL AND day_of_week = isodow(d)
      AND coalesce(is_open IN (0, 1), false) AND coalesce(promo IN (0, 1), false)
      AND coalesce(school_holiday IN (0, 1), false)
      AND NOT coalesce(sales < 0, false) AND NOT coalesce(customers < 0, false))
  SELECT store_id, d AS sale_date,
         arg_max(day_of_week, recorded_at) AS day_of_week, arg_max(sales, recorded_at) AS sales,
         arg_max(customers, recorded_at) AS customers, arg_max(is_open, recorded_at) AS is_open,
         arg_max(promo, recorded_at) AS promo, arg_max(state_holiday, recorded_at) AS state_holiday,
         arg_max(school_holiday, recorded_at) AS school_holiday, max(recorded_at) AS recorded_at,
         count(DISTINCT recorded_at)::INT AS versions
  FROM ok GROUP BY store_id, d
"""

SHOP_DAYS_INGEST_SQL = _LATEST_SQL

SHOP_DAYS_HOLDOUT_SPLIT_SQL = f"""
WITH h AS ({_LATEST_SQL}),
r AS (
  SELECT store_id, sale_date,
         row_number() OVER (PARTITION BY store_id ORDER BY
           ('0x' || substr(md5('2015:' || store_id::VARCHAR || ':' || sale_date::VARCHAR), 1, 15))::BIGINT,
           store_id, sale_date) AS rn,
         count(*) OVER (PARTITION BY store_id) AS n
  FROM h)
SELECT store_id, sale_date, CASE WHEN rn <= round_even(0.75 * n, 0) THEN 'train' ELSE 'holdout' END AS part
FROM r
"""

_US_DATE_SQL = """
  CASE WHEN regexp_full_match(sale_date, '\\d{1,2}/\\d{1,2}/(\\d{2}|\\d{4})') THEN
    try_cast(printf('%04d-%02d-%02d',
      CASE WHEN length(split_part(sale_date, '/', 3)) = 2 THEN
        CASE WHEN split_part(sale_date, '/', 3)::INT >= 69 THEN 1900 ELSE 2000 END
        + split_part(sale_date, '/', 3)::INT
      ELSE split_part(sale_date, '/', 3)::INT END,
      split_part(sale_date, '/', 1)::INT, split_part(sale_date, '/', 2)::INT) AS DATE)
  END
"""

SHOP_HISTORY_REQUEST_UNION_SQL = f"""
SELECT 'history' AS origin, NULL::BIGINT AS request_id, store_id,
       try_strptime(sale_date, '%Y-%m-%d')::DATE AS sale_date, day_of_week, sales, customers,
       is_open, promo, state_holiday, school_holiday
FROM shop_days
UNION ALL
SELECT 'request', request_id, store_id, {_US_DATE_SQL}, day_of_week, NULL::DOUBLE, NULL::INT,
       is_open, promo, state_holiday, school_holiday
FROM shop_requests
"""

SHOP_REQUEST_DATES_SQL = f"""
WITH r AS (SELECT request_id, day_of_week, {_US_DATE_SQL} AS sale_date FROM shop_requests)
SELECT request_id, sale_date, day(sale_date)::INT AS day, month(sale_date)::INT AS month,
       year(sale_date)::INT AS year, sale_date IS NOT NULL AS valid,
       CASE WHEN sale_date IS NOT NULL THEN isodow(sale_date) = day_of_week END AS day_of_week_matches
FROM r
"""

SHOP_SALES_FEATURES_SQL = f"""
WITH h AS ({_LATEST_SQL}),
hol AS (SELECT state_holiday, dense_rank() OVER (ORDER BY state_holiday::BLOB) AS code
        FROM (SELECT state_holiday FROM shop_days UNION SELECT state_holiday FROM shop_requests)
        WHERE state_holiday IS NOT NULL),
st AS (SELECT store_type, dense_rank() OVER (ORDER BY store_type::BLOB) AS code
       FROM (SELECT DISTINCT store_type FROM shops WHERE store_type IS NOT NULL)),
asr AS (SELECT assortment, dense_rank() OVER (ORDER BY assortment::BLOB) AS code
        FROM (SELECT DISTINCT assortment FROM shops WHERE assortment IS NOT NULL)),
pin AS (SELECT promo_interval, dense_rank() OVER (ORDER BY promo_interval::BLOB) AS code
        FROM (SELECT DISTINCT promo_interval FROM shops WHERE promo_interval IS NOT NULL))
SELECT h.store_id, h.sale_date, day(h.sale_date)::INT AS day, month(h.sale_date)::INT AS month,
       year(h.sale_date)::INT AS year, h.day_of_week, h.promo, h.school_holiday,
       coalesce(hol.code, 0)::INT AS state_holiday_code, coalesce(st.code, 0)::INT AS store_type_code,
       coalesce(asr.code, 0)::INT AS assortment_code, coalesce(pin.code, 0)::INT AS promo_interval_code,
       coalesce(s.competition_distance, 0) AS competition_distance,
       coalesce(s.competition_open_since_month, 0) AS competition_open_since_month,
       coalesce(s.competition_open_since_year, 0) AS competition_open_since_year,
       coalesce(s.promo2, 0) AS promo2, coalesce(s.promo2_since_week, 0) AS promo2_since_week,
       coalesce(s.promo2_since_year, 0) AS promo2_since_year, ln(1 + h.sales) AS log_sales
FROM h JOIN shops s USING (store_id)
LEFT JOIN hol ON hol.state_holiday = h.state_holiday
LEFT JOIN st ON st.store_type = s.store_type
LEFT JOIN asr ON asr.assortment = s.assortment
LEFT JOIN pin ON pin.promo_interval = s.promo_interval
WHERE h.sales > 0
"""

STORE_PROMO_LIFT_FIT_SQL = f"""
WITH h AS ({_LATEST_SQL}),
m AS (
  SELECT store_id, count(*) AS days, avg(promo) AS m1, avg(school_holiday) AS m2, avg(sales) AS my,
         var_pop(promo) AS v1, var_pop(school_holiday) AS v2, covar_pop(promo, school_holiday) AS c12,
         covar_pop(promo, sales) AS c1y, covar_pop(school_holiday, sales) AS c2y, var_pop(sales) AS vy
  FROM h WHERE is_open = 1 AND sales > 0 GROUP BY store_id),
f AS (
  SELECT *, v1 * v2 - c12 * c12 AS det,
         (v1 > 0 AND v2 > 0 AND v1 * v2 - c12 * c12 > 1e-12 * v1 * v2) AS both_ok FROM m),
b AS (
  SELECT *,
    CASE WHEN both_ok THEN (c1y * v2 - c2y * c12) / det WHEN v1 > 0 THEN c1y / v1 END AS promo_coef,
    CASE WHEN both_ok THEN (c2y * v1 - c1y * c12) / det WHEN v1 <= 0 AND v2 > 0 THEN c2y / v2 END AS school_coef
  FROM f)
SELECT store_id, days::BIGINT AS days,
       my - coalesce(promo_coef * m1, 0) - coalesce(school_coef * m2, 0) AS intercept,
       promo_coef, school_coef,
       CASE WHEN vy > 0 THEN (coalesce(promo_coef * c1y, 0) + coalesce(school_coef * c2y, 0)) / vy END AS r2
FROM b
"""

SALES_NAIVE_BASELINE_METRICS_SQL = f"""
WITH h AS ({_LATEST_SQL}),
g AS (SELECT * FROM h WHERE is_open = 1 AND sales > 0),
base AS (SELECT store_id, day_of_week, promo, avg(sales) AS baseline FROM g
         WHERE year(sale_date) BETWEEN 2013 AND 2014 GROUP BY ALL),
ev AS (SELECT g.sales AS y, base.baseline FROM g LEFT JOIN base USING (store_id, day_of_week, promo)
       WHERE year(g.sale_date) = 2015),
f AS (SELECT median(baseline) AS fill FROM ev),
s AS (SELECT y, coalesce(baseline, fill) AS p, baseline IS NULL AS filled FROM ev, f)
SELECT count(*)::BIGINT AS rows, count_if(filled)::BIGINT AS filled,
       sqrt(avg(CASE WHEN y <> 0 THEN ((y - p) / y) ^ 2 END)) AS rmspe,
       sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN stddev_pop(y) * stddev_pop(p) > 0 THEN covar_pop(y, p) / (stddev_pop(y) * stddev_pop(p)) END AS correlation
FROM s
"""
