"""Return forecasts for wide minute-return series.

Each series is one row with minute returns ``m_002``..``m_120`` (observed) and,
in the training table, targets ``m_121``..``m_180`` plus two day-ahead returns.
Horizons 1..60 are the 60 future minutes, 61 and 62 the next two days.

Two families of forecast are built:

* column medians of the training targets, repeated for every series to
  forecast (a broadcast of 62 values, so the output is a map-side job);
* per-series sliding windows over the series' own minutes, computed with
  array functions inside the row: no shuffle at all until output ordering.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.rowwise import present, row_sum, sorted_median
from tabspark.functions.scalars import composite_id, format_fixed, signed_scale
from tabspark.operators.aggregates import approx_quantile, exact_median, unpivot_columns
from tabspark.operators.ranking import global_row_number
from tabspark.session import work_dir
from tabspark.sources.tables import load

OBSERVED = [f"m_{k:03d}" for k in range(2, 121)]
TARGETS = [f"m_{k:03d}" for k in range(121, 181)] + ["ret_day_plus1", "ret_day_plus2"]
HORIZONS = list(range(1, len(TARGETS) + 1))
WINDOW = 60


def target_long(history: DataFrame) -> DataFrame:
    """One row per training series and horizon: (horizon, column, value)."""
    return unpivot_columns(history, [], TARGETS, extra={"horizon": HORIZONS})


def target_medians(history: DataFrame) -> DataFrame:
    """Exact median of each target column over the training series (62 rows)."""
    med = exact_median(target_long(history), ["horizon", "column"], "value")
    spark = history.sparkSession
    names = spark.createDataFrame(list(zip(HORIZONS, TARGETS)), "horizon int, column string")
    return (names.join(med, ["horizon", "column"], "left")
            .select(F.col("horizon").cast("int"), "column",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.col("median").cast("double")))


def target_medians_approx(history: DataFrame, rel_error: float = 0.001) -> DataFrame:
    """Median estimates of each target with rank error at most ``rel_error * n``."""
    est = approx_quantile(target_long(history), ["horizon", "column"], "value", [0.5], rel_error)
    spark = history.sparkSession
    names = spark.createDataFrame(list(zip(HORIZONS, TARGETS)), "horizon int, column string")
    return (names.join(est, ["horizon", "column"], "left")
            .select(F.col("horizon").cast("int"), "column",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.col("estimate").cast("double").alias("median_estimate")))


def median_forecast(history: DataFrame, series: DataFrame, adjust: bool = False,
                    up: float = 1.03, down: float = 0.97) -> DataFrame:
    """Every series gets each horizon's training median, optionally scaled by sign.

    The median table has exactly 62 rows, so it is broadcast to the series.
    """
    med = target_medians(history)
    value = signed_scale(F.col("median"), up, down) if adjust else F.col("median")
    med = med.select("horizon", value.alias("predicted"))
    return (series.select("series_id")
            .crossJoin(F.broadcast(med))
            .select("series_id", "horizon", "predicted"))


def _minutes(df: DataFrame) -> Column:
    return F.array(*[F.col(c).cast("double") for c in OBSERVED])


def _running(arr: Column) -> Column:
    """Sums of the first 0, 1, 2, ... values of an array."""
    return F.aggregate(arr, F.array(F.lit(0.0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))


def _window_sums(arr: Column) -> Column:
    """Sums of all windows of ``WINDOW`` minutes.

    A window is an end of the first ``WINDOW`` minutes and a start of the later ones,
    so that running sums of both give every window without adding its minutes anew.
    Nothing is subtracted: a large value changes only the windows that hold it."""
    steps = len(OBSERVED) - WINDOW + 1
    ends = F.slice(F.reverse(_running(F.reverse(F.slice(arr, 1, WINDOW)))), 1, steps)
    return F.zip_with(ends, _running(F.slice(arr, WINDOW + 1, steps - 1)), lambda a, b: a + b)


def _window_values(arr: Column, summary: str) -> Column:
    """Horizon j = 1..60 summarises minutes m_(j+1)..m_(j+60) (array slots j..j+59)."""
    if summary == "mean":
        total = _window_sums(F.transform(arr, lambda x: F.coalesce(x, F.lit(0.0))))
        n = _window_sums(F.transform(arr, lambda x: F.when(x.isNull(), 0.0).otherwise(1.0)))
        return F.zip_with(total, n, lambda t, k: F.when(k > 0, t / k))
    steps = len(OBSERVED) - WINDOW + 1
    return F.transform(F.sequence(F.lit(1), F.lit(steps)),
                       lambda j: sorted_median(F.array_sort(present(F.slice(arr, j, WINDOW)))))


def window_forecast(series: DataFrame, summary: str = "mean", day_scale: float = 4.0) -> DataFrame:
    """Sliding-window forecast from each series' own minutes.

    Horizons 1..60: mean (or median) of the non-NULL minutes in a 60-minute
    window; 61: ``day_scale`` times the sum of all observed minutes (0 when all
    are missing); 62: median of the two past daily returns and horizon 61.
    Forecasts never feed later windows.
    """
    arr = _minutes(series)
    h61 = row_sum(arr) * day_scale
    h62 = sorted_median(F.array_sort(present(
        F.array(F.col("ret_day_minus2").cast("double"), F.col("ret_day_minus1").cast("double"),
                h61))))
    forecast = F.concat(_window_values(arr, summary), F.array(h61, h62))
    return (series.select("series_id", F.posexplode(forecast).alias("pos", "predicted"))
            .select("series_id", (F.col("pos") + 1).cast("int").alias("horizon"),
                    F.col("predicted").cast("double")))


def row_stats(series: DataFrame) -> DataFrame:
    """Count, sum, mean and median of each series' observed minutes."""
    vals = present(_minutes(series))
    n = F.size(vals)
    total = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x)
    return series.select(
        "series_id", n.cast("int").alias("present"), total.alias("row_sum"),
        F.when(n > 0, total / n).alias("row_mean"),
        sorted_median(F.array_sort(vals)).alias("row_median"))


def minutes_long(series: DataFrame) -> DataFrame:
    """One row per series and minute 2..120, NULL values kept."""
    return (series.select("series_id", F.posexplode(_minutes(series)).alias("pos", "value"))
            .select("series_id", (F.col("pos") + 2).cast("int").alias("minute"), "value"))


def export_forecast(forecast: DataFrame, path: str | None = None) -> DataFrame:
    """Order the forecast by series then horizon, number the lines, and (when
    ``path`` is given) write one delimited file with header ``Id,Predicted``.

    Line numbers come from the rank of each series (computed on the series
    alone, one row per series, without a single-task window) times the horizon
    count, plus the horizon.  The forecast is made once and kept.  One task has to
    write the file, so the texts are made and the lines of each series put in order before it.
    """
    forecast = forecast.persist(StorageLevel.DISK_ONLY)
    horizons = forecast.groupBy().agg(F.max("horizon").alias("h")).collect()[0]["h"] or 0
    ids = global_row_number(forecast.select("series_id").distinct(), ["series_id"], "_srank")
    ranked = forecast.join(ids, "series_id")
    if path is not None:
        line = F.struct("horizon", composite_id("series_id", "horizon").alias("Id"), format_fixed("predicted").alias("Predicted"))
        (ranked.groupBy("_srank").agg(F.sort_array(F.collect_list(line)).alias("_lines"))
         .repartition(1).sortWithinPartitions("_srank")
         .select(F.inline("_lines")).select("Id", "Predicted")
         .write.mode("error").option("header", True).option("nullValue", "")
         .option("emptyValue", "").csv(path))
    return ranked.select(((F.col("_srank") - 1) * F.lit(horizons) + F.col("horizon")).cast("long").alias("line"),
                         composite_id("series_id", "horizon").alias("id"), F.col("predicted"))


# ---- registered jobs: (spark, data_dir) -> DataFrame -------------------------

def return_target_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_medians(load(spark, data_dir, "return_history"))


def return_target_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_medians_approx(load(spark, data_dir, "return_history"))


def return_median_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_forecast(load(spark, data_dir, "return_history"),
                           load(spark, data_dir, "return_series"))


def return_adjusted_median_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_forecast(load(spark, data_dir, "return_history"),
                           load(spark, data_dir, "return_series"), adjust=True)


def return_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_forecast(load(spark, data_dir, "return_series"), "mean")


def return_window_median_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_forecast(load(spark, data_dir, "return_series"), "median")


def return_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_stats(load(spark, data_dir, "return_series"))


def return_minutes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return minutes_long(load(spark, data_dir, "return_series"))


def return_forecast_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sliding-window forecast as one ordered CSV and return its lines."""
    target = out_dir or work_dir(spark, "return_forecast_export")
    forecast = window_forecast(load(spark, data_dir, "return_series"), "mean")
    lines = export_forecast(forecast, os.path.join(target, "forecast_csv"))
    return lines


# ---- DuckDB statements of the same results, used as test oracles ------------

_TARGET_VALUES = ", ".join(f"({h}, '{c}')" for h, c in zip(HORIZONS, TARGETS))
_TARGET_LIST = ", ".join(TARGETS)
_MINUTE_LIST = ", ".join(OBSERVED)

_TARGET_LONG_SQL = f"""
  SELECT t.horizon, t.col, v.value
  FROM (VALUES {_TARGET_VALUES}) t(horizon, col)
  LEFT JOIN (UNPIVOT (SELECT {_TARGET_LIST} FROM return_history)
             ON {_TARGET_LIST} INTO NAME col VALUE value) v USING (col)
"""

RETURN_TARGET_MEDIANS_SQL = f"""
SELECT horizon::INT AS horizon, col AS "column", count(value)::BIGINT AS n,
       median(value)::DOUBLE AS median
FROM ({_TARGET_LONG_SQL}) GROUP BY horizon, col
"""

RETURN_MEDIAN_FORECAST_SQL = f"""
WITH med AS ({RETURN_TARGET_MEDIANS_SQL})
SELECT s.series_id, m.horizon, m.median AS predicted
FROM return_series s CROSS JOIN med m
"""

RETURN_ADJUSTED_MEDIAN_FORECAST_SQL = f"""
WITH med AS ({RETURN_TARGET_MEDIANS_SQL})
SELECT s.series_id, m.horizon,
       CASE WHEN m.median > 0 THEN m.median * 1.03 ELSE m.median * 0.97 END AS predicted
FROM return_series s CROSS JOIN med m
"""


def _window_sql(summary: str) -> str:
    fn = "list_avg" if summary == "mean" else "list_median"
    return f"""
WITH s AS (
  SELECT series_id, [{_MINUTE_LIST}]::DOUBLE[] AS arr, ret_day_minus2 AS d2, ret_day_minus1 AS d1
  FROM return_series),
d AS (
  SELECT series_id, coalesce(list_sum(list_filter(arr, lambda x: x IS NOT NULL)), 0) * 4 AS h61, d1, d2
  FROM s)
SELECT series_id, j::INT AS horizon,
       {fn}(list_filter(arr[j:j + 59], lambda x: x IS NOT NULL))::DOUBLE AS predicted
FROM s, range(1, 61) r(j)
UNION ALL
SELECT series_id, 61, h61 FROM d
UNION ALL
SELECT series_id, 62, list_median(list_filter([d2, d1, h61], lambda x: x IS NOT NULL)) FROM d
"""


RETURN_WINDOW_FORECAST_SQL = _window_sql("mean")
RETURN_WINDOW_MEDIAN_FORECAST_SQL = _window_sql("median")

RETURN_ROW_STATS_SQL = f"""
WITH s AS (SELECT series_id,
                  list_filter([{_MINUTE_LIST}]::DOUBLE[], lambda x: x IS NOT NULL) AS v
           FROM return_series)
SELECT series_id, len(v)::INT AS present, coalesce(list_sum(v), 0)::DOUBLE AS row_sum,
       CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) END AS row_mean,
       list_median(v)::DOUBLE AS row_median
FROM s
"""

RETURN_MINUTES_LONG_SQL = f"""
SELECT series_id, (i + 1)::INT AS minute, ([{_MINUTE_LIST}]::DOUBLE[])[i] AS value
FROM return_series, range(1, {len(OBSERVED) + 1}) r(i)
"""

RETURN_FORECAST_EXPORT_SQL = f"""
WITH f AS ({RETURN_WINDOW_FORECAST_SQL})
SELECT row_number() OVER (ORDER BY series_id, horizon)::BIGINT AS line,
       series_id::VARCHAR || '_' || horizon::VARCHAR AS id, predicted
FROM f
"""
