"""Structured Streaming jobs over the daily sales feed and the basket feed.

Both feeds are read with ``readStream`` from their Parquet location and
processed in micro-batches with a checkpoint folder, so a stopped query
restarts where it left off.

* :func:`upsert_shop_days` validates every micro-batch, writes rejected rows
  to a quarantine, and merges accepted rows into a target table keyed by
  (store, day), keeping the version with the greatest ``recorded_at``.
* :func:`store_totals` builds on the upserted table: totals per store count
  every store and day once at its latest version, while late arrivals are
  counted per batch.
* :func:`visit_profile` is a stateful streaming aggregation per visit.

Whatever a batch writes lies in a folder named by its number, and a batch reads
only what earlier ones wrote.  A batch that is run again after a crash therefore
writes the same files again, and nothing is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.plans.sales import _LATEST_SQL, latest_versions, validate_shop_days
from tabspark.session import work_dir
from tabspark.sources.tables import BASKET_LINES_SCHEMA, SHOP_DAYS_SCHEMA, is_folder, table_path

TARGET_COLUMNS = ["store_id", "sale_date", "day_of_week", "sales", "customers", "is_open", "promo",
                  "state_holiday", "school_holiday", "recorded_at"]


TARGET_SCHEMA = T.StructType([
    *[T.StructField("sale_date", T.DateType()) if f.name == "sale_date" else f for f in SHOP_DAYS_SCHEMA],
    T.StructField("batch", T.LongType()), T.StructField("month", T.IntegerType())])


def _with_month(days: DataFrame) -> DataFrame:
    return days.withColumn("month", F.year("sale_date") * 100 + F.month("sale_date"))


def upserted_days(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The target table, or what it was before a batch: each month as the last batch
    that touched it left it.  After a crash, restart the stream before reading."""
    if before == 0:
        return spark.createDataFrame([], TARGET_SCHEMA).drop("batch")
    days = spark.read.schema(TARGET_SCHEMA).parquet(os.path.join(out_dir, "target"))
    if before is not None:
        days = days.where(F.col("batch") < before)
    newest = days.groupBy("month").agg(F.max("batch").alias("batch"))  # one row a month
    return days.join(F.broadcast(newest), ["month", "batch"]).drop("batch")


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: per (store, day) keep the row with the greatest recorded_at
    (ties keep either; equal keys and times are identical rows)."""
    both = current.select(*TARGET_COLUMNS).unionByName(batch.select(*TARGET_COLUMNS))
    payload = F.struct(*[F.col(c) for c in TARGET_COLUMNS[2:]])
    return (both.groupBy("store_id", "sale_date")
            .agg(F.max_by(payload, F.col("recorded_at")).alias("_r"))
            .select("store_id", "sale_date", *[F.col(f"_r.{c}").alias(c) for c in TARGET_COLUMNS[2:]]))


def _feed(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int) -> DataFrame:
    """The table in ``data_dir`` as a stream, one file or a folder of part files
    (new files are picked up on later triggers)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream reads folders only, so a single file is picked from the one it is in.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def upsert_shop_days(spark: SparkSession, data_dir: str, out_dir: str, files_per_batch: int = 1000) -> None:
    """Run the upsert stream to the end of the available feed.  Re-running with
    the same ``out_dir`` resumes.  A batch rewrites only the months of its own rows."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        def write(df: DataFrame, name: str, *by: str) -> None:
            df.write.mode("overwrite").partitionBy(*by).parquet(os.path.join(out_dir, name, f"batch={batch_id}"))

        checked = validate_shop_days(batch).persist()
        write(checked.where(F.col("reason").isNotNull()).drop("_date"), "quarantine")
        accepted = checked.where(F.col("reason").isNull())
        late = accepted.where(F.col("recorded_at") >= F.date_add("_date", 2).cast("timestamp_ntz"))
        write(late.groupBy("store_id").agg(F.count(F.lit(1)).alias("late_rows")), "late")
        fresh = _with_month(latest_versions(accepted))
        touched = upserted_days(spark, out_dir, batch_id).join(fresh.select("month").distinct(), "month", "left_semi")
        write(_with_month(merge_latest(touched, fresh)), "target", "month")
        checked.unpersist()

    q = (_feed(spark, data_dir, "shop_days", SHOP_DAYS_SCHEMA, files_per_batch).writeStream
         .foreachBatch(apply)
         .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def store_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-store totals over the upserted days, plus late rows counted per batch."""
    days = upserted_days(spark, out_dir)
    totals = days.groupBy("store_id").agg(
        F.count_if(F.col("is_open") == 1).cast("long").alias("open_days"),
        F.sum(F.when(F.col("is_open") == 1, F.col("sales")).otherwise(0.0)).alias("total_sales"),
        F.max("sale_date").alias("last_sale_date"))
    late = (spark.read.schema("store_id long, late_rows long").parquet(os.path.join(out_dir, "late"))
            .groupBy("store_id").agg(F.sum("late_rows").alias("late_rows")))
    return (totals.join(late, "store_id", "left")
            .select("store_id", "open_days", "total_sales", "last_sale_date",
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))


def visit_profile(spark: SparkSession, data_dir: str, out_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the basket feed into a per-visit profile (complete mode, state
    kept in the checkpointed state store) and return the final table."""
    lines = _feed(spark, data_dir, "basket_lines", BASKET_LINES_SCHEMA, files_per_batch)
    profile = lines.groupBy("visit_number").agg(
        F.min("weekday").alias("weekday"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("scan_count").alias("items"),
        F.sum(F.when(F.col("scan_count") < 0, -F.col("scan_count")).otherwise(0)).alias("returned"),
        F.collect_set("department").alias("_departments"),
        F.count_if(F.col("upc").isNull()).alias("missing_upc"),
        F.max("trip_type").alias("trip_type"))
    folder = os.path.join(out_dir, "profile")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    q = (profile.writeStream.outputMode("complete").foreachBatch(apply)
         .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    out = spark.read.parquet(folder)
    last = out.agg(F.max("batch")).first()[0]
    return out.where(F.col("batch") == last).select("visit_number", "weekday", F.col("lines").cast("long"),
                      F.col("items").cast("long"), F.col("returned").cast("long"),
                      F.size("_departments").cast("long").alias("departments"),
                      F.col("missing_upc").cast("long"), F.col("trip_type").cast("int"))


# ---- registered jobs -------------------------------------------------------

def shop_days_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or work_dir(spark, "shop_days_stream")
    upsert_shop_days(spark, data_dir, target)
    return upserted_days(spark, target).select(*TARGET_COLUMNS)


def shop_days_stream_store_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or work_dir(spark, "shop_days_stream")
    upsert_shop_days(spark, data_dir, target)
    return store_totals(spark, target)


def basket_visit_stream_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or work_dir(spark, "basket_stream")
    return visit_profile(spark, data_dir, target)


# ---- DuckDB statements of the same results, used as test oracles ------------


SHOP_DAYS_STREAM_UPSERT_SQL = f"""
SELECT store_id, sale_date, day_of_week, sales, customers, is_open, promo, state_holiday,
       school_holiday, recorded_at
FROM ({_LATEST_SQL})
"""

SHOP_DAYS_STREAM_STORE_TOTALS_SQL = f"""
WITH h AS ({_LATEST_SQL}),
v AS (SELECT *, CASE WHEN regexp_full_match(sale_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                     THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END AS d FROM shop_days),
ok AS (SELECT * FROM v WHERE d IS NOT NULL AND day_of_week = isodow(d)
         AND coalesce(is_open IN (0, 1), false) AND coalesce(promo IN (0, 1), false)
         AND coalesce(school_holiday IN (0, 1), false)
         AND NOT coalesce(sales < 0, false) AND NOT coalesce(customers < 0, false)),
late AS (SELECT store_id, count(*) AS n FROM ok WHERE recorded_at >= d + INTERVAL 2 DAY GROUP BY store_id)
SELECT h.store_id, count_if(is_open = 1)::BIGINT AS open_days,
       sum(CASE WHEN is_open = 1 THEN sales ELSE 0 END)::DOUBLE AS total_sales,
       max(sale_date) AS last_sale_date, coalesce(any_value(late.n), 0)::BIGINT AS late_rows
FROM h LEFT JOIN late USING (store_id) GROUP BY h.store_id
"""

BASKET_VISIT_STREAM_PROFILE_SQL = """
SELECT visit_number, min(weekday::BLOB)::VARCHAR AS weekday, count(*)::BIGINT AS lines,
       sum(scan_count)::BIGINT AS items,
       sum(CASE WHEN scan_count < 0 THEN -scan_count ELSE 0 END)::BIGINT AS returned,
       count(DISTINCT department)::BIGINT AS departments,
       count_if(upc IS NULL)::BIGINT AS missing_upc, max(trip_type)::INT AS trip_type
FROM basket_lines GROUP BY visit_number
"""
