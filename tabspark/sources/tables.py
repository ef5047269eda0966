"""Load the input tables of each problem by name from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the raw daily sales feed; ingestion reads with it so a
# drifted file fails loudly instead of being re-typed silently.
SHOP_DAYS_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("customers", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("promo", T.IntegerType()),
    T.StructField("state_holiday", T.StringType()),
    T.StructField("school_holiday", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

BASKET_LINES_SCHEMA = T.StructType([
    T.StructField("visit_number", T.LongType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("upc", T.LongType()),
    T.StructField("scan_count", T.IntegerType()),
    T.StructField("department", T.StringType()),
    T.StructField("fineline_number", T.IntegerType()),
    T.StructField("trip_type", T.IntegerType()),
])

DECLARED = {"shop_days": SHOP_DAYS_SCHEMA, "basket_lines": BASKET_LINES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory()


def load(spark: SparkSession, data_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir``; ``declared`` applies its fixed schema."""
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def load_delimited(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   separator: str = ",") -> DataFrame:
    """Read delimited text with a header line, ``NA`` and empty fields as NULL.

    Types are those of ``schema``, or else inferred by one more pass over the text."""
    reader = spark.read.options(header=True, sep=separator, escape='"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.option("nullValue", "NA").csv(path)
