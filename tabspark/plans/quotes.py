"""Insurance quote conversion: cleaning, constant columns, screening, samples.

Labelled quotes carry ``quote_conversion_flag`` (0/1).  Models live in
:mod:`tabspark.plans.quote_models`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.dates import parse_iso_date, weekday_name
from tabspark.functions.scalars import format_fixed, parse_grouped_number
from tabspark.operators.metrics import auc_by_group
from tabspark.operators.sampling import sample_n
from tabspark.sources.tables import load

KEY = "quote_number"
LABEL = "quote_conversion_flag"
SAMPLE_SEED = 2016


def clean_features(quotes: DataFrame) -> DataFrame:
    """Date parts, rescaled and parsed numbers and a log of ``sales_field8``."""
    d = parse_iso_date("original_quote_date")
    f10 = parse_grouped_number("field10") / 100.0
    s8 = F.col("sales_field8").cast("double")
    return quotes.select(
        KEY,
        F.month(d).cast("int").alias("month"),
        (F.year(d) % 100).cast("int").alias("year2"),
        weekday_name(d).alias("weekday"),
        (F.col("field9") * 10000.0).alias("field9_scaled"),
        F.coalesce(f10, F.lit(-1.0)).alias("field10_num"),
        F.when(s8 > 0, F.log(s8)).otherwise(F.lit(-1.0)).alias("log_sales_field8"))


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
        return format_fixed(c)
    return c.cast("string")


def constant_columns(quotes: DataFrame, exclude=(KEY, LABEL)) -> DataFrame:
    """Columns with exactly one distinct value counting NULL as a value.

    One aggregation of min, max and NULL count per column: a column is constant
    when min == max with no NULLs, or when every value is NULL."""
    fields = [f for f in quotes.schema.fields if f.name not in exclude]
    aggs = []
    for f in fields:
        c = F.col(f.name)
        aggs += [F.min(c).alias(f"{f.name}__mn"), F.max(c).alias(f"{f.name}__mx"),
                 F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 F.count(c).alias(f"{f.name}__n")]
    stats = quotes.agg(*aggs)
    rows = []
    for f in fields:
        mn, mx = F.col(f"{f.name}__mn"), F.col(f"{f.name}__mx")
        nulls, n = F.col(f"{f.name}__nulls"), F.col(f"{f.name}__n")
        const = ((n > 0) & (nulls == 0) & (mn == mx)) | (n == 0)
        text = _as_text(T.StructField(f"{f.name}__mn", f.dataType))
        rows.append(F.struct(F.lit(f.name).alias("column"), const.alias("_c"), text.alias("value")))
    return (stats.select(F.inline(F.array(*rows)))
            .where(F.col("_c")).select("column", "value"))


def numeric_columns(quotes: DataFrame, exclude=(KEY, LABEL)) -> list[str]:
    return [f.name for f in quotes.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def feature_auc(quotes: DataFrame) -> DataFrame:
    """Exact ROC AUC of each numeric column alone as a conversion score."""
    cols = numeric_columns(quotes)
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
               for c in cols]
    long = (quotes.where(F.col(LABEL).isNotNull())
            .select(F.col(LABEL).alias("y"), F.inline(F.array(*structs))))
    res = auc_by_group(long, ["column"], "value", "y")
    names = quotes.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(res, "column", "left").select(
        "column", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"), "auc")


def watch_sample(quotes: DataFrame, n: int = 5000, seed: int = SAMPLE_SEED) -> DataFrame:
    lab = quotes.where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    return sample_n(lab, n, seed, [KEY])


# ---- registered jobs -------------------------------------------------------

def quote_clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_features(load(spark, data_dir, "quotes"))


def quote_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return constant_columns(load(spark, data_dir, "quotes"))


def quote_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_auc(load(spark, data_dir, "quotes"))


def quote_sample_5000(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_sample(load(spark, data_dir, "quotes"))


# ---- DuckDB statements of the same results, used as test oracles ------------

QUOTE_CLEAN_FEATURES_SQL = """
WITH q AS (SELECT *, CASE WHEN regexp_full_match(original_quote_date, '\\d{4}-\\d{2}-\\d{2}')
                         THEN try_strptime(original_quote_date, '%Y-%m-%d')::DATE END AS d FROM quotes)
SELECT quote_number, month(d)::INT AS month, (year(d) % 100)::INT AS year2, dayname(d) AS weekday,
       field9 * 10000 AS field9_scaled,
       coalesce(try_cast(replace(field10, ',', '') AS DOUBLE) / 100, -1) AS field10_num,
       CASE WHEN sales_field8 > 0 THEN ln(sales_field8) ELSE -1 END AS log_sales_field8
FROM q
"""

# Numeric columns of the quotes table other than the key and the label.
QUOTE_NUMERIC_COLUMNS = ["field7", "field8", "field9", "field11", "coverage_field1a",
                         "coverage_field1b", "coverage_field2a", "coverage_field5a",
                         "sales_field1a", "sales_field2b", "sales_field8", "personal_field1",
                         "personal_field2", "personal_field84", "property_field29",
                         "geographic_field1a", "geographic_field10a"]

_AUC_COLS = ", ".join(f"{c}::DOUBLE AS {c}" for c in QUOTE_NUMERIC_COLUMNS)
_AUC_NAMES = ", ".join(f"('{c}')" for c in QUOTE_NUMERIC_COLUMNS)

QUOTE_FEATURE_AUC_SQL = f"""
WITH l AS (
  UNPIVOT (SELECT {_AUC_COLS}, quote_conversion_flag AS y
           FROM quotes WHERE quote_conversion_flag IS NOT NULL)
  ON COLUMNS(* EXCLUDE (y)) INTO NAME col VALUE v),
s AS (SELECT col, v, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS neg FROM l GROUP BY col, v),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY col ORDER BY v
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT col, sum(pos + neg) AS rows, sum(pos) AS positives,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
      FROM c GROUP BY col)
SELECT n.col AS "column", coalesce(a.rows, 0)::BIGINT AS rows, coalesce(a.positives, 0)::BIGINT AS positives, a.auc
FROM (VALUES {_AUC_NAMES}) n(col) LEFT JOIN a USING (col)
"""

QUOTE_SAMPLE_5000_SQL = f"""
SELECT quote_number, quote_conversion_flag FROM quotes WHERE quote_conversion_flag IS NOT NULL
ORDER BY ('0x' || substr(md5('{SAMPLE_SEED}:' || quote_number::VARCHAR), 1, 15))::BIGINT, quote_number
LIMIT 5000
"""

QUOTE_CONSTANT_COLUMNS_SQL = """
WITH q AS (SELECT COLUMNS(* EXCLUDE (quote_number, quote_conversion_flag))::VARCHAR FROM quotes),
l AS (FROM q UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*))))
SELECT col AS "column", min(v) AS value FROM l GROUP BY col
HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) = 1
"""
