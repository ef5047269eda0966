"""New-guest destination ranking: cleaning, level tables and top-five ranking.

Labelled guests carry ``country_destination``; the rest are to be ranked.
Category levels are fitted on labelled and unlabelled guests together, so the
one-hot layout is the same for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.dates import packed_timestamp_parts, parse_iso_date
from tabspark.functions.scalars import mask_out_of_range
from tabspark.operators.encoders import decode, recode
from tabspark.sources.tables import load

# Destination labels and their class codes 0..11, in code order.
COUNTRIES = ["NDF", "US", "other", "FR", "CA", "GB", "ES", "IT", "PT", "NL", "DE", "AU"]
COUNTRY_CODE = {c: i for i, c in enumerate(COUNTRIES)}

# Categorical columns one-hot encoded for the ranking model.
CATEGORY_COLUMNS = ["gender", "signup_method", "signup_flow", "language", "affiliate_channel",
                    "affiliate_provider", "first_affiliate_tracked", "signup_app",
                    "first_device_type", "first_browser"]

AGE_RANGE = (14.0, 100.0)


def feature_prep(guests: DataFrame) -> DataFrame:
    """Date parts, packed-timestamp parts, masked age and label code per guest."""
    dac = parse_iso_date("date_account_created")
    ty, tm, td = packed_timestamp_parts("timestamp_first_active")
    return guests.select(
        "user_id",
        F.dayofmonth(dac).cast("int").alias("dac_day"),
        F.month(dac).cast("int").alias("dac_month"),
        F.year(dac).cast("int").alias("dac_year"),
        ty.alias("tfa_year"), tm.alias("tfa_month"), td.alias("tfa_day"),
        mask_out_of_range(F.col("age").cast("double"), *AGE_RANGE).alias("age_clean"),
        recode("country_destination", COUNTRY_CODE).cast("int").alias("label_code"))


def category_levels(guests: DataFrame) -> DataFrame:
    """Every level of every category column with row and labelled counts and
    its byte-order position (NULL last)."""
    labelled = F.col("country_destination").isNotNull()
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
               for c in CATEGORY_COLUMNS]
    long = guests.select(labelled.alias("_lab"), F.inline(F.array(*structs)))
    counts = long.groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_lab").alias("labelled"))
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy(F.col("level").cast("binary").asc_nulls_last())
    return counts.select("column", "level", F.col("rows").cast("long"),
                         F.col("labelled").cast("long"),
                         F.row_number().over(w).cast("int").alias("position"))


def segment_top_countries(guests: DataFrame, k: int = 5) -> DataFrame:
    """Five most frequent destinations per signup app (zero counts included;
    equal counts put the higher class code first).  One aggregation, then a
    row-local sort of twelve counts: no window, no join."""
    lab = guests.where(F.col("country_destination").isNotNull())
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col("country_destination") == c).alias(f"_c{i}")
             for i, c in enumerate(COUNTRIES)]
    per_app = lab.groupBy("signup_app").agg(*aggs)
    entries = F.array(*[F.struct(F.col(f"_c{i}").alias("n"), F.lit(i).alias("code"))
                        for i in range(len(COUNTRIES))])
    top = F.slice(F.sort_array(entries, asc=False), 1, k)
    return (per_app.select("signup_app", "_total", F.posexplode(top).alias("pos", "e"))
            .select("signup_app", (F.col("pos") + 1).cast("int").alias("rank"),
                    decode(F.col("e.code"), COUNTRIES).alias("country"),
                    F.col("e.n").cast("long").alias("guests"),
                    (F.col("e.n") / F.col("_total")).alias("share")))


# ---- registered jobs -------------------------------------------------------

def guest_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_prep(load(spark, data_dir, "guests"))


def guest_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_levels(load(spark, data_dir, "guests"))


def guest_segment_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_top_countries(load(spark, data_dir, "guests"))


# ---- DuckDB statements of the same results, used as test oracles ------------

_CODES_SQL = ", ".join(f"('{c}', {i})" for i, c in enumerate(COUNTRIES))

GUEST_FEATURE_PREP_SQL = f"""
WITH g AS (SELECT *, CASE WHEN regexp_full_match(date_account_created, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                         THEN try_strptime(date_account_created, '%Y-%m-%d')::DATE END AS d,
                  timestamp_first_active::VARCHAR AS t
           FROM guests)
SELECT user_id, day(d)::INT AS dac_day, month(d)::INT AS dac_month, year(d)::INT AS dac_year,
       substr(t, 1, 4)::INT AS tfa_year, substr(t, 5, 2)::INT AS tfa_month, substr(t, 7, 2)::INT AS tfa_day,
       CASE WHEN age BETWEEN 14 AND 100 THEN age ELSE -1 END::DOUBLE AS age_clean,
       c.code::INT AS label_code
FROM g LEFT JOIN (VALUES {_CODES_SQL}) c(country, code) ON c.country = g.country_destination
"""

_LEVELS_UNION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col, {c}::VARCHAR AS level, country_destination IS NOT NULL AS lab FROM guests"
    for c in CATEGORY_COLUMNS)

GUEST_CATEGORY_LEVELS_SQL = f"""
WITH l AS ({_LEVELS_UNION_SQL}),
c AS (SELECT col, level, count(*) AS rows, count_if(lab) AS labelled FROM l GROUP BY col, level)
SELECT col AS "column", level, rows::BIGINT AS rows, labelled::BIGINT AS labelled,
       row_number() OVER (PARTITION BY col ORDER BY level::BLOB NULLS LAST)::INT AS position
FROM c
"""

GUEST_SEGMENT_TOP_COUNTRIES_SQL = f"""
WITH lab AS (SELECT * FROM guests WHERE country_destination IS NOT NULL),
apps AS (SELECT signup_app, count(*) AS total FROM lab GROUP BY signup_app),
codes AS (SELECT * FROM (VALUES {_CODES_SQL}) c(country, code)),
cnt AS (SELECT a.signup_app, a.total, c.country, c.code,
               (SELECT count(*) FROM lab l WHERE l.signup_app IS NOT DISTINCT FROM a.signup_app
                AND l.country_destination = c.country) AS n
        FROM apps a CROSS JOIN codes c),
r AS (SELECT *, row_number() OVER (PARTITION BY signup_app ORDER BY n DESC, code DESC) AS rk FROM cnt)
SELECT signup_app, rk::INT AS rank, country, n::BIGINT AS guests, n / total AS share
FROM r WHERE rk <= 5
"""
