"""Quote conversion models: a logistic booster with AUC early stopping, and
three base learners stacked under a logistic booster that also sees the
original features.

Features are the cleaned date and number columns plus every other column,
strings coded (NULL as -1); constant columns are dropped.  Every split is a
seeded hash of the quote number, so fitting and validation rows are disjoint
and reproducible.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.keys import seeded_hash
from tabspark.models.boosting import Booster, BoostParams
from tabspark.operators.encoders import LevelEncoder
from tabspark.operators.metrics import AUC, auc
from tabspark.plans.quotes import KEY, LABEL, clean_features, constant_columns
from tabspark.session import work_dir
from tabspark.sources.tables import load

log = logging.getLogger(__name__)

RAW_REPLACED = ["original_quote_date", "field9", "field10", "sales_field8"]
EARLY_STOP = BoostParams(objective="logistic", rounds=2000, eta=0.023, max_depth=6, subsample=0.83,
                         colsample=0.77, min_instances=5, seed=7, patience=40)


def quote_features(quotes: DataFrame, first_seen: bool = False) -> tuple[DataFrame, list[str]]:
    """Model frame: key, label and numeric features (NULL as -1)."""
    const = [r["column"] for r in constant_columns(quotes).collect()]
    clean = clean_features(quotes)
    strings = [f.name for f in quotes.schema.fields
               if isinstance(f.dataType, T.StringType) and f.name not in RAW_REPLACED + const]
    nums = [f.name for f in quotes.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in RAW_REPLACED + const + [KEY, LABEL]]
    if first_seen:
        order = [F.when(F.col(LABEL).isNotNull(), 0).otherwise(1), F.col(KEY)]
        enc = LevelEncoder.fit_first_seen(quotes, strings, order)
    else:
        enc = LevelEncoder.fit_sorted(quotes, strings)
    wd = LevelEncoder.fit_sorted(clean, ["weekday"])
    base = quotes.select(KEY, LABEL, *[enc.code(c).alias(c) for c in strings], *nums)
    cleaned = clean.select(KEY, "month", "year2", wd.code("weekday").alias("weekday"), "field9_scaled",
                           "field10_num", "log_sales_field8")
    feats = strings + nums + ["month", "year2", "weekday", "field9_scaled", "field10_num", "log_sales_field8"]
    frame = base.join(cleaned, KEY).fillna(-1, subset=feats)
    return frame, feats


def boost_early_stop(quotes: DataFrame, out_dir: str | None = None) -> DataFrame:
    frame, feats = quote_features(quotes)
    lab = frame.where(F.col(LABEL).isNotNull()).withColumn(
        "_valid", (seeded_hash(91, KEY) % 5) == 0).cache()
    booster = Booster(EARLY_STOP, feats, LABEL, KEY)
    model = booster.fit(lab.where(~F.col("_valid")), {"valid": lab.where(F.col("_valid"))}, {"auc": AUC})
    spark = quotes.sparkSession
    target = out_dir or work_dir(spark, "quote_boost_early_stop")
    spark.createDataFrame([(h["round"], h["auc"]) for h in booster.history], "round int, auc double") \
        .write.mode("overwrite").parquet(os.path.join(target, "validation_auc"))
    best = model.best_round or model.rounds
    todo = model.transform(frame.where(F.col(LABEL).isNull()), "probability")
    return todo.select(KEY, "probability", F.lit(best).cast("int").alias("best_round"))


BASES = {
    "stumps": BoostParams(objective="squared", rounds=20, eta=0.1, max_depth=1, subsample=0.5,
                          min_instances=10, seed=1),
    "logistic": BoostParams(objective="logistic", rounds=10, eta=0.3, max_depth=4, subsample=0.83,
                            colsample=0.77, min_instances=5, seed=2),
    "poisson": BoostParams(objective="poisson", rounds=10, eta=0.3, max_depth=4, min_instances=5, seed=3),
}
META = BoostParams(objective="logistic", rounds=30, eta=0.1, max_depth=4, subsample=0.83, colsample=0.77,
                   min_instances=5, seed=4, patience=10)


def stacked(quotes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Bases on the first half of labelled quotes; the meta booster on the
    second half (minus a held-out fifth used for early stopping and AUC)."""
    frame, feats = quote_features(quotes, first_seen=True)
    lab = frame.where(F.col(LABEL).isNotNull())
    lab = lab.withColumn("_half", (seeded_hash(17, KEY) % 2).cast("int")).withColumn(
        "_held", (seeded_hash(18, KEY) % 5) == 0).cache()
    first = lab.where(F.col("_half") == 0)
    second = lab.where(F.col("_half") == 1)
    bases = {n: Booster(p, feats, LABEL, KEY).fit(first) for n, p in BASES.items()}

    def with_bases(df: DataFrame) -> DataFrame:
        out = df
        for n, m in bases.items():
            out = m.transform(out, f"base_{n}")
        return out

    meta_feats = feats + [f"base_{n}" for n in BASES]
    second_b = with_bases(second).cache()
    booster = Booster(META, meta_feats, LABEL, KEY)
    meta = booster.fit(second_b.where(~F.col("_held")), {"held": second_b.where(F.col("_held"))}, {"auc": AUC})
    held_auc = auc(meta.transform(second_b.where(F.col("_held")), "p"), "p", LABEL)
    spark = quotes.sparkSession
    target = out_dir or work_dir(spark, "quote_conversion_stacked")
    spark.createDataFrame([(held_auc,)], "held_out_auc double").write.mode("overwrite").parquet(
        os.path.join(target, "held_out_auc"))
    log.info("stacked held-out AUC %s", held_auc)
    todo = meta.transform(with_bases(frame.where(F.col(LABEL).isNull())), "probability")
    return todo.select(KEY, F.coalesce("probability", F.lit(0.5)).alias("probability"))


def quote_boost_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return boost_early_stop(load(spark, data_dir, "quotes"))


def quote_conversion_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacked(load(spark, data_dir, "quotes"))
