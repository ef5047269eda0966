"""Destination ranking: a softmax booster over cleaned guest features, top five
countries per unlabelled guest, and a held-out NDCG@5 check.

The final model (all labelled guests) and the check model (labelled guests
outside a seeded 20% holdout) are trained as two groups of the same booster
run, so the check costs no extra passes.
"""

from __future__ import annotations

import logging
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.keys import seeded_hash
from tabspark.models.boosting import Booster, BoostParams
from tabspark.operators.encoders import LevelEncoder, decode, one_hot_columns
from tabspark.operators.ranking import top_k_classes
from tabspark.plans.guests import CATEGORY_COLUMNS, COUNTRIES, feature_prep
from tabspark.session import work_dir
from tabspark.sources.tables import load

log = logging.getLogger(__name__)

PARAMS = BoostParams(objective="softmax", num_class=len(COUNTRIES), rounds=5, eta=0.3, max_depth=4,
                     subsample=0.7, colsample=0.8, min_instances=5, seed=13)
HOLDOUT_SEED = 26


def guest_features(guests: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric date, timestamp and age features plus one 0/1 column per level
    of each category column; levels come from labelled and unlabelled guests."""
    enc = LevelEncoder.fit_sorted(guests, CATEGORY_COLUMNS, keep_null=True)
    prep = feature_prep(guests)
    hot, names = [], []
    for c in CATEGORY_COLUMNS:
        cols = one_hot_columns(c, enc.mapping[c], prefix=f"{c}__")
        hot += cols
        names += [f"{c}__{i}" for i in range(len(cols))]
    wide = guests.select("user_id", *hot)
    base = ["dac_day", "dac_month", "dac_year", "tfa_year", "tfa_month", "tfa_day", "age_clean"]
    # Rows of mostly zeros look small enough to broadcast when packed, but are not.
    return prep.join(wide.hint("merge"), "user_id"), base + names


def ndcg_at_5(scored: DataFrame, top: str, label: str) -> DataFrame:
    """Mean NDCG@5 with one relevant class: 1 / log2(rank + 1) at its rank."""
    pos = F.array_position(F.transform(F.col(top), lambda s: s["idx"]), F.col(label).cast("int"))
    gain = F.when(pos > 0, 1.0 / (F.log2(pos + 1.0))).otherwise(0.0)
    return scored.agg(F.avg(gain).alias("ndcg5"))


def destination_ranking(guests: DataFrame, out_dir: str | None = None, k: int = 5) -> DataFrame:
    feats_df, feats = guest_features(guests)
    lab = feats_df.where(F.col("label_code").isNotNull()).withColumn(
        "_hold", (seeded_hash(HOLDOUT_SEED, "user_id") % 5) == 0)
    groups = F.when(F.col("_hold"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    models = Booster(PARAMS, feats, "label_code", "user_id").fit_groups(lab, groups)
    final, check = models[0], models.get(1, models[0])
    hold = check.transform(lab.where(F.col("_hold")), "p").withColumn("_top", top_k_classes(F.col("p"), k))
    freq = lab.where(~F.col("_hold")).groupBy("label_code").count().orderBy(F.desc("count"), F.desc("label_code"))
    order = [r["label_code"] for r in freq.limit(k).collect()]
    model_ndcg = ndcg_at_5(hold, "_top", "label_code").first()["ndcg5"]
    base = lab.where(F.col("_hold")).select(F.col("label_code").cast("int").alias("y"))
    ranks = F.array_position(F.array(*[F.lit(int(c)) for c in order]), F.col("y"))
    base_ndcg = base.agg(F.avg(F.when(ranks > 0, 1.0 / F.log2(ranks + 1.0)).otherwise(0.0))).first()[0]
    spark = guests.sparkSession
    target = out_dir or work_dir(spark, "guest_destination_ranking")
    spark.createDataFrame([(model_ndcg, base_ndcg)], "ndcg5_model double, ndcg5_frequency double") \
        .write.mode("overwrite").parquet(os.path.join(target, "holdout_ndcg"))
    log.info("held-out NDCG@5 %.4f vs class frequency %.4f", model_ndcg or math.nan, base_ndcg or math.nan)
    todo = final.transform(feats_df.where(F.col("label_code").isNull()), "p")
    top = todo.select("user_id", F.posexplode(top_k_classes(F.col("p"), k)).alias("pos", "e"))
    return top.select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                      decode(F.col("e.idx"), COUNTRIES).alias("country"),
                      F.col("e.p").alias("probability"))


def guest_destination_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return destination_ranking(load(spark, data_dir, "guests"))
