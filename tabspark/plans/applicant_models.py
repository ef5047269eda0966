"""Ordinal risk models for applicants.

* one regression tree (complexity tuned by cross-validation) and a regression
  forest, each checked on a 70/30 quartile-stratified holdout;
* out-of-fold Poisson boosting with median imputation refitted per fold;
* the risk-class job: out-of-fold scores drive a kappa-maximising cut-point
  search, and a model on all labelled rows scores the rest.

Per-fold imputation runs as one job for all folds: rows are replicated once
per fold model they train, medians are computed per (fold model, column) with
:func:`tabspark.operators.aggregates.exact_median`, and the booster trains all
fold models together.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.keys import seeded_hash
from tabspark.models.boosting import Booster, BoostParams
from tabspark.models.trees import feature_array, with_vector
from tabspark.operators.aggregates import exact_median, unpivot_columns
from tabspark.operators.cutpoints import ordinal_class, search_cuts
from tabspark.operators.encoders import LevelEncoder, one_hot_columns
from tabspark.operators.metrics import confusion_matrix, quadratic_weighted_kappa
from tabspark.plans.applicants import KEY, LABEL, START_CUTS, labelled, numeric_columns, quantile_split
from tabspark.session import work_dir
from tabspark.sources.tables import load

log = logging.getLogger(__name__)

OOF_SEED = 77
POISSON = BoostParams(objective="poisson", rounds=8, eta=0.3, max_depth=4, min_instances=5, seed=41)


def _clamp_class(score):
    return F.least(F.greatest(F.bround(score, 0), F.lit(1.0)), F.lit(8.0)).cast("int")


def coded_features(applicants: DataFrame) -> tuple[DataFrame, list[str]]:
    """product_info_2 as its sorted 0-based code; every column NULL as 0."""
    enc = LevelEncoder.fit_sorted(applicants, ["product_info_2"], base=0)
    nums = numeric_columns(applicants)
    df = applicants.select(KEY, LABEL, enc.code("product_info_2").alias("product_info_2_code"),
                           *[F.col(c) for c in nums])
    feats = ["product_info_2_code"] + nums
    return df.fillna(0, subset=feats), feats


def holdout_model(applicants: DataFrame, learner: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the 70% part, report the holdout confusion of rounded scores,
    and score unlabelled applicants."""
    df, feats = coded_features(applicants)
    split = quantile_split(applicants).select(KEY, "part")
    lab = df.join(split, KEY)
    frame = lambda d: with_vector(d.withColumn("_x", feature_array(feats)))
    train = frame(lab.where(F.col("part") == "train")).withColumn(
        "_fold", (seeded_hash(5, KEY) % 3).cast("int"))
    if learner == "tree":
        dt = DecisionTreeRegressor(featuresCol="_vec", labelCol=LABEL, maxDepth=8, seed=3)
        grid = ParamGridBuilder().addGrid(dt.minInfoGain, [0.0, 0.001, 0.01]).addGrid(
            dt.minInstancesPerNode, [1, 10]).build()
        cv = CrossValidator(estimator=dt, estimatorParamMaps=grid, foldCol="_fold", numFolds=3,
                            evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"),
                            parallelism=4)
        model = cv.fit(train).bestModel
    else:
        model = RandomForestRegressor(featuresCol="_vec", labelCol=LABEL, numTrees=100, maxDepth=10,
                                      subsamplingRate=0.8, seed=3).fit(train)
    hold = model.transform(frame(lab.where(F.col("part") == "holdout")))
    confusion = confusion_matrix(hold.withColumn("_p", _clamp_class(F.col("prediction"))), "_p", LABEL)
    target = out_dir or work_dir(applicants.sparkSession, f"applicant_{learner}_holdout")
    confusion.write.mode("overwrite").parquet(os.path.join(target, "holdout_confusion"))
    todo = frame(df.where(F.col(LABEL).isNull()))
    return model.transform(todo).select(KEY, F.col("prediction").alias("score"),
                                        _clamp_class(F.col("prediction")).alias("response"))


def model_frame(applicants: DataFrame) -> tuple[DataFrame, list[str]]:
    """product_info_2 one-hot (levels from all rows) plus the numeric columns,
    NULLs left for imputation."""
    enc = LevelEncoder.fit_sorted(applicants, ["product_info_2"], keep_null=True)
    hot = one_hot_columns("product_info_2", enc.mapping["product_info_2"], prefix="product_info_2_")
    nums = numeric_columns(applicants)
    df = applicants.select(KEY, LABEL, *hot, *nums)
    return df, [f"product_info_2_{i}" for i in range(len(hot))] + nums


def impute_by_group(rows: DataFrame, train_rows: DataFrame, columns: list[str], group: str) -> DataFrame:
    """Fill NULLs with medians learned per group on ``train_rows`` (both carry
    ``group``); one aggregation covers every group and column."""
    long = unpivot_columns(train_rows, [group], columns)
    med = exact_median(long, [group, "column"], "value")
    wide = med.groupBy(group).agg(*[F.max(F.when(F.col("column") == c, F.col("median"))).alias(f"_med_{c}")
                                    for c in columns])
    out = rows.join(wide, group, "left")
    return out.select(*[c for c in rows.columns if c not in columns],
                      *[F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).alias(c) for c in columns])


def oof_scores(applicants: DataFrame, folds: int = 3, params: BoostParams = POISSON) -> DataFrame:
    """Each labelled applicant scored by the fold model that never saw it."""
    df, feats = model_frame(applicants)
    lab = labelled(df).withColumn("fold", (seeded_hash(OOF_SEED, KEY) % folds).cast("int"))
    models = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda g: g != F.col("fold"))
    train_rows = lab.withColumn("grp", F.explode(models))
    train_imp = impute_by_group(train_rows, train_rows, feats, "grp").cache()
    valid_imp = impute_by_group(lab.withColumn("grp", F.col("fold")), train_rows, feats, "grp").cache()
    booster = Booster(params, feats, LABEL, KEY)
    fitted = booster.fit_groups(train_imp, F.array(F.col("grp")))
    parts = [fitted[g].transform(valid_imp.where(F.col("grp") == g), "score") for g in sorted(fitted)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(KEY, F.col("fold").cast("int"), "score", F.col(LABEL).cast("int"))


def risk_classes(applicants: DataFrame, out_dir: str | None = None) -> DataFrame:
    oof = oof_scores(applicants).cache()
    cuts, k0, k1 = search_cuts(oof, "score", LABEL, 8, START_CUTS)
    log.info("out-of-fold kappa %.5f -> %.5f with cuts %s", k0, k1, cuts)
    df, feats = model_frame(applicants)
    lab = labelled(df).withColumn("grp", F.lit(0))
    todo = df.where(F.col(LABEL).isNull()).withColumn("grp", F.lit(0))
    train = impute_by_group(lab, lab, feats, "grp")
    score_rows = impute_by_group(todo, lab, feats, "grp")
    model = Booster(POISSON, feats, LABEL, KEY).fit(train)
    spark = applicants.sparkSession
    target = out_dir or work_dir(spark, "applicant_risk_classes")
    spark.createDataFrame([(k0, k1, [float(c) for c in cuts])],
                          "kappa_start double, kappa_tuned double, cuts array<double>") \
        .write.mode("overwrite").parquet(os.path.join(target, "oof_kappa"))
    scored = model.transform(score_rows, "score")
    return scored.select(KEY, "score", ordinal_class(F.col("score"), cuts).alias("response"))


# ---- registered jobs -------------------------------------------------------

def applicant_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_model(load(spark, data_dir, "applicants"), "tree")


def applicant_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_model(load(spark, data_dir, "applicants"), "forest")


def applicant_oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return oof_scores(load(spark, data_dir, "applicants"))


def applicant_risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_classes(load(spark, data_dir, "applicants"))


def oof_kappa(oof: DataFrame, cuts) -> float:
    scored = oof.withColumn("_c", ordinal_class(F.col("score"), cuts))
    return quadratic_weighted_kappa(scored, LABEL, "_c").first()["kappa"]
