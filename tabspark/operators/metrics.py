"""Evaluation metrics as DataFrame aggregations.

Each metric is one (or two) partial aggregations, so it scales with the rows
and can be grouped by any key.  ``Metric`` wraps an aggregate expression with
a name and a direction, the hook that lets a user plug their own metric into
validation and early stopping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-15


def pearson(y: Column, p: Column) -> Column:
    """Pearson correlation, NULL when either side is constant (no ANSI error)."""
    cov = F.covar_pop(y, p)
    den = F.stddev_pop(y) * F.stddev_pop(p)
    return F.when(den > 0, cov / den)


def regression_summary(df: DataFrame, y: str, p: str, extra: Sequence[Column] = (),
                       group: Sequence[str] = ()) -> DataFrame:
    """rows, rmspe (over y != 0), rmse, mae and correlation of predictions."""
    yc, pc = F.col(y), F.col(p)
    pct = F.when(yc != 0, (yc - pc) / yc)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(pct * pct)).alias("rmspe"),
        F.sqrt(F.avg((yc - pc) * (yc - pc))).alias("rmse"),
        F.avg(F.abs(yc - pc)).alias("mae"),
        pearson(yc, pc).alias("correlation"), *extra)


def mae(df: DataFrame, y: str, p: str) -> float | None:
    return df.agg(F.avg(F.abs(F.col(y) - F.col(p)))).first()[0]


def multiclass_log_loss(prob_true: Column) -> Column:
    """Aggregate: mean of -ln(max(p_true, 1e-15))."""
    return -F.avg(F.log(F.greatest(prob_true, F.lit(EPS))))


def qwk_from_sums(n: Column, sa: Column, sb: Column, saa: Column, sbb: Column, sd2: Column) -> Column:
    """Quadratic weighted kappa from one-pass sums:
    1 - sum((a-b)^2) / (sum(a^2) + sum(b^2) - 2 sum(a) sum(b) / n)."""
    expected = saa + sbb - 2.0 * sa * sb / n
    return F.when(expected != 0, 1.0 - sd2 / expected)


def quadratic_weighted_kappa(df: DataFrame, actual: str, pred: str, group: Sequence[str] = ()) -> DataFrame:
    a, b = F.col(actual).cast("double"), F.col(pred).cast("double")
    return df.groupBy(*group).agg(qwk_from_sums(
        F.count(F.lit(1)), F.sum(a), F.sum(b), F.sum(a * a), F.sum(b * b),
        F.sum((a - b) * (a - b))).alias("kappa"))


def confusion_matrix(df: DataFrame, pred: str, actual: str) -> DataFrame:
    return (df.groupBy(F.col(pred).cast("int").alias("predicted"),
                       F.col(actual).cast("int").alias("actual"))
            .agg(F.count(F.lit(1)).alias("applicants")))


def classification_summary(df: DataFrame, pred: str, actual: str, classes: Sequence[int]) -> DataFrame:
    """accuracy and kappa (class 0), then sensitivity, specificity and precision
    per class, from one aggregation over the confusion counts."""
    cm = confusion_matrix(df, pred, actual)
    p, a, c = F.col("predicted"), F.col("actual"), F.col("applicants")
    aggs = [F.sum(c).alias("n"), F.sum(F.when(p == a, c).otherwise(0)).alias("hit"),
            F.sum(a * c).alias("sa"), F.sum(p * c).alias("sb"), F.sum(a * a * c).alias("saa"),
            F.sum(p * p * c).alias("sbb"), F.sum((a - p) * (a - p) * c).alias("sd2")]
    for k in classes:
        aggs += [F.sum(F.when((p == k) & (a == k), c).otherwise(0)).alias(f"tp{k}"),
                 F.sum(F.when((p != k) & (a == k), c).otherwise(0)).alias(f"fn{k}"),
                 F.sum(F.when((p == k) & (a != k), c).otherwise(0)).alias(f"fp{k}"),
                 F.sum(F.when((p != k) & (a != k), c).otherwise(0)).alias(f"tn{k}")]
    s = cm.agg(*aggs)
    n = F.col("n").cast("double")

    def ratio(num, den):
        return F.when(F.col(den) + F.col(num) > 0, F.col(num) / (F.col(den) + F.col(num)))

    rows = [F.struct(F.lit("accuracy").alias("metric"), F.lit(0).alias("class"),
                     F.when(n > 0, F.col("hit") / n).alias("value")),
            F.struct(F.lit("kappa").alias("metric"), F.lit(0).alias("class"),
                     qwk_from_sums(n, F.col("sa"), F.col("sb"), F.col("saa"), F.col("sbb"),
                                   F.col("sd2")).alias("value"))]
    for k in classes:
        rows += [F.struct(F.lit("sensitivity").alias("metric"), F.lit(k).alias("class"),
                          ratio(f"tp{k}", f"fn{k}").alias("value")),
                 F.struct(F.lit("specificity").alias("metric"), F.lit(k).alias("class"),
                          ratio(f"tn{k}", f"fp{k}").alias("value")),
                 F.struct(F.lit("precision").alias("metric"), F.lit(k).alias("class"),
                          ratio(f"tp{k}", f"fp{k}").alias("value"))]
    return s.select(F.inline(F.array(*rows))).select(
        "metric", F.col("class").cast("int"), F.col("value").cast("double"))


def prefix_sums(df: DataFrame, strata: Sequence[str], order_col: str, cols: Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Running sums of ``cols`` in ``order_col`` order within each stratum,
    exclusive (``<col>_before``) and inclusive (``<col>_upto``) of the row.

    Rows are range-partitioned on (strata, order); each range sums its own rows
    and a small table of per-range totals supplies the offsets, so no single
    task sees a whole stratum.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    strata = list(strata)
    ranged = (df.repartitionByRange(n, *strata, order_col)
              .withColumn("_part", F.spark_partition_id()).cache())
    totals = ranged.groupBy(*strata, "_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    wt = (Window.partitionBy(*strata) if strata else Window.partitionBy()).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*strata, "_part", *[F.coalesce(F.sum(f"_t_{c}").over(wt), F.lit(0))
                                                .alias(f"_o_{c}") for c in cols])
    w = Window.partitionBy(*strata, "_part").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), [*strata, "_part"])
    for c in cols:
        out = out.withColumn(f"{c}_upto", F.col(f"_o_{c}") + F.sum(c).over(w))
        out = out.withColumn(f"{c}_before", F.col(f"{c}_upto") - F.col(c))
    return out.drop("_part", *[f"_o_{c}" for c in cols])


def auc_by_group(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Exact ROC AUC per group with half credit for tied scores.

    Rows are first combined per distinct score (positives, negatives), then
    running negative counts below each score come from :func:`prefix_sums`.
    """
    g = list(group)
    by_score = (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
                .groupBy(*g, F.col(score).cast("double").alias("_s"))
                .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
                     F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg")))
    cum = prefix_sums(by_score, g, "_s", ["neg"])
    credit = F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))
    agg = cum.groupBy(*g).agg(F.sum(F.col("pos") + F.col("neg")).alias("rows"),
                              F.sum("pos").alias("positives"), F.sum("neg").alias("_neg"),
                              F.sum(credit).alias("_credit"))
    return agg.select(*g, F.col("rows").cast("long"), F.col("positives").cast("long"),
                      F.when((F.col("positives") > 0) & (F.col("_neg") > 0),
                             F.col("_credit") / (F.col("positives") * F.col("_neg")))
                      .alias("auc"))


def auc(df: DataFrame, score: str, label: str) -> float | None:
    res = auc_by_group(df.withColumn("_g", F.lit(1)), ["_g"], score, label).first()
    return None if res is None else res["auc"]


@dataclass
class Metric:
    """A named aggregate over (label, prediction) columns with a direction.

    A metric that is not a plain aggregate (such as exact AUC) sets
    ``frame_fn(df, label, prediction, group) -> DataFrame`` returning one row
    per group with a column named after the metric."""

    name: str
    aggregate: Callable[[Column, Column], Column] | None
    larger_is_better: bool = False
    frame_fn: Callable | None = None

    def evaluate(self, df: DataFrame, label: str, prediction: str) -> float | None:
        return df.agg(self.aggregate(F.col(label), F.col(prediction))).first()[0]

    def better(self, a: float | None, b: float | None) -> bool:
        """True when ``a`` is strictly better than ``b``."""
        if a is None:
            return False
        if b is None:
            return True
        return a > b if self.larger_is_better else a < b


MAE = Metric("mae", lambda y, p: F.avg(F.abs(y - p)))
RMSE = Metric("rmse", lambda y, p: F.sqrt(F.avg((y - p) * (y - p))))
RMSPE = Metric("rmspe", lambda y, p: F.sqrt(F.avg(F.pow(F.when(y != 0, (y - p) / y), 2))))


def _auc_frame(df: DataFrame, label: str, prediction: str, group: Sequence[str]) -> DataFrame:
    return auc_by_group(df, list(group), prediction, label).withColumnRenamed("auc", "auc")


AUC = Metric("auc", None, True, _auc_frame)
