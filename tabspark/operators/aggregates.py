"""Aggregations: exact and approximate medians, moments, Box-Cox, level profiles.

Exact medians are selected by counting, not by sorting.  Values are counted by
their leading digits, the range that holds the middle is divided and counted
again, and only the distinct values left in the last range are ordered.  Counts
combine before each shuffle, so neither a large group nor a value that most rows
share is gathered into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    name_col: str = "column", value_col: str = "value",
                    extra: dict[str, Sequence] | None = None) -> DataFrame:
    """Wide to long: one row per key and column, with the column's name.

    ``extra`` adds a constant per column (for example a horizon number).
    """
    structs = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias(name_col)]
        for ename, evals in (extra or {}).items():
            fields.append(F.lit(evals[i]).alias(ename))
        fields.append(F.col(c).cast("double").alias(value_col))
        structs.append(F.struct(*fields))
    return df.select(*keys, F.inline(F.array(*structs)))


#: Parts that the range of the middle value is divided into.
MEDIAN_PARTS = 65_536


def _magnitude(v: Column) -> Column:
    """A whole number that never falls as ``v`` rises: its sign and 64 steps per power of e."""
    steps = F.least(F.floor((F.log(F.abs(v)) + 746) * 64).cast("double"), F.lit(200_000.0))
    return F.when(F.isnan(v), 300_000.0).when(v == 0, 0.0).otherwise(F.signum(v) * steps).cast("int")


def _holding_middle(counted: DataFrame, within: Sequence[str], by: str) -> DataFrame:
    """Of the counted ranges, those that hold a middle rank; ``_before`` becomes the
    number of values in front of each."""
    running = F.sum("_c").over(Window.partitionBy(*within).orderBy(by))
    return (counted.withColumn("_before", F.col("_before") + running - F.col("_c"))
            .where((F.col("_before") < F.col("_k2")) & (F.col("_before") + F.col("_c") >= F.col("_k1"))))


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group, NULLs skipped.

    Returns one row per group present in ``df`` (NULL is a group, too) with ``n``
    (non-NULL count) and the median: the middle value, or the mean of the two middle
    values for an even count; NULL when ``n`` is 0.  NaN counts as the greatest value.
    """
    if not group_cols:
        raise ValueError("exact_median needs at least one group column; see median_of")
    v = F.col("_v")
    rows = df.select(F.struct(*group_cols).alias("_g"), F.col(value_col).cast("double").alias("_v"))
    rows = rows.withColumn("_m", _magnitude(v))
    spans = [F.count(v).alias("_c"), F.min(v).alias("_lo"), F.max(v).alias("_hi")]
    counted = rows.groupBy("_g", "_m").agg(*spans)
    total = F.sum("_c").over(Window.partitionBy("_g"))
    counted = counted.select("*", F.lit(0).cast("long").alias("_before"), F.floor((total + 1) / 2).alias("_k1"),
                             (F.floor(total / 2) + 1).alias("_k2"))
    middle = _holding_middle(counted.where("_m IS NOT NULL"), ["_g"], "_m")

    ranks = ["_before", "_k1", "_k2"]
    part = F.when(F.col("_hi") > F.col("_lo"),
                  F.floor((v - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * MEDIAN_PARTS)).otherwise(0)
    divided = rows.join(middle.drop("_c"), ["_g", "_m"]).withColumn("_part", part)
    kept = [F.first(c).alias(c) for c in ranks]
    parts = divided.groupBy("_g", "_m", "_part").agg(F.count(v).alias("_c"), *kept)
    parts = _holding_middle(parts, ["_g", "_m"], "_part").drop("_c")
    values = (divided.drop(*ranks).join(parts, ["_g", "_m", "_part"])
              .groupBy("_g", "_m", "_part", "_v").agg(F.count(v).alias("_c"), *kept))
    values = _holding_middle(values, ["_g", "_m", "_part"], "_v")
    # One value may hold both middle ranks; the smallest and greatest left are the two in any case.
    medians = values.groupBy("_g").agg((F.min("_v") / 2 + F.max("_v") / 2).alias("_half"),
                                       ((F.min("_v") + F.max("_v")) / 2).alias("_whole"))
    median = F.when(F.abs("_whole") == float("inf"), F.col("_half")).otherwise(F.col("_whole"))
    sizes = counted.groupBy("_g").agg(F.sum("_c").alias("n"))
    return sizes.join(medians, "_g", "left").select(*[F.col("_g")[c].alias(c) for c in group_cols], "n",
                                                    median.alias(out_col))


def median_of(df: DataFrame, value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median over the whole frame, as a one-row DataFrame (n, median)."""
    one = df.select(F.lit(1).alias("_all"), F.col(value_col))
    res = exact_median(one, ["_all"], value_col, out_col)
    full = df.sparkSession.range(1).select(F.lit(1).alias("_all"))
    return (full.join(res, "_all", "left")
            .select(F.coalesce(F.col("n"), F.lit(0)).alias("n"), F.col(out_col)))


def approx_quantile(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], rel_error: float = 0.001) -> DataFrame:
    """Quantile estimates with rank error at most ``rel_error * n`` per group.

    Returns one row per group and probability: ``prob``, exact ``n`` and the
    ``estimate`` (a value of the group).
    """
    accuracy = int(max(1.0, 1.0 / rel_error))
    agg = (df.groupBy(*group_cols)
           .agg(F.count(value_col).alias("n"),
                F.percentile_approx(value_col, list(probs), accuracy).alias("_q")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"),
                         F.col("_q").alias("estimate"))
    return (agg.select(*group_cols, "n", F.inline(pairs))
            .withColumn("estimate", F.when(F.col("n") > 0, F.col("estimate"))))


def skewness_sample_sd(col: str) -> Column:
    """Third central moment over the cubed *sample* standard deviation."""
    n = F.count(col)
    return F.when(n > 2, F.skewness(col) * F.pow((n - 1) / n, 1.5))


BOXCOX_GRID = [round(k / 10.0, 1) for k in range(-20, 21)]


def boxcox_expr(x: Column, lam: float) -> Column:
    if lam == 0.0:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - 1.0) / lam


def boxcox_expr_col(x: Column, lam: Column) -> Column:
    """Box-Cox with a per-row power column; ln x at 0."""
    return F.when(lam == 0.0, F.log(x)).otherwise((F.pow(x, lam) - 1.0) / lam)


def continuous_profile(df: DataFrame, columns: Sequence[str], threshold: float = 0.25,
                       grid: Sequence[float] = tuple(BOXCOX_GRID)) -> DataFrame:
    """Skewness, maximum-likelihood Box-Cox power, de-skew flag and the mean and
    sample deviation after the transform, one row per column.

    Two aggregation passes over the long form; only a bounded table of moments
    (columns x grid) reaches the driver to pick each power.
    """
    spark = df.sparkSession
    long = unpivot_columns(df, [], columns).where(F.col("value").isNotNull())
    x = F.col("value")
    pos = F.when(x > 0, x)
    aggs = [F.count(x).alias("n"), skewness_sample_sd("value").alias("skewness"),
            F.min(x).alias("mn"), F.max(x).alias("mx"), F.sum(F.log(pos)).alias("sum_ln"),
            F.avg(x).alias("mean_raw"), F.stddev_samp(x).alias("sd_raw")]
    for i, lam in enumerate(grid):
        y = boxcox_expr(pos, lam)
        aggs += [F.var_pop(y).alias(f"v{i}"), F.avg(y).alias(f"a{i}"),
                 F.stddev_samp(y).alias(f"s{i}")]
    first = long.groupBy("column").agg(*aggs)
    bounds = first.select("column", "mn", "mx")
    between = (long.join(F.broadcast(bounds), "column")
               .groupBy("column")
               .agg(F.count_if((x > F.col("mn")) & (x < F.col("mx"))).alias("inner")))
    rows = {r["column"]: r.asDict() for r in first.join(between, "column", "left").collect()}
    out = []
    for c in columns:
        r = rows.get(c)
        if r is None:
            out.append((c, 0, None, None, False, None, None))
            continue
        n = r["n"]
        lam_best, best = None, None
        if r["mn"] is not None and r["mn"] > 0 and (r["inner"] or 0) > 0:
            for i, lam in enumerate(grid):
                var = r[f"v{i}"]
                if var is None or var <= 0:
                    continue
                ll = -n / 2.0 * math.log(var) + (lam - 1.0) * r["sum_ln"]
                if best is None or ll > best + 1e-12 * max(1.0, abs(best)):
                    best, lam_best = ll, lam
        skew = r["skewness"]
        deskew = bool(skew is not None and skew > threshold and lam_best is not None)
        if deskew:
            i = list(grid).index(lam_best)
            mean_after, sd_after = r[f"a{i}"], r[f"s{i}"]
        else:
            mean_after, sd_after = r["mean_raw"], r["sd_raw"]
        out.append((c, int(n), skew, lam_best, deskew, mean_after, sd_after))
    schema = ("column string, n long, skewness double, lambda double, deskewed boolean, "
              "mean_after double, sd_after double")
    return spark.createDataFrame(out, schema)


def apply_continuous_profile(df: DataFrame, profile_rows: Sequence, keep: Sequence[str]) -> DataFrame:
    """De-skew and standardise the profiled columns with a collected profile."""
    exprs = []
    for r in profile_rows:
        c = r["column"]
        x = F.col(c).cast("double")
        if r["deskewed"]:
            x = F.when(x > 0, boxcox_expr(x, float(r["lambda"])))
        sd = r["sd_after"]
        if sd is None or sd == 0 or r["mean_after"] is None:
            exprs.append(F.lit(None).cast("double").alias(c))
        else:
            exprs.append(((x - F.lit(r["mean_after"])) / F.lit(sd)).alias(c))
    done = {r["column"] for r in profile_rows}
    return df.select(*[c for c in keep if c not in done], *exprs)
