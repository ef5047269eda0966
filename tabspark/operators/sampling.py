"""Reproducible splits, folds and samples driven by a seeded key hash.

Every choice depends only on the seed and the row key, never on partitioning
or row order.  Exact per-stratum counts need each row's rank inside its
stratum; a plain window would put a whole stratum (a quartile bin holds a
quarter of the table) into one task.  :func:`rank_within` instead ranks inside
``(stratum, hash bucket)`` pieces and adds offsets from a small count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.functions.keys import seeded_hash


def rank_within(df: DataFrame, strata: Sequence[str], seed: int | str, key_cols: Sequence[str],
                buckets: int = 64, rank_col: str = "_rank", size_col: str = "_size",
                hash_col: str | None = None) -> DataFrame:
    """Add the 1-based rank of each row inside its stratum, ordered by
    ``seeded_hash(seed, keys)`` then the keys, and the stratum size.

    The top bits of the hash pick one of ``buckets`` pieces, so ordering by
    (piece, hash) equals ordering by hash and a hot stratum is ranked by
    ``buckets`` tasks.  The per-piece count table has at most
    ``strata x buckets`` rows.
    """
    strata = list(strata)
    bits = max(1, (buckets - 1).bit_length())
    h = seeded_hash(seed, *key_cols)
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 60 - bits))
    counts = tagged.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wc = Window.partitionBy(*strata).orderBy("_b") if strata else Window.orderBy("_b")
    offsets = counts.select(
        *strata, "_b",
        (F.sum("_c").over(wc.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*strata) if strata else Window.partitionBy())
        .alias(size_col))
    w = Window.partitionBy(*strata, "_b").orderBy("_h", *key_cols)
    out = (tagged.join(offsets, [*strata, "_b"])
           .withColumn(rank_col, F.coalesce(F.col("_off"), F.lit(0)) + F.row_number().over(w))
           .drop("_b", "_off"))
    out = out.withColumnRenamed("_h", hash_col) if hash_col else out.drop("_h")
    return out


def split_exact(df: DataFrame, strata: Sequence[str], seed: int | str, key_cols: Sequence[str],
                train_count: Column, part_col: str = "part",
                labels: tuple[str, str] = ("train", "holdout")) -> DataFrame:
    """Mark the first ``train_count`` rows (by hash) of each stratum as train.

    ``train_count`` is an expression of the stratum size column ``_size``.
    """
    ranked = rank_within(df, strata, seed, key_cols)
    return (ranked.withColumn(part_col, F.when(F.col("_rank") <= train_count, labels[0])
                              .otherwise(labels[1]))
            .drop("_rank", "_size"))


def split_stratified(df: DataFrame, strata: Sequence[str], p: float, seed: int | str,
                     key_cols: Sequence[str], part_col: str = "part") -> DataFrame:
    """``round(p * n)`` rows of every stratum (halves to even) go to train."""
    count = F.bround(F.col("_size") * F.lit(p), 0)
    return split_exact(df, strata, seed, key_cols, count, part_col)


def quantile_bins(df: DataFrame, value_col: str, probs: Sequence[float] = (0.25, 0.5, 0.75),
                  bin_col: str = "bin") -> DataFrame:
    """Bin a numeric column at its quantiles (linear interpolation); bins are
    closed on the right, the first also holds the minimum, and repeated cut
    points are merged.  Bins are numbered 1.. in ascending order.

    The cut points are one small aggregate; each row is binned by comparing
    with them, so nothing is shuffled.
    """
    cuts = df.agg(F.percentile(F.col(value_col).cast("double"), list(probs)).alias("_cuts"))
    distinct = F.array_distinct(F.array_sort(F.col("_cuts")))
    x = F.col(value_col).cast("double")
    above = F.size(F.filter(F.col("_cuts_d"), lambda c: x > c))
    return (df.crossJoin(F.broadcast(cuts.select(distinct.alias("_cuts_d"))))
            .withColumn(bin_col, (above + 1).cast("int"))
            .drop("_cuts_d"))


def split_quantile_stratified(df: DataFrame, value_col: str, p: float, seed: int | str,
                              key_cols: Sequence[str], part_col: str = "part",
                              bin_col: str = "bin") -> DataFrame:
    """In each quartile bin of ``value_col`` exactly ``ceil(p * bin size)`` rows
    go to train.  The ceiling is taken in decimal so ``0.7 * 59381`` is not
    pushed up by binary rounding."""
    binned = quantile_bins(df, value_col, bin_col=bin_col)
    p_dec = F.lit(str(p)).cast("decimal(20,10)")
    count = F.ceil(F.col("_size").cast("decimal(20,0)") * p_dec)
    return split_exact(binned, [bin_col], seed, key_cols, count, part_col)


def sample_n(df: DataFrame, n: int, seed: int | str, key_cols: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by key hash."""
    ranked = rank_within(df, [], seed, key_cols)
    return ranked.where(F.col("_rank") <= n).drop("_rank", "_size")


def kfold_assign(df: DataFrame, k: int, seed: int | str, key_cols: Sequence[str],
                 strata: Sequence[str] = (), fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 for every row; sizes differ by at most one within a stratum."""
    ranked = rank_within(df, strata, seed, key_cols)
    return (ranked.withColumn(fold_col, ((F.col("_rank") - 1) % k).cast("int"))
            .drop("_rank", "_size"))


def repeated_kfold(df: DataFrame, k: int, repeats: int, seed: int | str, key_cols: Sequence[str],
                   strata: Sequence[str] = (), repeat_col: str = "repeat",
                   fold_col: str = "fold") -> DataFrame:
    """``repeats`` independent fold assignments, stratified by ``strata``.

    Each repeat hashes with its own seed ``seed:repeat``.
    """
    rep = df.withColumn(repeat_col, F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    ranked = rank_within(rep, [repeat_col, *strata], seed, [repeat_col, *key_cols])
    return (ranked.withColumn(fold_col, ((F.col("_rank") - 1) % k).cast("int"))
            .drop("_rank", "_size"))


def hash_fraction_split(df: DataFrame, fraction: float, seed: int | str, key_cols: Sequence[str],
                        strata: Sequence[str] = (), part_col: str = "part",
                        labels: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Exact ``round(fraction * n)`` rows per stratum get ``labels[0]``."""
    count = F.bround(F.col("_size") * F.lit(fraction), 0)
    return split_exact(df, strata, seed, key_cols, count, part_col, labels)
