"""Ordering operators: global line numbers, top-k classes, last-wins dedupe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order_cols: Sequence[str], out_col: str = "line",
                      partitions: int | None = None) -> DataFrame:
    """1-based position of every row in the total order ``order_cols`` (a key).

    Avoids a window over the whole table (one task): rows are range-partitioned
    on the key, numbered inside each range, and shifted by the row counts of the
    ranges before them.  Only one count per range reaches the driver.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.cache()
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(*order_cols)
    return (ranged.join(F.broadcast(off_df), "_part")
            .withColumn(out_col, F.col("_offset") + F.row_number().over(w))
            .drop("_part", "_offset"))


def top_k_classes(prob: Column, k: int, higher_index_first_on_ties: bool = True) -> Column:
    """The ``k`` most probable classes of a probability array, as an array of
    structs ``(p, idx)`` with 0-based class index, most probable first.

    Equal probabilities rank the higher class index first.  Row-local: no
    shuffle.
    """
    pairs = F.transform(prob, lambda p, i: F.struct(p.alias("p"), i.alias("idx")))
    ordered = F.sort_array(pairs, asc=False) if higher_index_first_on_ties else F.array_sort(
        pairs, lambda a, b: F.when(a["p"] > b["p"], -1).when(a["p"] < b["p"], 1)
        .otherwise(a["idx"] - b["idx"]))
    return F.slice(ordered, 1, k)


def dedupe_last_wins(df: DataFrame, key_cols: Sequence[str], seq_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``seq_col`` (partial aggregation
    with ``max_by`` instead of a window, so a hot key is combined map-side)."""
    others = [c for c in df.columns if c not in key_cols]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*key_cols)
            .agg(F.max_by(packed, F.col(seq_col)).alias("_row"))
            .select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in others]))
