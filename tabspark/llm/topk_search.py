"""Exact top-k search by inner product with cover trees over queries and data.

Both sides are cut into blocks, and every pair of blocks is one task call.  In
it, a tree over the queries meets a tree over the data.  The centres and covering
radii of two nodes bound every score between them; the pair is skipped if the
bound is below the worst kth score so far in the query node.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.sources.tables import load

QUERY_ROWS, DATA_ROWS, LEAF_ROWS = 8_000, 8_000, 256


class Node:
    """Rows of ``points`` within ``radius`` of ``centre``; few enough of them have no children."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.centre = rows, points[rows[0]]
        apart = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius, self.length = apart.max(), np.linalg.norm(self.centre)
        self.children: list[Node] = []
        if len(rows) > LEAF_ROWS and self.radius > 0:
            self.children = [Node(points, part) for part in self._split(points, rows, apart)]

    def _split(self, points, rows, apart):
        """Parts within half the radius of a row each; what is left over is packed into leaves."""
        loose = []
        while len(rows):
            near = apart <= self.radius / 2
            if near.sum() >= LEAF_ROWS // 8:
                yield rows[near]
            else:
                loose.append(rows[near])
            rows = rows[~near]
            if len(loose) > 16:  # the rows lie too far apart for balls of this size
                loose.append(rows)
                break
            if len(rows):
                apart = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
        rest = np.concatenate(loose) if loose else rows
        for at in range(0, len(rest), LEAF_ROWS):
            yield rest[at:at + LEAF_ROWS]


def best_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
    """Scores and ids (queries x k) of the largest inner products, ties to smaller
    ids and a query's own id left out; missing places have the score -inf."""
    scores = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    pairs = [(Node(queries, np.arange(len(queries))), Node(data, np.arange(len(data))))]
    while pairs:
        q, d = pairs.pop()
        bound = q.centre @ d.centre + q.radius * d.length + d.radius * q.length + q.radius * d.radius
        if bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 < scores[q.rows, -1].min():
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            pairs += [(child, d) for child in q.children]
        elif d.children:  # the most promising last, so that it is taken first
            pairs += [(q, child) for child in sorted(d.children, key=lambda c: q.centre @ c.centre)]
        else:
            found = queries[q.rows] @ data[d.rows].T
            found[query_ids[q.rows][:, None] == data_ids[d.rows]] = -np.inf
            both = np.concatenate([scores[q.rows], found], axis=1)
            names = np.concatenate([ids[q.rows], np.broadcast_to(data_ids[d.rows], found.shape)], axis=1)
            order = np.lexsort((names, -both), axis=1)[:, :k]
            scores[q.rows], ids[q.rows] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
    return scores, ids


def top_products(vectors: DataFrame, is_query, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """For each query vector the ``k`` others with the highest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become
    floor(scale * x).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer others gets all.
    Vectors without an id, NULL, or with a NULL or non-finite component take no
    part; of repeated ids the smallest row counts; vectors only meet others of
    their length.  Scores are exact up to 2^53.
    """
    x = F.col("embedding").cast("array<double>")
    whole = (vectors.where("vec_id IS NOT NULL").select("vec_id", x.alias("x")).groupBy("vec_id").agg(F.min("x").alias("x"))
             .where("x IS NOT NULL").where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
             .select("vec_id", F.transform("x", lambda v: F.floor(v * scale).cast("double")).alias("x"),
                     is_query.alias("is_query")))
    size = whole.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    query_blocks, data_blocks = max(1, ceil(size["queries"] / QUERY_ROWS)), max(1, ceil(size["all"] / DATA_ROWS))

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    spread = F.xxhash64("vec_id")
    queries = whole.where("is_query").select("vec_id", "x", F.lit(True).alias("asks"), every(data_blocks).alias("_data"),
                                             F.pmod(spread, F.lit(query_blocks)).cast("int").alias("_query"))
    data = whole.select("vec_id", "x", F.lit(False).alias("asks"), F.pmod(spread, F.lit(data_blocks)).cast("int").alias("_data"),
                        every(query_blocks).alias("_query"))

    def run(pdf):
        asks = pdf["asks"].to_numpy()
        out = {"query_id": [], "vec_id": [], "score": []}
        if asks.any() and not asks.all():
            x, ids = np.stack(pdf["x"]), pdf["vec_id"].to_numpy()
            scores, found = best_products(x[asks], ids[asks], x[~asks], ids[~asks], k)
            i, j = np.nonzero(np.isfinite(scores))
            out = {"query_id": ids[asks][i], "vec_id": found[i, j], "score": scores[i, j].astype(np.int64)}
        return pd.DataFrame(out).astype("int64")

    found = (queries.unionByName(data).groupBy("_query", "_data", F.size("x").alias("_width"))
             .applyInPandas(run, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches among all embeddings for each hundredth one."""
    return top_products(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
