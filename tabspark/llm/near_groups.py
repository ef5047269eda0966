"""Groups of near copies: candidates from hashed keys, exact links, components.

Rows that share a key are candidates, and short bit codes tell which of them may
be near.  All rows of a key are compared by them.  What hangs together then forms a
small group, in which all pairs are compared exactly.  A large group is cut into
blocks, and each pair of blocks is a group of its own, so no task gets all of it and
no list of pairs is written.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.session import cut_lineage

#: Rows and bytes that one block of a group holds, about.
BLOCK_ROWS, BLOCK_BYTES = 1_000, 12_000_000
#: Rows of one key whose codes are compared at a time, and rows of many keys that share a task call, about.
KEY_ROWS, CALL_ROWS = 4_000, 100_000


def joined_codes(key: np.ndarray, code: np.ndarray, most_bits: int) -> np.ndarray:
    """First row within reach of each row over rows of its key whose codes differ in
    at most ``most_bits`` bits.  Rows are sorted by ``key``."""
    at = np.arange(len(key))
    root, rest, step = at.copy(), np.searchsorted(key, key, side="right") - at - 1, 0
    while len(at := at[rest[at] > step]):
        step += 1
        a = at[root[at] != root[at + step]]
        a = a[np.bitwise_count(code[a] ^ code[a + step]).sum(1) <= most_bits]
        b = a + step
        while len(a):
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root != root[root]).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    return root


def all_candidate_links(rows: DataFrame, most_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all rows of a key whose codes are near.

    ``rows`` has a unique ``id``, a ``code`` (array of long) and its ``keys``
    (array of long).  Every pair of a key is compared, since the rows of a key need
    not be near its first one.  Rows that hang together get one link each, not one for each pair.  A large
    key is cut into blocks, and each two blocks are compared by a task call.
    """
    bins = max(1, ceil((rows.agg(F.sum(F.size("keys"))).first()[0] or 0) / CALL_ROWS))
    keyed = rows.select("id", "code", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        "key", F.ceil(F.col("n") / KEY_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != block)
    dealt = keyed.join(sizes, "key").withColumn("other", F.explode(F.when(F.col("blocks") > 1, others).otherwise(
        F.array(F.lit(-1)))))
    dealt = dealt.select("id", "code", "key", F.when(F.col("other") < 0, F.pmod(F.xxhash64("key"), F.lit(bins)))
                         .otherwise(F.col("key")).alias("of"), F.least(block, "other").alias("low"),
                         F.greatest(block, "other").alias("high"))

    def run(pdf):
        pdf = pdf.sort_values(["key", "id"])
        ids = pdf["id"].to_numpy()
        root = joined_codes(pdf["key"].to_numpy(), np.stack(pdf["code"]).view(np.uint64), most_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return dealt.groupBy("of", "low", "high").applyInPandas(run, "a long, b long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """The smallest id (``group``) that each ``id`` reaches over links (``a``, ``b``).

    Every round points the larger neighbours of each id, then the id itself with
    its smaller ones, at the smallest of them, until nothing moves.  Minima are
    combined before the shuffle, so ids with very many links do no harm.
    """
    def state(pairs):
        row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    last = state(pairs)
    while last[0]:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), "least"), F.struct("a", "least"))).alias("x"))
        pairs = cut_lineage(small.select("x.a", F.col("x.least").alias("b")).where("a <> b").distinct())
        now = state(pairs)
        if now == last:
            break
        last = now
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("group")).unionAll(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())


def link_groups(rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]) -> DataFrame:
    """Compare all pairs inside each ``group`` exactly.

    ``rows`` has a unique ``id``, ``group``, ``copies`` (rows that it stands for),
    ``bytes`` and what ``compare`` needs to give a matrix of booleans for two
    frames.  Returns ``id``, ``n_links`` (copies linked to it) and ``root``, an
    id that it is linked to directly or not, once for each pair of blocks.
    """
    sizes = rows.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("bytes") / BLOCK_BYTES), F.lit(1)).cast("int").alias("_blocks"))
    bins = F.lit(max(1, ceil(rows.count() / BLOCK_ROWS)))
    block = F.pmod(F.xxhash64("id"), "_blocks").cast("int")
    dealt = rows.join(sizes, "group").withColumn("_block", block).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    alone = F.col("_blocks") == 1  # small groups share a task call
    dealt = dealt.select("*", F.when(alone, F.pmod(F.xxhash64("group"), bins)).otherwise(F.col("group")).alias("_of"),
                         F.when(alone, -1).otherwise(F.least("_block", "_other")).alias("_low"),
                         F.greatest("_block", "_other").alias("_high"))

    def run(key, pdf):
        out = []
        for _, group in pdf.groupby("group") if key[1] < 0 else [(0, pdf)]:
            if key[1] < 0 or key[1] == key[2]:
                left = right = group
            else:
                left, right = group[group["_block"] == key[1]], group[group["_block"] == key[2]]
            if len(left) and len(right) and (len(left) > 1 or left is not right):
                out.append(_links(left, right, compare))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "n_links": [], "root": []}).astype("int64")

    return dealt.groupBy("_of", "_low", "_high").applyInPandas(run, "id long, n_links long, root long")


def _links(left: pd.DataFrame, right: pd.DataFrame, compare) -> pd.DataFrame:
    linked = compare(left, right)
    a, b = left["id"].to_numpy(), right["id"].to_numpy()
    linked &= a[:, None] != b
    root_a, root_b, none = a.copy(), b.copy(), np.iinfo(np.int64).max
    while True:  # smallest id within reach
        new_b = np.minimum(root_b, np.where(linked, root_a[:, None], none).min(0))
        new_a = np.minimum(root_a, np.where(linked, new_b, none).min(1))
        if left is right:
            new_a = new_b = np.minimum(new_a, new_b)
        if (new_a == root_a).all() and (new_b == root_b).all():
            break
        root_a, root_b = new_a, new_b
    parts = [pd.DataFrame({"id": a, "n_links": linked @ right["copies"].to_numpy(), "root": root_a})]
    if left is not right:
        parts.append(pd.DataFrame({"id": b, "n_links": left["copies"].to_numpy() @ linked, "root": root_b}))
    found = pd.concat(parts)
    return found[found["n_links"] > 0]


def linked_components(rows: DataFrame, links: DataFrame, compare) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of every row with an exact link.

    ``links`` are candidates between the ids of ``rows``.
    """
    groups = connect(links)
    found = cut_lineage(link_groups(rows.join(groups, "id"), compare))
    components = connect(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(components, "id").select("id", "n_links", F.col("group").alias("component"))
