"""Vectorised routing of rows through many trees inside Spark tasks.

Trees are flattened to heap-numbered arrays (node 1 is the root, children of
n are 2n and 2n+1): ``feat`` (-1 at a leaf), ``thr`` and ``val``.  A batch of
rows is routed level by level with numpy gathers, so an ensemble of hundreds
of trees scores an Arrow batch in a few array operations; Spark partitions and
schedules the batches (``mapInPandas``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _ship_by_value() -> None:
    """Functions of this module run inside tasks; pickle them by value so
    executors need numpy and pandas but not this package."""
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tree_depth(tree: dict) -> int:
    if "v" in tree:
        return 0
    return 1 + max(tree_depth(tree["l"]), tree_depth(tree["r"]))


def flatten(trees: Sequence[dict]) -> dict:
    """Stack trees into arrays of shape (n_trees, 2**(depth+1))."""
    depth = max((tree_depth(t) for t in trees), default=0)
    size = 2 ** (depth + 1)
    feat = np.full((len(trees), size), -1, dtype=np.int32)
    thr = np.zeros((len(trees), size), dtype=np.float64)
    val = np.zeros((len(trees), size), dtype=np.float64)

    def fill(i, node, t):
        if "v" in t:
            val[i, node] = t["v"]
            return
        feat[i, node] = t["f"]
        thr[i, node] = t["t"]
        fill(i, 2 * node, t["l"])
        fill(i, 2 * node + 1, t["r"])

    for i, t in enumerate(trees):
        fill(i, 1, t)
    return {"feat": feat, "thr": thr, "val": val, "depth": depth}


def as_dict(flat: dict, tree: int, node: int = 1) -> dict:
    """One of the stacked trees as nested nodes."""
    by = int(flat["feat"][tree, node])
    if by < 0:
        return {"v": float(flat["val"][tree, node])}
    return {"f": by, "t": float(flat["thr"][tree, node]), "l": as_dict(flat, tree, 2 * node),
            "r": as_dict(flat, tree, 2 * node + 1)}


def first_trees(flat: dict, count: int) -> dict:
    return flat | {name: flat[name][:count] for name in ("feat", "thr", "val")}


def route_values(x: np.ndarray, flat: dict, tree_index: np.ndarray) -> np.ndarray:
    """Leaf value of row r in tree ``tree_index[r]`` (x: rows x features)."""
    n = x.shape[0]
    node = np.ones(n, dtype=np.int64)
    rows = np.arange(n)
    feat, thr = flat["feat"], flat["thr"]
    for _ in range(flat["depth"]):
        f = feat[tree_index, node]
        inner = f >= 0
        if not inner.any():
            break
        fx = x[rows, np.where(inner, f, 0)]
        left = fx <= thr[tree_index, node]
        child = np.where(left, 2 * node, 2 * node + 1)
        node = np.where(inner, child, node)
    return flat["val"][tree_index, node]


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()]) \
        if len(series) else np.zeros((0, 0))


def add_tree_values(df: DataFrame, x_col: str, select_col: str | None, table: list[list[dict]],
                    out_cols: Sequence[str], scale: float = 1.0, add_to: bool = True) -> DataFrame:
    """For each output column j, add ``scale * tree(x)`` where the tree is
    ``table[g][j]`` for the row's group g = ``select_col`` (or 0 when None).

    A group with no tree (an empty list) adds 0.  With ``add_to`` the columns
    must exist and are incremented; otherwise they are created.
    """
    groups = len(table)
    width = len(out_cols)
    flat_trees, index = [], np.full((max(groups, 1), width), -1, dtype=np.int64)
    for g, row in enumerate(table):
        for j, t in enumerate(row):
            if t is not None:
                index[g, j] = len(flat_trees)
                flat_trees.append(t)
    flat = flatten(flat_trees) if flat_trees else None
    fields = list(df.schema.fields)
    if not add_to:
        fields += [T.StructField(c, T.DoubleType()) for c in out_cols]
    schema = T.StructType(fields)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{c: pd.Series(dtype="float64") for c in out_cols if not add_to})
                continue
            x = _stack(pdf[x_col])
            grp = (pdf[select_col].to_numpy().astype(np.int64) if select_col
                   else np.zeros(len(pdf), dtype=np.int64))
            out = {}
            for j, c in enumerate(out_cols):
                ti = index[np.clip(grp, 0, index.shape[0] - 1), j]
                vals = np.zeros(len(pdf))
                if flat is not None:
                    ok = ti >= 0
                    if ok.any():
                        vals[ok] = route_values(x[ok], flat, ti[ok])
                base = pdf[c].to_numpy(dtype=np.float64) if add_to else 0.0
                out[c] = base + scale * vals
            yield pdf.assign(**out)

    return df.mapInPandas(run, schema)


def ensemble_margins(df: DataFrame, x_col: str, forests: Sequence[dict], base: Sequence[float],
                     eta: float, out_cols: Sequence[str]) -> DataFrame:
    """Margins ``base[c] + eta * sum_r tree_r(x)`` over the stacked trees ``forests[c]`` of every class c."""
    schema = T.StructType(list(df.schema.fields) + [T.StructField(c, T.DoubleType()) for c in out_cols])

    def run(batches):
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                yield pdf.assign(**{c: pd.Series(dtype="float64") for c in out_cols})
                continue
            x = _stack(pdf[x_col])
            out = {}
            for c, name in enumerate(out_cols):
                m = np.full(n, float(base[c]))
                flat = forests[c]
                for t in range(len(flat["feat"])):
                    m += eta * route_values(x, flat, np.full(n, t, dtype=np.int64))
                out[name] = m
            yield pdf.assign(**out)

    return df.mapInPandas(run, schema)


_ship_by_value()
