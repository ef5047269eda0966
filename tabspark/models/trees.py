"""Regression trees as data: fit with MLlib, keep as nested dicts, score as
Spark column expressions.

A fitted ``DecisionTreeRegressionModel`` is read once from its debug string
into ``{"f": feature, "t": threshold, "l": left, "r": right}`` / ``{"v": value}``
nodes.  Scoring then compiles the tree into one nested ``CASE WHEN`` over the
feature array, so it runs inside whole-stage codegen with no Python and no
model broadcast, and the structure saves to JSON.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IF = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_PRED = re.compile(r"Predict: (\S+)")


def parse_debug_string(text: str) -> dict:
    """Tree structure from ``model.toDebugString`` (continuous splits only)."""
    lines = [ln.strip() for ln in text.splitlines()[1:] if ln.strip()]
    pos = 0

    def node() -> dict:
        nonlocal pos
        line = lines[pos]
        pos += 1
        m = _PRED.match(line)
        if m:
            return {"v": float(m.group(1))}
        m = _IF.match(line)
        if not m:
            raise ValueError(f"unsupported tree line: {line}")
        left = node()
        if not lines[pos].startswith("Else"):
            raise ValueError("malformed tree text")
        pos += 1
        right = node()
        return {"f": int(m.group(1)), "t": float(m.group(2)), "l": left, "r": right}

    return node()


def tree_expr(tree: dict, x: Column) -> Column:
    """Nested CASE WHEN over ``x`` (an array<double> of features)."""
    if "v" in tree:
        return F.lit(float(tree["v"]))
    return F.when(x[tree["f"]] <= F.lit(float(tree["t"])), tree_expr(tree["l"], x)).otherwise(
        tree_expr(tree["r"], x))


def trees_sum_expr(trees: Sequence[dict], x: Column, scale: float = 1.0) -> Column:
    if not trees:
        return F.lit(0.0)
    total = tree_expr(trees[0], x)
    for t in trees[1:]:
        total = total + tree_expr(t, x)
    return total * F.lit(float(scale))


def feature_array(columns: Sequence[str], fill: float = 0.0) -> Column:
    """array<double> of the named feature columns with NULL and NaN replaced."""
    vals = []
    for c in columns:
        v = F.col(c).cast("double")
        vals.append(F.when(v.isNull() | F.isnan(v), F.lit(fill)).otherwise(v))
    return F.array(*vals)


def with_vector(df: DataFrame, array_col: str = "_x", vector_col: str = "_vec") -> DataFrame:
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def tree_depth(tree: dict) -> int:
    if "v" in tree:
        return 0
    return 1 + max(tree_depth(tree["l"]), tree_depth(tree["r"]))
