"""Categorical encoders fitted once and applied as literal map lookups.

Fitting collects only the distinct levels of each column (a bounded summary,
guarded by ``max_levels``); applying them is a ``create_map`` lookup inside
codegen, so encoding never shuffles the fact rows and the same mapping serves
training and scoring rows.  Columns with very many levels are coded in Arrow
batches instead (``with_codes``).  Mappings save to and load from JSON.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.operators.aggregates import unpivot_columns
from tabspark.session import load_json, save_json

NULL_LEVEL = "\u0000NULL"


def _byte_key(s: str) -> bytes:
    return s.encode("utf-8")


def _levels_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
               for c in columns]
    return df.select(F.inline(F.array(*structs)))


def distinct_levels(df: DataFrame, columns: Sequence[str], max_levels: int = 200_000) -> dict:
    """Distinct values of every column in one pass; NULL is reported as None."""
    rows = _levels_long(df, columns).distinct()
    got = rows.limit(max_levels + 1).collect()
    if len(got) > max_levels:
        raise ValueError(f"more than {max_levels} levels across {len(columns)} columns")
    out: dict[str, list] = {c: [] for c in columns}
    for r in got:
        out[r["column"]].append(r["level"])
    return out


class LevelEncoder:
    """Maps each column's levels to integer codes.

    ``mapping[column]`` is the ordered list of levels; the code of the level at
    position i is ``i + base``.  Unknown levels get ``unseen`` (NULL by default)
    and NULL stays NULL unless ``None`` is one of the levels.
    """

    def __init__(self, mapping: dict[str, list], base: int = 1, unseen: int | None = None):
        self.mapping = mapping
        self.base = base
        self.unseen = unseen

    # -- fitting ---------------------------------------------------------
    @classmethod
    def fit_sorted(cls, df: DataFrame, columns: Sequence[str], base: int = 1,
                   numeric: Iterable[str] = (), keep_null: bool = False,
                   max_levels: int = 200_000) -> LevelEncoder:
        """Levels sorted by bytes (numeric columns by value); NULL dropped unless
        ``keep_null``, in which case it sorts last."""
        numeric = set(numeric)
        raw = distinct_levels(df, columns, max_levels)
        mapping = {}
        for c in columns:
            vals = [v for v in raw[c] if v is not None]
            if c in numeric:
                vals.sort(key=float)
            else:
                vals.sort(key=_byte_key)
            if keep_null and any(v is None for v in raw[c]):
                vals.append(None)
            mapping[c] = vals
        return cls(mapping, base)

    @classmethod
    def fit_first_seen(cls, df: DataFrame, columns: Sequence[str], order: Sequence[Column],
                       base: int = 1, max_levels: int = 200_000) -> LevelEncoder:
        """Levels in order of first appearance under the total order ``order``."""
        return cls(first_seen_levels(df, columns, order, max_levels), base)

    # -- applying --------------------------------------------------------
    def code(self, column: str, source: Column | None = None) -> Column:
        src = (F.col(column) if source is None else source).cast("string")
        levels = self.mapping[column]
        pairs = list(chain.from_iterable(
            (F.lit(v), F.lit(i + self.base)) for i, v in enumerate(levels) if v is not None))
        if not pairs:
            looked = F.lit(None).cast("int")
        else:
            looked = F.try_element_at(F.create_map(*pairs), src).cast("int")
        if self.unseen is not None:
            looked = F.when(src.isNotNull(), F.coalesce(looked, F.lit(self.unseen))).otherwise(looked)
        if None in levels:
            looked = F.when(src.isNull(), F.lit(levels.index(None) + self.base)).otherwise(looked)
        return looked

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Replace the columns of the mapping by their codes, batch by batch.

        :meth:`code` writes every level into the query plan; here the plan stays
        small however many levels there are."""
        names = [c for c in df.columns if c in self.mapping]
        levels = {c: pa.array(self.mapping[c], pa.string()) for c in names}
        base, unseen = self.base, self.unseen

        def run(batches):
            for batch in batches:
                for name, known in levels.items():
                    at, column = batch.schema.get_field_index(name), batch.column(name)
                    codes = pc.add(pc.index_in(column, value_set=known), pa.scalar(base, pa.int32()))
                    if unseen is not None:
                        codes = pc.if_else(pc.is_valid(column), pc.fill_null(codes, unseen), codes)
                    batch = batch.set_column(at, name, codes)
                yield batch

        text = df.select(*[F.col(c).cast("string").alias(c) if c in levels else F.col(c) for c in df.columns])
        schema = T.StructType([T.StructField(f.name, T.IntegerType()) if f.name in levels else f for f in df.schema.fields])
        return text.mapInArrow(run, schema)

    def transform(self, df: DataFrame, suffix: str = "", replace: bool = True) -> DataFrame:
        cols = []
        for c in df.columns:
            if c in self.mapping and replace and not suffix:
                cols.append(self.code(c).alias(c))
            else:
                cols.append(F.col(c))
        if suffix or not replace:
            cols += [self.code(c).alias(f"{c}{suffix}") for c in self.mapping]
        return df.select(*cols)

    def level_table(self, spark) -> DataFrame:
        rows = [(c, v, i + self.base) for c, levels in self.mapping.items()
                for i, v in enumerate(levels)]
        return spark.createDataFrame(rows, "column string, level string, code int")

    # -- persistence -----------------------------------------------------
    def save(self, path: str) -> None:
        save_json(path, {"mapping": self.mapping, "base": self.base, "unseen": self.unseen})

    @classmethod
    def load(cls, path: str) -> LevelEncoder:
        d = load_json(path)
        return cls(d["mapping"], d["base"], d["unseen"])


def first_seen_levels(df: DataFrame, columns: Sequence[str], order: Sequence[Column],
                      max_levels: int = 200_000) -> dict:
    """Per column, its non-NULL levels in order of first appearance.

    One aggregation keeps the smallest order key per (column, level), so a
    level met on billions of rows costs one partial aggregate per task.
    """
    key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
               for c in columns]
    firsts = (df.select(key.alias("_k"), F.inline(F.array(*structs)))
              .where(F.col("level").isNotNull())
              .groupBy("column", "level").agg(F.min("_k").alias("_k")))
    got = firsts.limit(max_levels + 1).collect()
    if len(got) > max_levels:
        raise ValueError(f"more than {max_levels} levels")
    by_col: dict[str, list] = {c: [] for c in columns}
    for r in got:
        by_col[r["column"]].append((tuple(r["_k"]), r["level"]))
    return {c: [lv for _, lv in sorted(v, key=lambda t: (t[0], _byte_key(t[1])))]
            for c, v in by_col.items()}


def first_seen_codes(df: DataFrame, columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """(column, level, code) with codes 1..k by first appearance, computed in Spark."""
    key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
               for c in columns]
    firsts = (df.select(key.alias("_k"), F.inline(F.array(*structs)))
              .where(F.col("level").isNotNull())
              .groupBy("column", "level").agg(F.min("_k").alias("_k")))
    w = Window.partitionBy("column").orderBy("_k", "level")
    return firsts.select("column", "level", F.row_number().over(w).cast("int").alias("code"))


def sorted_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, level, code) with codes 1..k by byte order of non-NULL levels."""
    levels = _levels_long(df, columns).where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy(F.col("level").cast("binary"))
    return levels.select("column", "level", F.row_number().over(w).cast("int").alias("code"))


def one_hot_columns(column: str, levels: Sequence, prefix: str | None = None,
                    source: Column | None = None) -> list[Column]:
    """One 0/1 column per level (NULL may be a level); none dropped."""
    src = (F.col(column) if source is None else source).cast("string")
    pre = prefix if prefix is not None else f"{column}_"
    out, seen = [], set()
    for i, v in enumerate(levels):
        name = f"{pre}{i}"
        if name in seen:
            continue
        seen.add(name)
        cond = src.isNull() if v is None else (src == F.lit(v))
        out.append(F.when(cond, 1.0).otherwise(0.0).alias(name))
    return out


def encode_by_cardinality(df: DataFrame, columns: Sequence[str], keep: Sequence[str],
                          levels: dict | None = None) -> tuple[DataFrame, list[str]]:
    """Two-level columns become one 0/1 column; others are one-hot encoded.

    Returns the frame with ``keep`` columns plus the encoded ones, and the
    encoded column names.
    """
    levels = levels or LevelEncoder.fit_sorted(df, columns, keep_null=True).mapping
    exprs, names = [], []
    for c in columns:
        lv = levels[c]
        if len(lv) == 2:
            cond = F.col(c).isNull() if lv[1] is None else (F.col(c).cast("string") == F.lit(lv[1]))
            exprs.append(F.when(cond, 1.0).otherwise(0.0).alias(c))
            names.append(c)
        else:
            cols = one_hot_columns(c, lv)
            exprs += cols
            names += [f"{c}_{i}" for i in range(len(lv))]
    return df.select(*keep, *exprs), names


def recode(col: Column | str, mapping: dict) -> Column:
    """Map values with a dictionary; unknown values give NULL."""
    src = F.col(col) if isinstance(col, str) else col
    pairs = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(F.create_map(*pairs), src)


def decode(code: Column, labels: Sequence[str], base: int = 0) -> Column:
    """Inverse of :func:`recode` for dense codes: code -> label."""
    arr = F.array(*[F.lit(v) for v in labels])
    return F.try_element_at(arr, (code - base + 1).cast("int"))


def level_profile_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long (column, level) rows, NULL kept, for level statistics."""
    return _levels_long(df, columns)


__all__ = ["LevelEncoder", "distinct_levels", "first_seen_levels", "first_seen_codes",
           "sorted_codes", "one_hot_columns", "encode_by_cardinality", "recode", "decode",
           "level_profile_long", "unpivot_columns", "NULL_LEVEL"]
