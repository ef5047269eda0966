"""Near copies among embedding vectors, by randomised binary codes.

A vector is rotated at random and only the signs are kept, with a correction
factor: how well the signs stand for this vector.  Signs and factor give an
unbiased estimate of the inner product with any other vector, and a bound on its
error.  Only pairs whose bound reaches the threshold are computed exactly.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.near_groups import all_candidate_links, linked_components
from tabspark.session import cut_lineage
from tabspark.sources.tables import load

#: Signs kept of each vector.
BITS = 256


def rotation(width: int, seed: int = 3) -> np.ndarray:
    """Random rotations side by side, scaled so that they keep lengths (``width`` x BITS)."""
    dice = np.random.default_rng(seed)
    turns = [np.linalg.qr(dice.standard_normal((width, width)))[0] for _ in range(ceil(BITS / width))]
    return np.concatenate(turns, axis=1)[:, :BITS] * sqrt(width / BITS)


def table_plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per key and number of keys: keys grow with the logarithm of the rows,
    so that a key holds few strangers, and there are enough of them for ``recall``."""
    bits = ceil(log2(max(rows, 2))) + 3
    alike = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - alike))


def binary_codes(vectors: DataFrame, bits: int, keys: int) -> DataFrame:
    """Code, correction factor and hashed keys of unit-length vectors.

    ``vectors`` has ``id``, ``unit`` (array of double) and ``label``.  A key holds
    ``bits`` of the signs, the label and the length of the vector.
    """
    picks = np.random.default_rng(5).integers(0, BITS, (keys, bits))
    mix = np.random.default_rng(6).integers(1, 2 ** 63, (keys, bits), dtype=np.uint64) | np.uint64(1)

    def run(batches):
        for pdf in batches:
            for width, part in pdf.groupby(pdf["unit"].map(len)):
                turned = np.stack(part["unit"]) @ rotation(width)
                signs = turned > 0
                factor = np.abs(turned).sum(1) / sqrt(BITS)
                code = np.packbits(signs, axis=1).view(">i8").astype(np.int64)
                salt = part["label"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(width)
                hashed = np.stack([signs[:, p].astype(np.uint64) @ m + np.uint64(i) * np.uint64(0xD6E8FEB86659FD93)
                                   for i, (p, m) in enumerate(zip(picks, mix))], axis=1)
                hashed = (hashed ^ salt[:, None]) * np.uint64(0xFF51AFD7ED558CCD)
                yield pd.DataFrame({"id": part["id"], "code": list(code), "factor": factor,
                                    "keys": list(hashed.view(np.int64))})

    return vectors.mapInPandas(run, "id long, code array<long>, factor double, keys array<long>")


def cosine_links(cosine: float):
    """Comparison of two blocks: estimate all pairs, compute the possible ones exactly."""
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        linked = np.zeros((len(left), len(right)), bool)
        if len(set(map(len, left["unit"])) | set(map(len, right["unit"]))) > 1:
            raise ValueError("vectors of different lengths share a group")
        a, b = np.stack(left["unit"]), np.stack(right["unit"])
        width = a.shape[1]
        signs = np.unpackbits(np.stack(left["code"]).astype(">i8").view(np.uint8), axis=1) * 2.0 - 1.0
        factor = left["factor"].to_numpy()[:, None]
        estimate = (signs / sqrt(BITS)) @ (b @ rotation(width)).T / factor
        error = 4.0 * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / sqrt(max(width - 1, 1))
        i, j = np.nonzero(estimate + error >= cosine)
        for at in range(0, len(i), 100_000):
            part = slice(at, at + 100_000)
            linked[i[part], j[part]] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= cosine
        return linked

    return compare


def link_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.98) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row per
    vec_id: ``n_links``, ``component_id`` (smallest id within reach) and ``kept``.
    Vectors that are NULL or zero, hold a NULL or a non-finite number, or have no
    label link with nothing; nor do vectors of different lengths.  Of repeated
    ids the smallest row counts.  Rows without an id stay, without a component.
    A pair at the threshold that nothing else connects is found with chance
    ``recall``; closer pairs nearly always.
    """
    x = F.col("embedding").cast("array<double>")
    known = vectors.where("vec_id IS NOT NULL").select(
        "vec_id", F.struct(F.col("label").cast("long").alias("label"), x.alias("x")).alias("row"))
    known = known.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.x")
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    largest = F.array_max(F.transform("x", F.abs))
    scaled = F.transform("x", lambda v: v / F.col("largest"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, v: s + v * v))
    units = (known.where("label IS NOT NULL AND x IS NOT NULL").where(finite).withColumn("largest", largest)
             .where("largest > 0").select("vec_id", "label", scaled.alias("scaled")).withColumn("length", length)
             .select("vec_id", "label", F.transform("scaled", lambda v: v / F.col("length")).alias("unit")))
    units = cut_lineage(units)  # used twice below
    # Equal vectors are one row with its number of copies.
    classes = cut_lineage(units.groupBy("label", "unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    bits, keys = table_plan(classes.count(), cosine, recall)
    codes = cut_lineage(binary_codes(classes.select("id", "unit", "label"), bits, keys))
    apart = acos(cosine) / pi
    links = all_candidate_links(codes, int(BITS * apart + 5 * sqrt(BITS * apart * (1 - apart)) * sqrt(2)))
    rows = classes.join(codes.select("id", "code", "factor"), "id").withColumn("bytes", F.size("unit") * 8)
    found = linked_components(rows, links, cosine_links(cosine))

    own = classes.select("label", "unit", "id", "copies").join(found, "id", "left")
    members = units.join(own, ["label", "unit"]).select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    every = known.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    lost = vectors.where("vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                  F.col("vec_id").alias("component_id"))
    return every.unionAll(lost).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings of each label."""
    return link_vectors(load(spark, data_dir, "embeddings"))
