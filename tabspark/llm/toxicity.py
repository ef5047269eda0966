"""Toxicity scores of whole texts from hashed words, word pairs and skip-pairs."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.llm.hashed_linear import sigmoid, train
from tabspark.llm.texts import bounded_sample, map_texts
from tabspark.sources.tables import load

#: Hashed features: words, neighbours, and words with one between them.
SIZE = 1 << 20
REMEMBERED = 150_000


class WordHashes(dict):
    """Hash of each word without its case and outer punctuation."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        core = word.lower().strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…¡¿")
        found = zlib.crc32(core.encode("utf-8"))
        if len(word) <= 64:
            self[word] = found
        return found


WORDS = WordHashes()


def hashed_grams(text: str) -> np.ndarray:
    """Hashed words, word pairs and skip-pairs of a text, repeats included."""
    words = text.split()
    h = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    skips = h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    grams = np.concatenate([h * np.uint64(0xFF51AFD7ED558CCD), pairs * np.uint64(0xFF51AFD7ED558CCD),
                            skips * np.uint64(0xFF51AFD7ED558CCD)])
    return (grams >> np.uint64(44)).astype(np.int64)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> np.ndarray:
    """Fit on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows where either is NULL tell
    nothing, and of contradicting rows the toxic one holds.  Only texts are
    features.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label"))
    chosen = bounded_sample(known, sample_rows, keys=("doc_id",))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id", "text")).limit(sample_rows)
    return train(rows, lambda text: (np.unique(hashed_grams(text)), 1.0), SIZE,
                 by_rarity=True, l1=10.0, rate=1.0)


def score_toxicity(docs: DataFrame, weights: np.ndarray, out: str = "score") -> DataFrame:
    """Replace ``text`` by its score from 0 to 1; an empty or NULL text gets the
    score of the constant alone."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.flatnonzero(weights), weights[np.flatnonzero(weights)]))

    def start():
        dense = np.zeros(SIZE + 1)
        dense[shared.value[0]] = shared.value[1]
        telling = dense != 0

        def score(text: str) -> float:
            grams = hashed_grams(text)
            return float(sigmoid(dense[SIZE] + dense[np.unique(grams[telling[grams]])].sum()))

        return lambda texts: [[score(t) for t in texts]]

    return map_texts(docs, start, [T.StructField(out, T.DoubleType())])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a fifth of the ids, by checksum, never trains the model."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    labels = load(spark, data_dir, "labels").where(remainder != 0)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
