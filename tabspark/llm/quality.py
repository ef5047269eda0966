"""Text quality without labels: overlapping heuristics, weighed by agreement.

Each heuristic votes junk, good or nothing on a text.  Expectation-maximisation
over the counts of all vote patterns estimates how reliable every heuristic is
and how likely each pattern means junk.  These likelihoods label a sample, on
which a linear scorer over hashed word shapes is trained.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.llm.hashed_linear import sigmoid, train
from tabspark.llm.texts import bounded_sample, map_texts
from tabspark.sources.tables import load

NOTHING, GOOD, JUNK = 0, 1, 2
HEURISTICS = ("ordinary words", "varied pairs", "repeated words", "symbols", "capitals", "separators")

SIZE = 1 << 14
REMEMBERED = 50_000

#: Letters, digits and white space by kind; all of a non-ASCII character counts as a small letter.
KINDS = bytes(32 if chr(b).isspace() and b < 128 else ord("9") if 48 <= b < 58 else ord("A") if 65 <= b < 91
              else ord("a") if 97 <= b < 123 or b > 127 else b for b in range(256))
ORDINARY = re.compile(rb"A?a{0,2}(?:['-]a+)*[.,;:?!)\"]?")


class WordShapes(dict):
    """Per shape: its hash, and whether it is ordinary, has symbols, is in capitals, or separates."""

    def __missing__(self, shape: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        bits = (bool(ORDINARY.fullmatch(shape)) | (len(re.findall(rb"[^\w]", shape)) > 1) << 1
                | (b"AA" in shape and b"a" not in shape) << 2 | (not re.search(rb"\w", shape)) << 3)
        found = self[shape] = zlib.crc32(shape) % (SIZE - 1) << 4 | bits
        return found


SHAPES = WordShapes()


def shapes(text: str) -> np.ndarray:
    """Hashed shape of each word: kinds of characters, no more than two of a kind in a row."""
    kinds = np.frombuffer(text.encode("utf-8").translate(KINDS), np.uint8)
    new = np.ones(len(kinds), bool)
    new[2:] = (kinds[2:] != kinds[1:-1]) | (kinds[2:] != kinds[:-2])
    words = kinds[new].tobytes().split()
    return np.fromiter(map(SHAPES.__getitem__, words), np.int64, len(words))


def word_hashes(text: str) -> np.ndarray:
    """Numbers that are equal for equal words of this text."""
    words = text.split()
    return np.fromiter(map(hash, words), np.int64, len(words))


def repeated_share(hashed: np.ndarray) -> float:
    """Share of words that repeat the one before."""
    return float(np.mean(hashed[1:] == hashed[:-1])) if len(hashed) > 1 else 0.0


def votes(text: str) -> int:
    """The votes of all heuristics as one number in base 3; 0 without words."""
    found = shapes(text)
    if not len(found):
        return 0
    hashed = word_hashes(text)
    repeated = repeated_share(hashed)
    ordinary, symbols, capitals, separators = (np.mean(found >> bit & 1) for bit in range(4))
    varied = len(np.unique(hashed[:-1] * 31 + hashed[1:])) / (len(hashed) - 1) if len(hashed) > 9 else 1.0
    cast = (JUNK if ordinary < 0.6 else GOOD if ordinary > 0.8 else NOTHING,
            JUNK if varied < 0.6 else GOOD if varied > 0.8 else NOTHING,
            JUNK if repeated > 0.25 else NOTHING,
            JUNK if symbols > 0.3 else NOTHING,
            JUNK if capitals > 0.5 and len(found) > 3 else NOTHING,
            JUNK if separators > 0.25 else NOTHING)
    return sum(v * 3 ** i for i, v in enumerate(cast))


def junk_likelihood(counts: dict[int, int], rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern means junk, from how often each occurs.

    Both classes have a rate for every vote of every heuristic.  The start is
    that any vote for junk means junk; the rounds then trade agreement against
    disagreement.  The result has one number for each possible pattern.
    """
    every = np.arange(3 ** len(HEURISTICS))
    cast = np.stack([every // 3 ** i % 3 for i in range(len(HEURISTICS))], axis=1)
    seen = np.array([counts.get(int(p), 0) for p in every], float)
    junk = np.where((cast == JUNK).any(axis=1), 0.9, 0.05)
    for _ in range(rounds):
        odds = np.zeros(len(every))
        for sign, part in ((1, junk * seen), (-1, (1 - junk) * seen)):
            odds += sign * np.log(part.sum() + 1)
            for i in range(len(HEURISTICS)):
                rate = (np.bincount(cast[:, i], part, 3) + 0.1) / (part.sum() + 0.3)
                odds += sign * np.log(rate)[cast[:, i]]
        junk = sigmoid(odds)
    return junk


def shape_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    found = shapes(text)
    at, counts = np.unique(found >> 4, return_counts=True)
    repeated = repeated_share(word_hashes(text))
    if repeated:
        at, counts = np.append(at, SIZE - 1), np.append(counts, repeated * len(found))
    return at, np.sqrt(counts / max(len(found), 1))


def train_quality(docs: DataFrame, sample_rows: int = 20_000) -> np.ndarray:
    """Weights of the scorer.  All documents count for the reliability of the
    heuristics; at most ``sample_rows`` of them train the weights."""
    cast = map_texts(docs.select("text"), lambda: lambda texts: [[votes(t) for t in texts]],
                     [T.StructField("pattern", T.IntegerType())])
    counts = {r["pattern"]: r["count"] for r in cast.groupBy("pattern").count().collect()}  # at most 3^6 rows
    junk = junk_likelihood(counts)
    sample = bounded_sample(docs.select("doc_id", "text").where("text IS NOT NULL"), sample_rows)
    labelled = map_texts(sample, lambda: lambda texts: [[float(1 - junk[votes(t)]) for t in texts]],
                         [T.StructField("label", T.DoubleType())], keep_text=True)
    return train(labelled, shape_features, SIZE, l1=0.05, rate=1.0)


def score_quality(docs: DataFrame, weights: np.ndarray, keep_text: bool = False) -> DataFrame:
    """Add ``quality``, from 0 (junk) to 1; 0 for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        learned = shared.value

        def score(text: str) -> float:
            at, values = shape_features(text)
            return float(sigmoid(learned[SIZE] + learned[at] @ values)) if len(at) else 0.0

        return lambda texts: [[score(t) for t in texts]]

    return map_texts(docs, start, [T.StructField("quality", T.DoubleType())], keep_text=keep_text)


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose quality is ``least`` or more, in their own columns."""
    weights = train_quality(docs)
    named = docs.withColumnRenamed("quality", "_quality") if "quality" in docs.columns else docs
    kept = score_quality(named, weights, keep_text=True).where(F.col("quality") >= least).drop("quality")
    return kept.withColumnRenamed("_quality", "quality").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality(docs)).withColumn("keep", F.col("quality") >= 0.5)
