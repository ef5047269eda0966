"""Secrets in texts: random-looking strings and passwords, with false alarms removed.

Every long run of letters and digits is a candidate, and so is every value that is
assigned to a credential's name, however short.  A random forest tells real
secrets from card numbers, identifiers, file names and the like.  It sees the
candidate's length, how its characters follow each other compared with the whole
corpus, how much of it common words cover, whether it is part of a path, and the
words beside it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.llm.texts import bounded_sample, map_texts
from tabspark.models.tree_arrays import flatten, route_values
from tabspark.models.trees import parse_debug_string
from tabspark.sources.tables import load

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
WORD = re.compile(r"[^\W\d_]+")
NAMED = r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key|credentials?)["']?\s*[:=]\s*"""
#: A value that is assigned to a name like these: up to the closing quote, or else
#: up to a space, without the punctuation that ends it.
VALUE = re.compile(NAMED + r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?([^\s"']*[^\s"',;.)\]}]))""")
ASSIGNED = re.compile(NAMED + r"""(["']?)$""")
COMMON_WORDS = 5_000
WORD_SLOTS = 16
MASK = "[SECRET]"


@dataclass
class Corpus:
    """What the features need to know of all texts: how likely each character
    follows another, and the most common words of four letters or more."""

    pairs: np.ndarray = field(default_factory=lambda: np.zeros((128, 128)))
    words: frozenset = frozenset()


def corpus_statistics(docs: DataFrame) -> Corpus:
    """Count pairs of characters and words over all texts."""
    def run(batches):
        words, pairs = Counter(), np.zeros(1 << 14, np.int64)
        for pdf in batches:
            for text in pdf["text"]:
                text = (text or "").lower()
                words.update(w for w in text.split() if 3 < len(w) < 13)
                codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8).astype(np.int64)
                pairs += np.bincount(codes[:-1] << 7 | codes[1:], minlength=1 << 14)
                if len(words) > 100_000:
                    yield pd.DataFrame({"item": list(words), "n": list(words.values())})
                    words = Counter()
        seen = np.flatnonzero(pairs)
        if words or len(seen):
            yield pd.DataFrame({"item": [*words, *(f" {i}" for i in seen)], "n": [*words.values(), *pairs[seen]]})

    counts = docs.select("text").mapInPandas(run, "item string, n long").groupBy("item").agg(F.sum("n").alias("n"))
    counts = counts.where("n > 2 OR item LIKE ' %'").persist()
    pairs = np.ones((128, 128))
    for r in counts.where("item LIKE ' %'").collect():  # at most 128 x 128
        pairs[divmod(int(r["item"]), 128)] += r["n"]
    common = counts.where(F.col("item").rlike("^[a-z]+$")).orderBy(F.desc("n"), "item").limit(COMMON_WORDS)
    words = common.agg(F.collect_list("item")).first()[0]
    counts.unpersist()
    return Corpus(np.log(pairs / pairs.sum(axis=1, keepdims=True)), frozenset(words))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate in order; a run inside an assigned value is part of it."""
    named = [m.span(m.lastindex) for m in VALUE.finditer(text)]
    if not named:
        return [m.span() for m in CANDIDATE.finditer(text)]
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    starts = [a for a, _ in named]
    spans = list(named)
    for a, b in runs:
        at = bisect_left(starts, b)  # assigned values from here on start behind the run
        if not at or named[at - 1][1] <= a:
            spans.append((a, b))
    return sorted(spans)


def is_assigned(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` is taken for a real secret when findings are
    labelled without a reviewer: it is assigned to a credential's name, and is not
    a bare word, which is mostly a type, a variable or prose."""
    name = ASSIGNED.search(text[max(0, start - 40):start])
    return bool(name) and (bool(name[1]) or not text[start:end].isalpha())


def features(text: str, start: int, end: int, corpus: Corpus) -> list[float]:
    """Numbers that describe the candidate ``text[start:end]`` and its surroundings."""
    found = text[start:end]
    lower = found.lower()
    codes = np.frombuffer(lower.encode("ascii", "replace"), np.uint8)
    kinds = ["9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in found]
    covered, at = 0, 0
    while at < len(lower):
        size = next((n for n in range(12, 3, -1) if lower[at:at + n] in corpus.words and at + n <= len(lower)), 0)
        covered += size
        at += size or 1
    before, after = text[max(0, start - 40):start], text[end:end + 40]
    path = found.count("/") + (before[-1:] in ("/", ".", "@", "\\")) + (after[:1] in ("/", "@", "\\"))
    near = [0.0] * WORD_SLOTS
    for word in WORD.findall(before)[-2:] + WORD.findall(after)[:1]:
        near[zlib.crc32(word.lower().encode("utf-8")) % WORD_SLOTS] = 1.0
    return [float(len(found)), kinds.count("9") / len(found),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / len(found),
            float(corpus.pairs[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0, covered / len(found), float(path),
            float(bool(re.search(r"[:=]\s*[\"']?$", before))), *near]


def labelled_findings(docs: DataFrame, corpus: Corpus, sample_rows: int = 50_000) -> DataFrame:
    """Candidates (``x``, ``label``) of at most ``sample_rows`` texts, labelled by
    whether they are assigned to the name of a credential."""
    shared = docs.sparkSession.sparkContext.broadcast(corpus)

    def start():
        def find(texts):
            return [[[{"x": features(t, *s, shared.value),
                       "label": float(is_assigned(t, *s))}
                      for s in candidates(t)] for t in texts]]
        return find

    kind = T.ArrayType(T.StructType([T.StructField("x", T.ArrayType(T.DoubleType())), T.StructField("label", T.DoubleType())]))
    sample = bounded_sample(docs.select("doc_id", "text"), sample_rows).select("text").repartition(
        docs.sparkSession.sparkContext.defaultParallelism)
    return map_texts(sample, start, [T.StructField("found", kind)]).select(F.inline("found"))


def train_forest(findings: DataFrame, trees: int = 30, depth: int = 6) -> dict | None:
    """Forest over labelled findings (``x`` array of double, ``label`` 0 or 1), as
    arrays to broadcast; None if there are no findings."""
    rows = findings.select(array_to_vector("x").alias("x"), "label").persist()
    if rows.isEmpty():
        return None
    model = RandomForestRegressor(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=5,
                                  featureSubsetStrategy="onethird").fit(rows)
    rows.unpersist()
    return flatten([parse_debug_string(t.toDebugString) for t in model.trees])


@dataclass
class Scanner:
    """Finds candidates in a text and scores them; small enough to broadcast."""

    corpus: Corpus
    forest: dict | None

    def scan(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and chance of being a secret of each candidate."""
        spans = candidates(text)
        if not spans or self.forest is None:
            return [(*s, 0.0) for s in spans]
        x = np.array([features(text, *s, self.corpus) for s in spans])
        trees = len(self.forest["feat"])
        scores = sum(route_values(x, self.forest, np.full(len(x), t)) for t in range(trees)) / trees
        return [(*s, float(v)) for s, v in zip(spans, scores)]


def train_scanner(docs: DataFrame, findings: DataFrame | None = None) -> Scanner:
    """Scanner for a corpus, from reviewed ``findings`` or from labels by rule."""
    corpus = corpus_statistics(docs)
    return Scanner(corpus, train_forest(labelled_findings(docs, corpus) if findings is None else findings))


def find_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """One row per candidate in ``text``, with the other columns of its document.

    ``start`` and ``length`` count characters; the value itself appears only as
    ``value_sha256``.  NULL and empty texts have no candidates.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    def start():
        return lambda texts: [[[{"start": a, "length": b - a, "score": s,
                                 "value_sha256": hashlib.sha256(t[a:b].encode()).hexdigest()}
                                for a, b, s in shared.value.scan(t)] for t in texts]]

    kind = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()),
                                     T.StructField("score", T.DoubleType()), T.StructField("value_sha256", T.StringType())]))
    new = ["start", "length", "score", "value_sha256", "is_secret"]
    kept = [c for c in docs.columns if c not in ("text", "_found", *new)]
    return (map_texts(docs.select(*kept, "text"), start, [T.StructField("_found", kind)])
            .select(*kept, F.inline("_found")).withColumn("is_secret", F.col("score") >= 0.5))


def mask_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """The same documents with each secret in ``text`` replaced by a mark."""
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    def mask(text: str) -> str:
        for a, b, score in reversed(shared.value.scan(text)):
            if score >= 0.5:
                text = text[:a] + MASK + text[b:]
        return text

    masked = map_texts(docs, lambda: lambda texts: [[mask(t) for t in texts]], [T.StructField("_masked", T.StringType())],
                       keep_text=True)
    return masked.withColumn("text", F.when(F.col("text").isNotNull(), F.col("_masked"))).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates for secrets in all documents, with the forest's verdict."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs, train_scanner(docs))
