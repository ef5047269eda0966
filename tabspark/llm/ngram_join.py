"""Similarity join of texts on their word n-grams, by a forest of MinHash tries.

Each tree of the forest orders texts by a sequence of MinHash values.  Texts
that share a long prefix of it are likely alike.  Prefixes are shortened from
their full length until the trees together find a pair at the threshold with the
target recall.  The texts that then share a prefix are compared exactly.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.llm.near_groups import all_candidate_links, linked_components
from tabspark.llm.texts import map_texts
from tabspark.session import cut_lineage
from tabspark.sources.tables import load

TREES, DEPTH = 24, 8
REMEMBERED = 100_000


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        found = xxhash.xxh3_64_intdigest(word.encode("utf-8"))
        if len(word) < 64:
            self[word] = found
        return found


WORDS = WordHashes()


def shingles(text: str, n: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``n`` words.  A shorter text is one
    run of all its words; one without words has none."""
    words = text.split()
    h = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    if 0 < len(h) < n:
        h = np.concatenate([h, np.zeros(n - len(h), np.uint64)])
    total = np.zeros(max(len(h) - n + 1, 0), np.uint64)
    for i in range(n if len(total) else 0):
        total = (total ^ h[i:len(h) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which the forest still reaches ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def signatures(texts: list[str], n: int, length: int) -> tuple[list, list]:
    """For each text a bit of every MinHash value, and a key of each tree's prefix."""
    sets = [shingles(t, n) for t in texts]
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    codes, keys = [None] * len(texts), [[] for _ in texts]
    if not len(full):
        return [c or [0] * (TREES * DEPTH // 64) for c in codes], keys
    every = np.concatenate([sets[i] for i in full])
    every = (every ^ every >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
    dice = np.random.default_rng(17).integers(1, 2 ** 32, (TREES * DEPTH, 2), dtype=np.uint32)
    least = np.empty((TREES * DEPTH, len(full)), np.uint32)
    for i, (a, b) in enumerate(dice):
        mixed = every * (a | np.uint32(1))
        mixed ^= mixed >> np.uint32(15)
        mixed *= b | np.uint32(1)
        least[i] = np.minimum.reduceat(mixed, starts)
    bits = np.packbits((least ^ least >> np.uint32(7) ^ least >> np.uint32(17)).T & np.uint32(1), axis=1)
    packed = np.ascontiguousarray(bits).view(np.int64)
    tries = least.reshape(TREES, DEPTH, len(full))
    hashed = np.repeat(np.arange(1, TREES + 1, dtype=np.uint64)[:, None], len(full), axis=1)
    for level in range(length):
        hashed = (hashed ^ tries[:, level]) * np.uint64(0xFF51AFD7ED558CCD)
        hashed ^= hashed >> np.uint64(32)
    for at, i in enumerate(full):
        codes[i], keys[i] = packed[at], hashed[:, at].view(np.int64)
    return [[0] * (TREES * DEPTH // 64) if c is None else c for c in codes], keys


def jaccard_links(n: int, similarity: float):
    """Exact comparison of two blocks of texts by their sets of n-grams."""
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        same = left is right
        sets = [shingles(t, n) for t in (left["text"] if same else pd.concat([left["text"], right["text"]]))]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        every, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[place] > 1  # an n-gram of one text alone adds to no pair
        column = (np.cumsum(times > 1) - 1)[place[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[shared][order], column[order]
        common = np.zeros((len(left), len(sets) if same else len(right)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [at, at + 4096]))
            table = np.zeros((len(sets), 4096), np.float32)
            table[owner[part], column[part] - at] = 1
            common += table[:len(left)] @ (table if same else table[len(left):]).T
        total = sizes[:len(left), None] + (sizes if same else sizes[len(left):]) - common
        return (common >= similarity * total - 1e-6 * total) & (common > 0)

    return compare


def join_similar(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.99999) -> DataFrame:
    """Groups of texts whose sets of ``n`` words in a row are alike.

    Two texts link if the Jaccard similarity of their sets is at least
    ``similarity``.  ``recall`` is the least chance that a pair just at it is compared.
    ``docs`` has ``doc_id`` and ``text``.  Returns one row per
    distinct pair of id and text: ``doc_id``, ``text_key``, ``class_id`` (the
    smallest id of those with the same text), ``n_links`` (other texts linked
    directly) and ``group_id`` (smallest id within reach).  NULL counts as an
    empty text; empty texts are copies of each other.  Rows without an id are in
    a group only if a row with an id has the same text.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = own.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key"),
                       F.octet_length("text").alias("bytes"))
    members = cut_lineage(keyed.distinct())
    classes = members.groupBy("text_key").agg(F.min("doc_id").alias("class_id"), F.max("bytes").alias("bytes"))
    # An id that heads two texts (a repeated id) may stand for one of them only.
    heads = classes.where("class_id IS NOT NULL").groupBy("class_id").agg(
        F.min(F.struct("text_key", "bytes")).alias("x")).select(F.col("class_id").alias("id"), "x.*")

    length = prefix_length(similarity, recall)
    signed = map_texts(own.withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary")))),
                       lambda: lambda texts: signatures(texts, n, length),
                       [T.StructField("code", T.ArrayType(T.LongType())), T.StructField("keys", T.ArrayType(T.LongType()))])
    signed = cut_lineage(signed.join(heads, (F.col("doc_id") == F.col("id")) & (signed["text_key"] == heads["text_key"]))
                         .select("id", "code", "keys").dropDuplicates(["id"]))
    apart = (1 - similarity) / 2
    links = cut_lineage(all_candidate_links(signed, int(TREES * DEPTH * apart + 5 * sqrt(TREES * DEPTH * apart * (1 - apart)))))
    near = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(heads, "id")
    texts = cut_lineage(own.join(near, (F.col("doc_id") == F.col("id"))
                                 & (F.unhex(F.md5(F.col("text").cast("binary"))) == F.col("text_key")))
                        .select("id", "text", "bytes", F.lit(1).alias("copies")).dropDuplicates(["id"]))
    found = linked_components(texts, links, jaccard_links(n, similarity)).join(heads.select("id", "text_key"), "id")
    return (members.join(classes.drop("bytes"), "text_key").join(found.drop("id"), "text_key", "left")
            .select("doc_id", "text_key", "class_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "class_id").alias("group_id")))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The document with the smallest id of each group, in its own columns.

    Repeated rows are one document.  A row without an id stays unless another
    row has the same text.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    kept = join_similar(docs, **options).where("doc_id <=> group_id").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    marked = docs.withColumn("_text_key", key)
    return (marked.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
            .dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, links and group of every document."""
    joined = join_similar(load(spark, data_dir, "documents"))
    return joined.select("doc_id", "class_id", "n_links", "group_id",
                         F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(False)).alias("kept"))
