"""Quality and toxicity scores against labels, and source mixes against their rules."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.llm import mixing, quality, toxicity
from tabspark.sources.tables import load

ODD_SCHEMA = "doc_id long, text string, source string, size string, score string, quality string"
# Made up for the test.
ODD = [(1, None, None, "x", "x", "x"), (2, "", "a", "x", "x", "x"), (2, "", "a", "x", "x", "x"),
       (None, "one two", None, "x", "x", "x"), (5, "word " * 30_000, "b", "x", "x", "x"),
       (6, "A fine short text.", "b", "x", "x", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, ODD_SCHEMA)


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def accuracy(df, labels, label):
    return df.select("doc_id", "said").join(labels, "doc_id").agg(
        *[F.avg(F.when(F.col(label) == v, (F.col("said") == v).cast("int"))) for v in (0, 1)]).first()


def test_quality_agrees_with_labels_it_never_saw(spark, sf001):
    scored = quality.document_quality(spark, sf001).withColumn("said", F.col("keep").cast("int"))
    junk, good = accuracy(scored, load(spark, sf001, "labels"), "quality")
    assert junk > 0.9 and good > 0.98


def test_toxicity_on_held_out_documents(spark, sf01):
    scored = toxicity.document_toxicity(spark, sf01).cache()
    assert scored.where("score < 0 OR score > 1 OR predicted <> int(score >= 0.5)").count() == 0
    clean, toxic = accuracy(scored.where("held_out").withColumn("said", F.col("predicted")),
                            load(spark, sf01, "labels"), "toxic")
    assert clean > 0.99 and toxic > 0.7


def test_scorers_take_odd_rows(spark, odd):
    weights = np.zeros(toxicity.SIZE + 1)
    assert [r.score for r in toxicity.score_toxicity(odd, weights).collect()] == [0.5] * len(ODD)
    kept = quality.good_documents(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} <= {None, 5, 6}
    assert quality.good_documents(odd.where("false")).count() == 0
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert not toxicity.train_toxicity(odd, none).any()


def expected_targets(sizes):
    """Reshare the excess step by step."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        gifts = {s: min(left * weight[s] / total, 2 * sizes[s] - target[s]) for s in free}
        for s, gift in gifts.items():
            target[s] += gift
        left -= sum(gifts.values())
        free = {s for s in free if target[s] < 2 * sizes[s] - 1e-9}
    return target


@pytest.mark.parametrize("kind", ["whole", "odd"])
def test_mix_meets_its_targets(spark, sf001, odd, kind, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    docs = load(spark, sf001, "documents") if kind == "whole" else odd
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len((r.text or "").split()) or kind == "whole"
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    target = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-3 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((str(r.doc_id), r.taken) for r in rows) == sorted((str(r.doc_id), r.taken) for r in again)


def test_mixed_documents_repeat_rows(spark, odd):
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert {r.doc_id for r in mixed.collect()} <= {None, 5, 6}
    assert mixing.mixed_documents(odd.where("false")).count() == 0


def test_long_words_leave_the_hash_of_their_start_alone():
    start = "x" * 64
    before = toxicity.hashed_grams(start)
    toxicity.WORDS.clear()
    toxicity.hashed_grams(start + "y")
    assert (toxicity.hashed_grams(start) == before).all()
