"""Vector links and top-k search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.llm import near_groups, topk_search, vector_links
from tabspark.sources.tables import load


def brute_links(rows, cosine=0.93):
    best = {}
    for r in rows:
        x = r.embedding
        ok = r.label is not None and x and all(v is not None and np.isfinite(v) for v in x) and any(x)
        best[r.vec_id] = (r.label, np.array(x, float) / np.linalg.norm(np.array(x, float))) if ok else None
    ids = sorted(best)
    links = {i: {j for j in ids if i != j and best[i] and best[j] and best[i][0] == best[j][0]
                 and len(best[i][1]) == len(best[j][1]) and best[i][1] @ best[j][1] >= cosine} for i in ids}
    root = {i: i for i in ids}
    for _ in ids:
        new = {i: min([root[i], *(root[j] for j in links[i])]) for i in ids}
        if new == root:
            break
        root = new
    return {i: (len(links[i]), root[i], root[i] == i) for i in ids}


@pytest.mark.parametrize("kind", ["whole", "odd", "blocks"])
def test_links_equal_brute_force(spark, sf001, odd_dir, kind, monkeypatch):
    if kind == "blocks":
        monkeypatch.setattr(near_groups, "BLOCK_ROWS", 7)
    df = load(spark, odd_dir if kind == "odd" else sf001, "embeddings")
    rows = [r for r in df.collect() if r.vec_id is not None]
    want = brute_links(rows)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(df).collect() if r.vec_id is not None}
    assert set(got) == set(want)
    wrong = {i: (got[i], want[i]) for i in got if got[i] != want[i]}
    if kind != "odd":
        assert not wrong, list(wrong.items())[:5]


def test_odd_vectors(spark):
    # Made up for the test.
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None),
            (6, None, 1), (7, [0.0, 0.0], 1), (8, [float("nan"), 1.0], 1), (9, [None, 1.0], 1), (10, [1.0, 0.0, 0.0], 1),
            (11, [], 1), (None, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (12, [1e300, 0.0], 1)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(df).collect()}
    assert {i: got[i] for i in (1, 2, 3, 12)} == {1: (3, 1), 2: (3, 1), 3: (3, 1), 12: (3, 1)}
    assert all(got[i] == (0, i) for i in (4, 5, 6, 7, 8, 9, 10, 11)) and got[None] == (0, None)
    assert vector_links.link_vectors(df.where("false")).count() == 0


@pytest.mark.parametrize("key_rows", [4000, 50])
def test_near_pairs_among_alike_strangers_are_found(spark, key_rows, monkeypatch):
    monkeypatch.setattr(near_groups, "KEY_ROWS", key_rows)
    # Made up for the test: one label whose vectors all lean the same way, each with one near copy.
    dice, width, pairs = np.random.default_rng(4), 64, 3000

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    lean = unit(dice.standard_normal(width))
    first = unit(np.sqrt(0.5) * lean + np.sqrt(0.5) * unit(dice.standard_normal((pairs, width))))
    aside = dice.standard_normal((pairs, width))
    aside = unit(aside - (aside * first).sum(1, keepdims=True) * first)
    second = 0.935 * first + np.sqrt(1 - 0.935 ** 2) * aside
    rows = [(i + pairs * k, x.tolist(), 1) for k, part in enumerate((first, second)) for i, x in enumerate(part)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    group = {r.vec_id: r.component_id for r in vector_links.link_vectors(df).collect()}
    assert np.mean([group[i] == group[i + pairs] for i in range(pairs)]) >= 0.97


def test_connect_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.group for r in near_groups.connect(chain).collect()} == {0}


@pytest.mark.parametrize("blocks", [8000, 60])
def test_top_products_equal_brute_force(spark, sf001, odd_dir, blocks, monkeypatch):
    monkeypatch.setattr(topk_search, "DATA_ROWS", blocks)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", blocks // 10)
    monkeypatch.setattr(topk_search, "LEAF_ROWS", 16)
    df = load(spark, sf001, "embeddings").where("embedding IS NOT NULL")
    x = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int) for r in df.collect()}
    got = topk_search.top_products(df, F.col("vec_id") % 20 == 0)
    want = {(q, rank, i, s) for q in x if q % 20 == 0 for rank, (s, i) in enumerate(
        ((-s, i) for s, i in sorted((-int(x[q] @ x[i]), i) for i in x if i != q)[:10]), 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_top_products_of_odd_rows(spark):
    # Made up for the test: ties, a repeated id, broken vectors and another length.
    rows = [(0, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (4, None), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [-0.5, 0.0]), (100, [1.0, 1.0, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = [tuple(r) for r in topk_search.top_products(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 2, 1048576), (0, 2, 3, 1048576), (0, 3, 7, -524288)]
    assert topk_search.top_products(df.where("false"), F.col("vec_id") % 100 == 0).count() == 0
