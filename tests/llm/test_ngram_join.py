"""Similarity join of texts against brute force."""

import random

import pytest

from tabspark.llm import near_groups, ngram_join
from tabspark.sources.tables import load


def brute(texts):
    """Linked texts of each id, and the smallest id in reach, copies included."""
    def grams(t):
        w = t.split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    sets, ids = {i: grams(t) for i, t in texts.items()}, sorted(texts)
    alike = {(i, j) for i in ids for j in ids if i < j and sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    root = {i: i for i in ids}
    pairs = alike | {(i, j) for i in ids for j in ids if i < j and texts[i] == texts[j]}
    while True:
        new = dict(root)
        for i, j in pairs:
            new[i] = new[j] = min(new[i], new[j])
        if new == root:
            break
        root = new
    links = {i: len({texts[b if a == i else a] for a, b in alike if i in (a, b)} - {texts[i]}) for i in ids}
    return {i: (links[i], root[i]) for i in ids}


@pytest.mark.parametrize("block_rows", [1000, 5])
def test_groups_equal_brute_force(spark, block_rows, monkeypatch):
    monkeypatch.setattr(near_groups, "BLOCK_ROWS", block_rows)
    dice = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    texts = {0: "", 1: "one two", 2: "one two", 3: " \n", 4: "one two three"}
    for group in range(25):
        base = dice.choices(words, k=dice.choice([40, 200, 900]))
        for _ in range(dice.choice([1, 2, 12])):
            own = list(base)
            for _ in range(dice.choice([0, 1, 2, 4])):
                own[dice.randrange(len(own))] = dice.choice(words)
            texts[len(texts)] = " ".join(own)
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_links, r.group_id) for r in ngram_join.join_similar(df).collect()}
    want = brute(texts)
    assert got == want
    kept = ngram_join.one_of_each_group(df.unionAll(df))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in want.values()})


def test_no_pair_just_at_the_threshold_is_lost(spark):
    rows = []
    for i in range(1500):  # 32 of 40 runs of five words are common to both texts of a pair
        words = [f"w{i}x{j}" for j in range(44)]
        rows += [(2 * i, " ".join(words[:40])), (2 * i + 1, " ".join(words[:36] + words[40:]))]
    joined = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert joined.where("n_links = 1 AND group_id = doc_id - doc_id % 2").count() == len(rows)


def test_odd_rows(spark, odd_dir):
    rows = [(None, "a b c d e f"), (None, None), (3, None), (3, "x y z u v w"), (3, "k l m n o p"), (4, "k l m n o p")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert ngram_join.one_of_each_group(df).where("doc_id IS NULL").count() == 1
    assert ngram_join.join_similar(df.where("false")).count() == 0
    assert ngram_join.one_of_each_group(load(spark, odd_dir, "documents")).count() > 0
