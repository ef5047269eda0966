"""Spelling variants against comparing every word with every other."""

import random

import pytest

from tabspark.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(counts: dict[str, int], times: int = 2) -> dict[str, tuple]:
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def check(spark, counts: dict[str, int]):
    rows = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()] + [(None, 9, "x")], "word string, times int, n string")
    words = rows.selectExpr("word", "n", "explode(sequence(1, times))")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == by_comparing_all({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})


@pytest.mark.parametrize("limit, letters", [(20_000, 30_000), (4, 40)])
def test_equal_to_comparing_all(spark, monkeypatch, limit, letters):
    """Also with groups that are too large, so that intervals are halved again."""
    monkeypatch.setattr(spelling, "GROUP_WORDS", limit)
    dice = random.Random(3)
    made = {"".join(dice.choices("abé", k=dice.choice([4, 5, 6, 7]))): dice.choice([2, 3, 4, 8, 20, 50]) for _ in range(500)}
    check(spark, made | {"a" * 400: 3, "a" * 401: 7, "straße": 3, "strasse": 9, "alone": 3})


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Éa BÉ-x́ Straße2b", "c"), (2, None, "c"), (3, "12 日本", "c"), (None, "", "c")],
                                 "doc_id long, text string, word string")
    assert [tuple(r) for r in spelling.latin_words(docs).collect()] == [(1, w) for w in ["Éa", "bÉ", "x", "straße", "b"]]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
