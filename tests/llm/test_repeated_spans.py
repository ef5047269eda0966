"""Removed passages against brute force."""

import hashlib
import random

import pytest

from tabspark.llm import repeated_spans
from tabspark.sources.tables import load


def brute(rows):
    first = {}
    for i, t in sorted((i, t) for i, t in rows if i is not None):
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    out = []
    for i, t in rows:
        gone = bytearray(len(t))
        for p in range(len(t) - 49 if i is not None else 0):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        runs = sum(1 for p in range(len(t)) if gone[p] and (not p or not gone[p - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def check(df):
    rows = [(r.doc_id, (r.text or "").encode()) for r in df.select("doc_id", "text").collect()]
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in repeated_spans.remove_repeats(df).collect()]
    assert sorted(got, key=str) == brute(rows)


@pytest.mark.parametrize("group_bytes", [2_000_000, 3_000])
def test_small_texts(spark, group_bytes, monkeypatch):
    monkeypatch.setattr(repeated_spans, "GROUP_BYTES", group_bytes)
    dice = random.Random(4)

    def prose(n):
        return "".join(dice.choices("abcdefghij é", k=n))

    shared = [prose(n) for n in (49, 50, 51, 60, 300, 2000)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 500, "x" * 51, "ab" * 200, "ba" * 300, shared[4], shared[4]]
    for _ in range(60):
        texts.append("".join(prose(dice.randint(0, 80)) + dice.choice(shared) for _ in range(dice.randint(0, 4))))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, shared[5], 1), (9, shared[5], 1), (9, shared[5], 1)]
    dice.shuffle(rows)
    check(spark.createDataFrame(rows, "doc_id long, text string, key int"))
    assert repeated_spans.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, sf0001):
    check(load(spark, sf0001, "documents"))
