"""Token files give back the ids that the tokenizers library finds."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabspark.llm import token_files
from tabspark.llm.texts import tokenizer_file
from tabspark.sources.tables import load

# Made up for the test: special strings, odd letters, and very long runs.
TEXTS = [None, "", "It's  a<|endoftext|>b\n\n \x00", "日本語 क्ष É½²", " " * 1_000_000 + "x", "!!!" * 70_000, "the same", "the same"]


@pytest.mark.parametrize("below", [1, 2, 9, 300, 50_000, 2**32])
@pytest.mark.parametrize("n", [0, 1, 59, 61, 5000])
def test_packed_ids_come_back(below, n):
    ids = np.random.default_rng(n).integers(0, below, n).astype(np.uint32)
    words, escapes = token_files.pack(ids)
    assert (token_files.unpack(words, escapes, n) == ids).all()
    assert len(words) + len(escapes) <= 8 * n + 8


def expected(rows):
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    start = 0
    for name, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        yield name, start, ids.tobytes()
        start += len(ids)


def test_odd_texts_and_repeated_ids(spark, tmp_path):
    rows = [(5 * i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (35, "the same", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), f"{tmp_path}/ids", end_id=2)
    got = [tuple(r) for r in token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()]
    in_order = sorted(((r[0], r[1]) for r in rows), key=lambda r: -1 if r[0] is None else r[0])
    assert [(a, b, bytes(c)) for a, b, c in got] == list(expected(in_order))


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), f"{tmp_path}/ids", end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/ids").count() == 0


def test_documents(spark, odd_dir):
    rows = sorted((r.doc_id, r.text) for r in load(spark, odd_dir, "documents").fillna("", "text").collect())
    got = token_files.document_token_files(spark, odd_dir).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(a, b, len(c) // 4, zlib.crc32(c)) for a, b, c in expected(rows)]
