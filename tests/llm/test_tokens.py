"""Token counts, encodings and decodings against the tokenizers library."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from tabspark.llm import byte_bpe, token_counts
from tabspark.llm.texts import tokenizer_file
from tabspark.sources.tables import load

# Made up for the test: odd spacing, scripts, special strings and very long words.
ODD = [None, "", " ", "\n\n  a", "It's We'LL they've 12345 !!??", "a<|endoftext|>b <|endoftext|>", "<|startoftext|> x <|end",
       "ΟΔΟΣ İstanbul É é ß", "日本語\U0001f600\U0001f600 क्ष", "a" * 5000, "ab" * 3000 + "!" * 999,
       "  x​ y\t\tz ", "\x00\x1f�"]


def texts():
    dice = random.Random(5)
    letters = "aeinorst  THE.,'\n!$%0123éñß中"
    return ODD + ["".join(dice.choices(letters, k=dice.randint(1, 200))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())] + [(None, "The the", "x")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(docs):
    source = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(source)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, source).collect() if r.doc_id is not None}
    for i, t in enumerate(texts()):
        assert got[i] == len(library.encode(t or "", add_special_tokens=False).ids), repr(t)[:80]


def test_rare_letters_count_as_in_the_library(spark):
    source = tokenizer_file("word_bpe_49k.json")
    rare = ["\u1dfa\u0e38x", "A\u0301\u0323 x", "\ua7cb\u1c89", "\U00010d50a", "ΟΔΟΣ İ", "\u0e38\u1dfa"]
    library = Tokenizer.from_str(source)
    docs = spark.createDataFrame(list(enumerate(rare)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, source).collect()}
    assert [got[i] for i in range(len(rare))] == [len(library.encode(t, add_special_tokens=False).ids) for t in rare]


def test_encodings_equal_the_library_and_decode(docs):
    source = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(source)
    encoded = byte_bpe.encode_texts(docs, source)
    got = {r.doc_id: r.token_ids for r in encoded.collect() if r.doc_id is not None}
    back = {r.doc_id: r.text for r in byte_bpe.decode_ids(encoded, source).collect() if r.doc_id is not None}
    for i, t in enumerate(texts()):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i] == ids, repr(t)[:80]
        assert back[i] == library.decode(ids, skip_special_tokens=False) == (t or "")


def test_documents_equal_the_library(spark, sf001):
    wide = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    byte = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in load(spark, sf001, "documents").collect()}
    for r in token_counts.document_token_counts(spark, sf001).collect():
        n = len(wide.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)
    for r in byte_bpe.document_encodings(spark, sf001).collect():
        ids = byte.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(spark, docs):
    none = docs.where("false")
    assert token_counts.count_tokens(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert byte_bpe.encoding_digests(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
