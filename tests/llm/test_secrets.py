"""Secret scans on documents and on made-up credentials, and the whole pipeline."""

import random
import re

import pytest

import corpus_pipeline
from tabspark.llm import secrets
from tabspark.sources.tables import load


@pytest.fixture(scope="module")
def scanner(spark, sf001):
    return secrets.train_scanner(load(spark, sf001, "documents"))


def test_new_secrets_are_found_and_other_numbers_left_alone(spark, scanner):
    dice = random.Random(9)  # the credentials below are made up for the test
    rows = []
    for i in range(40):
        rows.append((i, f'onthe ed token = "{dice.randbytes(20).hex()}" re the and', "x"))
        rows.append((100 + i, f"that was in {dice.randrange(10 ** 15, 10 ** 16)} of the", "x"))
    rows += [(200, None, "x"), (201, "", "x"), (None, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs, scanner).collect()}
    assert sum(found[i].is_secret for i in range(40)) >= 38
    assert sum(found[100 + i].is_secret for i in range(40)) == 0
    assert set(found) == {r[0] for r in rows[:80]}
    masked = secrets.mask_secrets(docs, scanner)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[200] is None and texts[201] == "" and texts[100] == dict((r[0], r[1]) for r in rows)[100]
    assert sum('"[SECRET]"' in texts[i] for i in range(40)) >= 38


def test_passwords_of_any_length_and_characters_are_found(spark, scanner):
    # The credentials below are made up for the test.
    values = {'my password = "hunter2!" and': "hunter2!", "db_password=Tr0ub4dor&3, of": "Tr0ub4dor&3",
              'api_key: "abc-def.ghi" the': "abc-def.ghi"}
    for text, value in values.items():
        [(start, end, score)] = scanner.scan(text)
        assert text[start:end] == value and score >= 0.5
    masked = secrets.mask_secrets(spark.createDataFrame([(t,) for t in values], "text string"), scanner)
    assert [r.text for r in masked.collect()] == [t.replace(v, "[SECRET]") for t, v in values.items()]
    assert secrets.candidates("password = 'it is \\'x\\' 1' token: str") == [(12, 25), (34, 37)]
    assert secrets.candidates('password: "" and token =') == []


def test_no_findings_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "plain words only"), (2, None)], "doc_id long, text string")
    for df in (docs, docs.where("false")):
        assert secrets.find_secrets(df, secrets.train_scanner(df)).count() == 0


def test_pipeline_keeps_columns_and_encodes(spark, sf001):
    docs = load(spark, sf001, "documents")
    last = corpus_pipeline.run(spark, sf001)
    assert set(last.columns) == set(docs.columns) - {"text"} | {"token_ids"}
    assert 0 < last.where("size(token_ids) > 0").count() == last.count()
    masked = corpus_pipeline.mask_secrets(spark, docs, sf001)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert not [r for r in masked.collect() if re.search(r'token = "[0-9a-f]{40}"', r.text or "")]
