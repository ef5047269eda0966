"""Exact token counts of whole texts, without encoding most of their words.

Many words are one token of the vocabulary as a whole.  Which strings these are
is proved once, on the driver, by encoding every vocabulary entry alone.  In
the tasks, a word found in that table counts as one token; only the other words
go through the merges.
"""

from __future__ import annotations

import json
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tabspark.llm.texts import byte_letters, map_texts, tokenizer_file
from tabspark.sources.tables import load

#: Counts of merged words that a task remembers before it starts afresh.
REMEMBERED = 250_000

#: Letters other than Latin ones, punctuation and ideographs.
RARE = regex.compile(r"[^\u0000-\u02ff\u2010-\u205e\u4e00-\u9fa5]")


def whole_tokens(tokenizer_json: str) -> set[str]:
    """Words that encode to exactly one token, of those the vocabulary holds."""
    model = Tokenizer.from_str(tokenizer_json).model
    spec = json.loads(tokenizer_json)["model"]
    end = spec.get("end_of_word_suffix") or ""
    to_byte = {c: b for b, c in byte_letters().items()}
    found = set()
    for entry in spec["vocab"]:
        word = entry.removesuffix(end)
        if entry.endswith(end) and word and len(model.tokenize(word)) == 1:
            try:
                found.add(bytes(to_byte[c] for c in word).decode("utf-8"))
            except (KeyError, UnicodeDecodeError):  # part of a character: never a word of a text
                continue
    return found


class WordCounts(dict):
    """Tokens of each word; a word that is missing is merged and remembered."""

    def __init__(self, whole: frozenset[str], model):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.model, self.letters = whole, model, byte_letters()

    def __missing__(self, word: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        count = len(self.model.tokenize("".join(map(self.letters.__getitem__, word.encode("utf-8")))))
        if len(word) < 64:
            self[word] = count
        return count


@lru_cache(maxsize=1)
def _word_counts(tokenizer_json: str, whole: frozenset[str]) -> WordCounts:
    """One table a worker process: its remembered words serve all of its tasks."""
    return WordCounts(whole, Tokenizer.from_str(tokenizer_json).model)


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add ``out``, the number of tokens of the whole text, for a tokenizer that
    puts text into lower case, drops white space and marks the ends of words.

    Equals the length of the library's encoding without begin or end tokens.
    The strings of special tokens count as one token each, as the library has
    it.  NULL and empty texts have 0 tokens.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((tokenizer_json, frozenset(whole_tokens(tokenizer_json))))

    def start():
        source, whole = shared.value
        spec, counts, normalizer = json.loads(source), _word_counts(source, whole), Tokenizer.from_str(source).normalizer
        words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))

        def count(text: str) -> int:
            total = 0
            if "<|" in text:
                total = len(special.findall(text))
                return total + sum(count_plain(part) for part in special.split(text))
            return count_plain(text)

        def count_plain(text: str) -> int:
            # The library has its own tables of rare letters and accents; for the others, Python is faster.
            text = normalizer.normalize_str(text) if RARE.search(text) else text.lower()
            return sum(map(counts.__getitem__, words.findall(text)))

        return lambda texts: [[count(t) for t in texts]]

    return map_texts(docs, start, [T.StructField(out, T.LongType())], text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
