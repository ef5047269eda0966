"""Encoding to byte-level BPE tokens in linear time, and decoding by offsets.

An automaton finds the longest vocabulary token at each byte of a word.  The
encoder walks from left to right with those tokens.  It takes a token if merging
would leave it beside the token before it, otherwise tries its next shorter
prefix token, and steps back when none is left.  Each position fails at most
once, so the time is linear, and the result is what applying all merges in
their order gives.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabspark.llm.texts import byte_letters, map_texts, tokenizer_file
from tabspark.sources.tables import load

#: How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Encoded words, and pairs of tokens, that a task remembers before it starts afresh.
REMEMBERED = 250_000


class OffsetTable:
    """Byte strings by number, in one buffer with the offset of each."""

    def __init__(self, strings: list[bytes]):
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])

    def join(self, numbers: np.ndarray) -> bytes:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        shift = np.repeat(self.starts[numbers] - (ends - lengths), lengths)
        return self.bytes[shift + np.arange(ends[-1])].tobytes()


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        to_byte = {c: b for b, c in byte_letters().items()}
        ids = spec["model"]["vocab"]
        strings = {i: bytes(to_byte[c] for c in entry) for entry, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings |= {i: content.encode() for content, i in self.special.items()}
        self.special_pattern = regex.compile(f"({'|'.join(map(regex.escape, self.special)) or '(?!)'})")
        table = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.decoder = OffsetTable(table)
        self.numerals = OffsetTable([b"%d," % i for i in range(len(table))])

        self.merged, self.parts = {}, {}
        for left, right in spec["model"]["merges"]:
            pair = ids[left], ids[right]
            self.merged[pair] = ids[left + right]
            self.parts.setdefault(ids[left + right], pair)
        made = list(self.parts)
        if made != sorted(made):
            raise ValueError("token ids must follow the order of the merges")
        self.first_merge = made[0]
        self.length = self.decoder.lengths.tolist()

        self.tokens = ahocorasick.Automaton()
        # Frequent merges first: a node's branches are searched in the order of their insertion.
        for i in [*made, *(i for i in ids.values() if i not in self.parts)]:
            self.tokens.add_word(strings[i].decode("latin-1"), i)
        self.tokens.make_automaton()
        by_string = {strings[i]: i for i in ids.values()}
        self.shorter: list[int | None] = [None] * len(table)
        for string, i in by_string.items():
            self.shorter[i] = next((by_string[string[:n]] for n in range(len(string) - 1, 0, -1)
                                    if string[:n] in by_string), None)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = EncodedWords(self)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging keeps these two tokens apart when they are neighbours.

        Undoes their merges from the latest back.  The pieces at the border
        must never have had the chance to merge with each other first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        until = inf
        while self.merged.get((left, right), inf) >= until:
            if max(left, right) < self.first_merge:
                return True
            if left > right:
                until, left = left, self.parts[left][1]
            else:
                until, right = right + 1, self.parts[right][0]
        return False

    def encode_word(self, word: bytes) -> list[int]:
        letters, length, pairs = word.decode("latin-1"), self.length, self.pairs
        longest = [0] * (len(word) + 1)
        for end, token in self.tokens.iter_long(letters):  # one after the other
            longest[end + 1 - length[token]] = token + 1
        taken: list[int] = []
        dead = bytearray(len(word) + 1)
        at, token = 0, longest[0] - 1
        while at < len(word):
            end = at + length[token]
            if not dead[end] and (not taken or pairs.get((taken[-1], token)) or self.compatible(taken[-1], token)):
                taken.append(token)
                at = end
                if not longest[at] and at < len(word):  # off the row of longest tokens
                    longest[at] = next(self.tokens.iter_long(letters, at))[1] + 1
                token = longest[at] - 1
                continue
            token = self.shorter[token]
            while token is None:  # nothing fits here: shorten the token before
                dead[at] = 1
                last = taken.pop()
                at -= length[last]
                token = self.shorter[last]
        return taken

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special strings in it become their tokens."""
        if not any(s in text for s in self.special):
            return np.frombuffer(b"".join(map(self.words.__getitem__, WORDS.findall(text))), np.int32)
        parts = [np.array([self.special[p]], np.int32) if p in self.special else
                 np.frombuffer(b"".join(map(self.words.__getitem__, WORDS.findall(p))), np.int32)
                 for p in self.special_pattern.split(text)]
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.join(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def _coder(tokenizer_json: str) -> ByteBpe:
    """One coder a worker process: its remembered words serve all of its tasks."""
    return ByteBpe(tokenizer_json)


class EncodedWords(dict):
    """Packed ids of each word; a word that is missing is encoded and remembered."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        packed = array("i", self.bpe.encode_word(word.encode("utf-8"))).tobytes()
        if len(word) < 64:
            self[word] = packed
        return packed


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Replace ``text`` by its token ids, an array of int; empty for NULL and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        bpe = _coder(shared.value)
        return lambda texts: [[bpe.encode(t) for t in texts]]

    return map_texts(docs, start, [T.StructField(out, T.ArrayType(T.IntegerType()))], text)


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids: str = "token_ids", out: str = "text") -> DataFrame:
    """Replace an array of token ids by the text that they stand for; NULL stays NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept = [c for c in encoded.columns if c not in (ids, out)]
    schema = T.StructType([encoded.schema[c] for c in kept] + [T.StructField(out, T.StringType())])

    def run(batches):
        bpe = _coder(shared.value)
        for pdf in batches:
            texts = [None if v is None else bpe.decode(np.asarray(v, np.int64)) for v in pdf[ids]]
            yield pdf[kept].assign(**{out: texts})

    return encoded.select(*kept, ids).mapInPandas(run, schema)


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return encoding_digests(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode each whole text in one pass and keep only the digests.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of
    the decoded text in UTF-8, both in lower-case hex.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        bpe = _coder(shared.value)

        def digests(texts):
            counts, ids_hex, decoded_hex = [], [], []
            for text in texts:
                ids = bpe.encode(text)
                counts.append(len(ids))
                ids_hex.append(hashlib.sha256(bpe.numerals.join(ids)[:-1]).hexdigest())
                decoded_hex.append(hashlib.sha256(bpe.decode(ids).encode("utf-8")).hexdigest())
            return counts, ids_hex, decoded_hex

        return digests

    return map_texts(docs, start, [T.StructField("n_tokens", T.LongType()),
                                   T.StructField("ids_sha256", T.StringType()),
                                   T.StructField("decoded_sha256", T.StringType())])
