"""Token ids of a corpus in compact files, in the order of the documents.

Ids are packed by Simple-8b.  The top four bits of a 64-bit word select one of
the ``LAYOUTS``, how many ids of how many bits the rest holds.  An id too large
for its place is escaped: the place holds only ones, and the id follows in the
block's list of escapes.  A block holds whole documents and the length of each,
so that all of its words are decoded at once by array operations, layout by
layout, and any document is a slice of the result.

Blocks are rows of Parquet files, which Spark commits as a whole: a task that is
lost and repeated leaves no trace.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tabspark.llm.byte_bpe import _coder
from tabspark.llm.texts import byte_letters, tokenizer_file
from tabspark.session import checkpoint_dir
from tabspark.sources.tables import load

#: (ids in a word, bits of each), by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60)]
COUNTS = np.array([count for count, _ in LAYOUTS])

#: A block is closed once it holds this many ids; one long document can make it longer.
BLOCK_IDS = 65_536

BLOCK = T.StructType([
    T.StructField("part", T.IntegerType()),  # place of the file in the order of documents
    T.StructField("start", T.LongType()),  # ids before the block in its file
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("lengths", T.ArrayType(T.LongType())),  # ids of each document
    T.StructField("n_ids", T.LongType()),
    T.StructField("words", T.BinaryType()),
    T.StructField("escapes", T.BinaryType()),
])

#: How byte-level vocabularies split text into words before merging.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
    """The words and escapes of unsigned 32-bit ``ids``."""
    n = len(ids)
    padded = np.concatenate([ids, np.full(COUNTS.max(), 2**32 - 1, np.uint32)])
    # At each id, the layout that takes the fewest bytes an id if a word starts
    # there: that size in 1/4096, with the selector in the last four bits.
    best = np.full(n, 2**31 - 1, np.int32)
    for selector, (count, bits) in enumerate(LAYOUTS):
        size = np.zeros(n, np.int32)
        if bits < 32:
            escapes = np.zeros(len(padded) + 1, np.int32)
            np.cumsum(padded >= np.uint32((1 << bits) - 1), dtype=np.int32, out=escapes[1:])
            np.subtract(escapes[count:count + n], escapes[:n], out=size)
            size *= np.int32(4 * 4096 // count * 16)
        size += np.int32(8 * 4096 // count * 16 + selector)
        np.minimum(best, size, out=best)
    best &= 15
    starts, at, step = [], 0, COUNTS[best].tolist()
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    selectors = best[starts]
    words, escaped = np.zeros(len(starts), np.uint64), np.zeros(len(padded), bool)
    for selector in np.unique(selectors):
        count, bits = LAYOUTS[selector]
        here = np.flatnonzero(selectors == selector)
        word = np.full(len(here), int(selector) << 60, np.uint64)
        ones = np.uint64((1 << bits) - 1)
        for place in range(count):
            at = starts[here] + place
            held = padded[at].astype(np.uint64)
            escaped[at] = held >= ones
            word |= np.minimum(held, ones) << np.uint64(place * bits)
        words[here] = word
    return words.astype("<u8").tobytes(), ids[escaped[:n]].astype("<u4").tobytes()


def unpack(words: bytes, escapes: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    coded = np.frombuffer(words, "<u8")
    selectors = (coded >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    ids, escaped = np.zeros(ends[-1] if n else 0, "<u4"), np.zeros(ends[-1] if n else 0, bool)
    for selector in np.unique(selectors):
        count, bits = LAYOUTS[selector]
        here = selectors == selector
        ones = np.uint64((1 << bits) - 1)
        held = (coded[here][:, None] >> (np.arange(count) * bits).astype(np.uint64)) & ones
        places = (ends[here] - count)[:, None] + np.arange(count)
        ids[places], escaped[places] = held, held == ones
    ids = ids[:n]
    ids[escaped[:n]] = np.frombuffer(escapes, "<u4")
    return ids


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, special strings in it included."""
    spec, to_byte = json.loads(tokenizer_json), {c: b for b, c in byte_letters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, entry)): i for entry, i in spec["model"]["vocab"].items() if entry not in special}
    coder = tiktoken.Encoding("texts", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return coder.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its search for words gives up on very long runs of spaces
            return _coder(tokenizer_json).encode(text).astype(np.uint32)

    return encode


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int) -> None:
    """Encode each whole ``text``, append ``end_id``, and write the ids to a new folder.

    Documents follow by ``doc_id``, NULL first; those that share one follow by a
    hash of their texts, so reruns write the same ids.  NULL and empty texts give
    the end id alone.  Other columns are left out.  An empty table writes no blocks.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches):
        encode, end = encoder(shared.value), np.array([end_id], np.uint32)
        part, start, names, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block():
            words, escapes = pack(np.concatenate([piece for text in ids for piece in (text, end)]))
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "doc_ids": names, "lengths": [len(text) + 1 for text in ids],
                "n_ids": held, "words": words, "escapes": escapes}], schema=to_arrow_schema(BLOCK))

        for batch in batches:
            for name, text in zip(*batch.columns):
                names.append(name.as_py())
                ids.append(encode(text.as_py() or ""))
                held += len(ids[-1]) + 1
                if held >= BLOCK_IDS:
                    yield block()
                    start, names, ids, held = start + held, [], [], 0
        if names:
            yield block()

    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents as written: ``doc_id``, ``start`` (number of ids before it in the
    whole corpus) and ``ids``, unsigned 32-bit little-endian integers as binary."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect())  # one row a written file
    before = list(accumulate((n for _, n in sizes), initial=0))
    shared = spark.sparkContext.broadcast({part: start for (part, _), start in zip(sizes, before)})

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                lengths = block["lengths"].values.to_numpy()
                ids = unpack(block["words"].as_py(), block["escapes"].as_py(), block["n_ids"].as_py())
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                start = shared.value[block["part"].as_py()] + block["start"].as_py()
                packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
                    None, pa.py_buffer((4 * offsets).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([block["doc_ids"].values, pa.array(start + offsets[:-1]),
                                                  packed.cast(pa.binary())], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, and read back where each starts, its
    length and a checksum of its ids."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
