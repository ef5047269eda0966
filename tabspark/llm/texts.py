"""Helpers shared by the operators on whole texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts turned into Python strings at a time, so that a batch of very long
#: ones stays small in a worker's memory.
TEXTS_AT_A_TIME = 256


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], Sequence]],
              fields: Sequence[T.StructField], text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``fields`` computed from the whole ``text`` of each row.

    ``start`` runs once per task and returns a function from a list of texts to
    one sequence per field.  A NULL text counts as empty.  The other columns
    pass through; one that is named like a new field is replaced by it.
    """
    new = {f.name for f in fields}
    kept = [c for c in docs.columns if c not in new and (keep_text or c != text)]
    schema = T.StructType([docs.schema[c] for c in kept] + list(fields))
    kinds = [to_arrow_type(f.dataType) for f in fields]
    columns = kept if keep_text else [*kept, text]

    def run(batches):
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(at, TEXTS_AT_A_TIME)
                made = work([t or "" for t in part.column(columns.index(text)).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))]
                    + [pa.array(v, type=k) for v, k in zip(made, kinds)],
                    names=[*kept, *[f.name for f in fields]])

    return docs.select(*columns).mapInArrow(run, schema)


def bounded_sample(rows: DataFrame, size: int, seed: int = 7, keys: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """About ``size`` rows, and never more, chosen by a hash of ``keys``.

    Reruns choose the same rows.  Only the chosen rows are shuffled.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 40)) / float(1 << 40)
    share = size / max(rows.count(), 1)
    return rows.where(chance < 0.98 * share).orderBy(F.xxhash64(F.lit(seed), *keys)).limit(size)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
