"""Remove passages that an earlier document already has, byte by byte.

Every string of WIDTH bytes is looked up in all documents.  Strings that follow
each other mostly have the same anchor, the run of ANCHOR bytes with the smallest
hash inside them, so they travel together as one short piece of text.  Equal
strings have equal anchors and meet in one group, whatever document they are
from.  Anchors are compared first, and only pieces whose anchor more than one
document has are sent.  In their group the pieces of all senders are sorted together word by word: strings
that still tie go on behind their common prefix, which is never compared again.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.sources.tables import load

WIDTH, ANCHOR = 50, 20
#: Bytes of text that a task cuts into pieces at a time, and that one group gets, about.
SLICE_BYTES, GROUP_BYTES = 4_000_000, 2_000_000
#: Text whose anchors are compared by one task, about.
ANCHOR_BYTES = 32_000_000

_DICE = np.random.default_rng(29)
_LETTERS = _DICE.integers(0, 2 ** 64, 256, dtype=np.uint64)
_STEPS = _DICE.integers(0, 2 ** 64, 6, dtype=np.uint64) | np.uint64(1)


def anchors(data: np.ndarray) -> np.ndarray:
    """Smallest hash of ANCHOR bytes inside the WIDTH bytes from each position on."""
    two = (h := _LETTERS[data])[:-1] * _STEPS[0] + h[1:]
    four = two[:-2] * _STEPS[1] + two[2:]
    eight = four[:-4] * _STEPS[2] + four[4:]
    sixteen = eight[:-8] * _STEPS[3] + eight[8:]
    least = sixteen[:-4] * _STEPS[4] + four[16:]
    least ^= least >> np.uint64(31)
    least *= _STEPS[5]
    least ^= least >> np.uint64(29)
    reach, want = 1, WIDTH - ANCHOR + 1
    while reach < want:
        step = min(reach, want - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges given by their starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def cut_pieces(texts: list[bytes]):
    """Pieces of some texts: number of the text, start in the joined bytes, strings
    in the piece and anchor, with the joined bytes and each text's start in them."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    offsets, none = np.cumsum(lengths) - lengths, np.zeros(0, np.int64)
    if len(data) < WIDTH:
        return none.astype(np.int32), none, none, none.astype(np.uint64), data, offsets
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    least = anchors(data)
    inside = np.flatnonzero(owner[:len(least)] == owner[WIDTH - 1:])  # not across two texts
    least = least[inside]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(inside) > 1) | (least[1:] != least[:-1])])[:len(inside)])
    strings = np.diff(np.append(first, len(inside)))
    return owner[inside[first]], inside[first], strings, least[first], data, offsets


def each_group(group: np.ndarray, *columns: np.ndarray):
    """The group's number and its part of every column, for rows sorted by group."""
    borders = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else []
    for a, b in zip(borders[:-1], borders[1:]):
        yield int(group[a]), *(c[a:b] for c in columns)


def by_place(numbers: np.ndarray) -> bytes:
    """All first bytes of some 32-bit numbers, then all second ones, and so on: packs well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def slices(pdf: pd.DataFrame):
    """Parts of a frame with about SLICE_BYTES of ``data`` each."""
    size = pdf["data"].map(len).cumsum() // SLICE_BYTES
    for _, part in pdf.groupby(size, sort=False):
        yield part


def first_owners(data: np.ndarray, at: np.ndarray, group: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id among equal strings of each group, for strings that start ``at``.

    The strings are sorted by eight bytes at a time.  Those that are alone with
    their prefix leave; the others go on with the next bytes.
    """
    least, open_ = ids.copy(), np.arange(len(at))
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    for offset in [*range(0, WIDTH - 8, 8), WIDTH - 8]:
        word = words[at[open_] + offset].astype(np.uint64)
        order = np.lexsort((word, group[open_]))
        open_, word = open_[order], word[order]
        new = np.concatenate([[True], (word[1:] != word[:-1]) | (group[open_[1:]] != group[open_[:-1]])])[:len(open_)]
        number = np.cumsum(new) - 1
        tied = np.bincount(number, minlength=1)[number] > 1
        group = group.copy()
        group[open_] = number
        open_ = open_[tied]
        if not len(open_):
            return least
    borders = np.flatnonzero(np.concatenate([[True], group[open_[1:]] != group[open_[:-1]]]))
    sizes = np.diff(np.append(borders, len(open_)))
    least[open_] = np.repeat(np.minimum.reduceat(ids[open_], borders), sizes)
    return least


def repeated_in_group(ids, keys, starts, strings, tags, data) -> pd.DataFrame:
    """Ranges of each text (``key``, ``start``, ``stop``) whose strings occur under a smaller id."""
    offsets = np.cumsum(strings + WIDTH - 1) - (strings + WIDTH - 1)
    order = np.lexsort((ids, tags))
    borders = np.flatnonzero(np.concatenate([[True], tags[order[1:]] != tags[order[:-1]]]))
    sizes = np.diff(np.append(borders, len(order)))
    shared = np.repeat(ids[order[borders]] != ids[order[borders + sizes - 1]], sizes)
    order = order[shared]  # anchors of one document alone repeat nothing
    if not len(order):
        return pd.DataFrame({"key": [], "start": [], "stop": []}).astype("int64")
    ids, keys, starts, strings, tags, offsets = (x[order] for x in (ids, keys, starts, strings, tags, offsets))
    # Equal pieces are looked up once; ids ascend within a tag, so the first has the smallest.
    raw, seen = data.tobytes(), {}
    piece = np.array([seen.setdefault((t, raw[o:o + n]), i) for i, (t, o, n) in enumerate(
        zip(tags.tolist(), offsets.tolist(), (strings + WIDTH - 1).tolist()))])
    unique = np.flatnonzero(piece == np.arange(len(piece)))
    count = strings[unique]
    places = np.zeros(len(piece), np.int64)
    places[unique] = np.cumsum(count) - count
    first = first_owners(data, spread(offsets[unique], count), np.repeat(tags[unique].astype(np.int64), count),
                         np.repeat(ids[unique], count))
    repeated = first[spread(places[piece], strings)] < np.repeat(ids, strings)
    within = spread(starts.astype(np.int64), strings)
    owner = np.repeat(np.arange(len(strings)), strings)
    at = np.flatnonzero(repeated)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(owner[at]) > 0)])[:len(at)])
    last = np.append(new[1:], len(at))[:len(new)] - 1
    return pd.DataFrame({"key": keys[owner[at[new]]], "start": within[at[new]], "stop": within[at[last]] + WIDTH})


def shared_anchors(docs: DataFrame, groups: int) -> DataFrame:
    """Tags (``tags``) of each text's anchors that texts with another id have too."""
    def send(batches):
        press = zstandard.ZstdCompressor(level=3)
        for part in (part for pdf in batches for part in slices(pdf)):
            ids, keys = part["doc_id"].to_numpy(np.int64), part["key"].to_numpy(np.int64)
            owner, _, _, anchor, _, _ = cut_pieces(list(part["data"]))
            group, tags = (anchor >> np.uint64(40)) % np.uint64(groups), anchor.astype(np.uint32)
            order = np.lexsort((tags, group))
            rows = []
            for number, short, tag in each_group(group[order], owner[order], tags[order]):
                own, short = np.unique(short, return_inverse=True)
                steps = np.diff(tag, prepend=np.uint32(0))  # sorted: small steps pack better
                rows.append((number, ids[own].tobytes(), keys[own].tobytes(), press.compress(
                    by_place(steps) + by_place(short.astype(np.uint32))), len(tag)))
            yield pd.DataFrame(rows, columns=["group", "ids", "keys", "pieces", "n"])

    def receive(pdf):
        ids, keys, tags = [], [], []
        for row in pdf.itertuples(index=False):
            raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(row.pieces), np.uint8)
            steps, short = (np.ascontiguousarray(x.T).view(np.uint32).ravel() for x in raw.reshape(2, 4, row.n))
            tags.append(np.cumsum(steps, dtype=np.uint32))
            ids.append(np.frombuffer(row.ids, np.int64)[short])
            keys.append(np.frombuffer(row.keys, np.int64)[short])
        ids, keys, tags = map(np.concatenate, (ids, keys, tags))
        order = np.lexsort((ids, tags))
        borders = np.flatnonzero(np.concatenate([[True], tags[order[1:]] != tags[order[:-1]]]))
        sizes = np.diff(np.append(borders, len(order)))
        order = order[np.repeat(ids[order[borders]] != ids[order[borders + sizes - 1]], sizes)]
        order = order[np.lexsort((tags[order], keys[order]))]
        keys, tags = keys[order], tags[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (tags[1:] != tags[:-1])])[:len(order)]
        return pd.DataFrame({"key": keys[new], "tag": tags[new].view(np.int32)})

    sent = docs.mapInPandas(send, "group long, ids binary, keys binary, pieces binary, n long")
    return (sent.groupBy("group").applyInPandas(receive, "key long, tag int")
            .groupBy("key").agg(F.collect_list("tag").alias("tags")))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Ranges of bytes (``key``, ``start``, ``stop``) that documents with a smaller
    ``doc_id`` have too.  ``docs`` has ``doc_id``, ``data`` (binary) and ``key``, a
    hash of both."""
    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    groups = max(1, ceil(size / GROUP_BYTES))
    shared = shared_anchors(docs.where("doc_id IS NOT NULL").select("doc_id", "key", "data"),
                            max(1, ceil(size / ANCHOR_BYTES)))

    def send(batches):
        press = zstandard.ZstdCompressor(level=3)
        for part in (part for pdf in batches for part in slices(pdf)):
            ids, keys = part["doc_id"].to_numpy(np.int64), part["key"].to_numpy(np.int64)
            owner, at, strings, anchor, data, offsets = cut_pieces(list(part["data"]))
            wanted = np.concatenate([np.asarray(tags, np.int32).view(np.uint32).astype(np.int64) | i << 32
                                     for i, tags in enumerate(part["tags"])])
            group = (anchor >> np.uint64(32)) % np.uint64(groups)
            tags = anchor.astype(np.uint32)
            sent = np.flatnonzero(np.isin(owner.astype(np.int64) << 32 | tags, wanted))
            order = sent[np.lexsort((tags[sent], group[sent]))]
            rows = []
            for number, short, start, count, tag in each_group(*(x[order] for x in (group, owner, at, strings, tags))):
                bytes_ = data[spread(start, count + WIDTH - 1)]
                start = start - offsets[short]
                own, short = np.unique(short, return_inverse=True)
                rows.append((number, ids[own].tobytes(), keys[own].tobytes(), press.compress(b"".join(
                    [*(x.astype(np.int32).tobytes() for x in (short, start, count)), tag.tobytes(), bytes_.tobytes()])),
                    len(tag)))
            yield pd.DataFrame(rows, columns=["group", "ids", "keys", "pieces", "n"])

    def receive(pdf):
        parts = []
        for row in pdf.itertuples(index=False):
            raw = zstandard.ZstdDecompressor().decompress(row.pieces)
            short, starts, strings, tags = (np.frombuffer(raw, kind, row.n, i * 4 * row.n) for i, kind in enumerate(
                (np.int32, np.int32, np.int32, np.uint32)))
            parts.append((np.frombuffer(row.ids, np.int64)[short], np.frombuffer(row.keys, np.int64)[short], starts,
                          strings, tags, np.frombuffer(raw, np.uint8, offset=16 * row.n)))
        return repeated_in_group(*map(np.concatenate, zip(*parts)))

    sent = docs.join(shared, "key").select("doc_id", "key", "data", "tags").mapInPandas(
        send, "group long, ids binary, keys binary, pieces binary, n long")
    return sent.groupBy("group").applyInPandas(receive, "key long, start long, stop long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that earlier documents have.

    A byte goes if a string of WIDTH bytes over it also starts in a document with
    a smaller ``doc_id``; strings are judged on the texts as given.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the other bytes.  NULL counts as an empty text; a document without
    an id keeps everything and takes nothing from others.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select("doc_id", data.alias("data")).withColumn("key", F.xxhash64("doc_id", "data"))
    # One plan from here on, so that both joins read the same shuffled texts.
    spans = find_repeats(keyed).groupBy("key").agg(
        F.collect_set(F.col("start") * F.lit(1 << 32) + F.col("stop")).alias("spans"))

    def strip(batches):
        for pdf in batches:
            removed, runs, kept = [], [], []
            for raw, found in zip(pdf["data"], pdf["spans"]):
                edge = np.zeros(len(raw) + 1, np.int32)
                if found is not None:
                    packed = np.asarray(found, np.int64)
                    np.add.at(edge, packed >> 32, 1)
                    np.add.at(edge, packed & 0xFFFFFFFF, -1)
                gone = np.cumsum(edge)[:-1] > 0
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_bytes": pdf["data"].map(len).astype("int64"),
                                "n_removed": removed, "n_spans": runs, "kept": kept})

    return keyed.join(spans, "key", "left").select("doc_id", "data", "spans").mapInPandas(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each document, and a digest of what stays."""
    stripped = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
