"""Spelling variants of words: which words differ by one letter, and from which common form.

Two words of which one has ``length`` letters and the other as many or one more
differ inside some interval of the shorter one, and agree outside it.  Spark
brings together the words that agree outside an interval.  Intervals are halves
of words at first; where too many words meet, they are halved again, down to one
letter, where no more words than letters can meet.

Inside such a group, a bitset for every position and letter says which words
have that letter there.  One pass over the letters of a word then tracks three
sets of words at once, 64 words to a machine word: those equal so far, those
with one letter replaced, and those with one letter more, whose positions are
shifted by one from there on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.session import cut_lineage

#: Words of the Latin alphabet with its accented letters.
LATIN_RUNS = "[A-Za-zÀ-ÿ]+"

#: Words that may agree outside an interval before it is halved again.
GROUP_WORDS = 20_000

#: Small groups are indexed together until they have this many letters.
BLOCK_LETTERS = 30_000

#: Bitset words of all query words that are worked on together.
SET_WORDS = 500_000


def latin_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each Latin word of each whole ``text``, with ``word`` in place of
    the text; only A to Z become lower case.  NULL and texts without words give no row."""
    kept = [c for c in docs.columns if c not in (text, "word")]
    runs = F.regexp_extract_all(text, F.lit(LATIN_RUNS), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(*kept, F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


class PositionIndex:
    """Bitsets of the words that have each letter at each position.

    ``rests`` are the parts of the words inside the interval, ``width`` or one
    more letters long, and ``groups`` numbers the runs of words that agree outside it.
    """

    def __init__(self, rests: np.ndarray, width: int, groups: np.ndarray):
        letters = np.array(rests, dtype=f"U{width + 1}").view(np.uint32).reshape(len(rests), width + 1)
        alphabet, codes = np.unique(letters, return_inverse=True)
        self.codes, self.width, self.groups = codes.reshape(letters.shape), width, groups
        self.has = [self._bits(self.codes[:, at] == np.arange(len(alphabet))[:, None]) for at in range(width + 1)]
        self.longer = letters[:, width] != 0
        self.of_length = self._bits(~self.longer[None])[0], self._bits(self.longer[None])[0]

    @staticmethod
    def _bits(flags: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
        padded[:, :flags.shape[1]] = flags
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def near(self, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all pairs of near words, in both directions.

        A letter can be added in several places with the same result, such as in
        "aa".  The last such place counts, so unless the interval lies ``at_end``,
        a letter added behind it is left to the next interval.
        """
        asks = np.flatnonzero(~self.longer)
        step = max(1, SET_WORDS // len(self.of_length[0]))
        found = [self._near(asks[at:at + step], at_end) for at in range(0, len(asks), step)]
        return tuple(map(np.concatenate, zip(*found))) if found else (asks, asks)

    def _near(self, asks: np.ndarray, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
        groups, which = np.unique(self.groups[asks], return_inverse=True)
        equal = self._bits(self.groups == groups[:, None])[which]
        replaced, added = np.zeros_like(equal), np.zeros_like(equal)
        for at in range(self.width):
            letter = self.codes[asks, at]
            here = self.has[at][letter]
            added = (added | equal) & self.has[at + 1][letter]
            replaced = (replaced & here) | (equal & ~here)
            equal &= here
        added = added | equal if at_end else added & ~equal
        a, b = self._members(replaced & self.of_length[0])
        short, long = self._members(added & self.of_length[1])
        return np.concatenate([asks[a], asks[short], long]), np.concatenate([b, long, asks[short]])

    @staticmethod
    def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, word = np.nonzero(sets)
        bits = np.unpackbits(sets[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        return row[which], word[which] * 64 + bit


def _near_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """For each word with near ones in the block: their number, and the most frequent one."""
    index = PositionIndex(block["rest"].to_numpy(), int(block["width"].iloc[0]), block["group"].to_numpy())
    word, near = index.near(bool(block["at_end"].iloc[0]))
    pairs = pd.DataFrame({"word": block["word"].to_numpy()[word], "form": block["word"].to_numpy()[near],
                          "form_n": block["n"].to_numpy()[near]})
    pairs = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True], kind="stable")
    first = pairs.drop_duplicates("word")
    return first.assign(n_near=pairs.groupby("word", sort=True).size().to_numpy())


def _near_by_blocks(batches):
    """Cut sorted rows into blocks of whole groups with intervals of one width."""
    kinds, held = ["width", "at_end"], None
    for rows in batches:
        held = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if len(held) * (held["width"].iloc[-1] + 1) < BLOCK_LETTERS:
            continue
        complete = (held["key"] != held["key"].iloc[-1]).to_numpy()
        yield from _blocks(held[complete], kinds)
        held = held[~complete]
    if held is not None:
        yield from _blocks(held, kinds)


def _blocks(rows: pd.DataFrame, kinds: list[str]):
    for (width, _), part in rows.groupby(kinds, sort=False):
        group = (part["key"] != part["key"].shift()).cumsum().to_numpy()
        alone = np.bincount(group)[group] == 1
        part, group = part[~alone].assign(group=group[~alone]), group[~alone]
        while len(part):
            last = group[min(BLOCK_LETTERS // (width + 1), len(part) - 1)]
            size = max(np.searchsorted(group, last), np.searchsorted(group, group[0], "right"))
            if last == group[-1]:
                size = len(part)
            yield _near_in_block(part[:size])
            part, group = part[size:], group[size:]


def _split(rows: DataFrame) -> DataFrame:
    """Each word once for either half of its interval, with what it has inside and outside."""
    middle = F.expr("(since + until) div 2")
    halves = F.array(F.struct(F.col("since"), middle.alias("until")), F.struct(middle.alias("since"), F.col("until")))
    rows = rows.select("word", "n", "length", F.explode(halves).alias("_half")).select("word", "n", "length", "_half.*")
    behind = F.col("length") - F.col("until")
    inside = F.length("word") - behind - F.col("since")
    return rows.select("*", F.concat_ws("|", "length", "since", "until", F.substr("word", F.lit(1), F.col("since")),
                                        F.substr("word", F.col("since") + inside + 1)).alias("key"),
                       F.substr("word", F.col("since") + 1, inside).alias("rest"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word`` that has near words, their number ``n_near`` and the one with the largest ``n``.

    ``vocabulary`` has one row for each word with its ``n``.  Ties go to the
    smallest word in the order of code points.
    """
    whole = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length"))
    rows = _split(whole.where("length > 0").select("*", F.lit(0).alias("since"), F.col("length").alias("until")))
    parts = []
    while True:
        crowded = cut_lineage(rows.where("until - since > 1").groupBy("key").count().where(F.col("count") > GROUP_WORDS))
        if crowded.isEmpty():
            parts.append(rows)
            break
        parts.append(rows.join(crowded, "key", "left_anti"))
        rows = cut_lineage(_split(rows.join(crowded, "key", "left_semi")))
    best: DataFrame | None = None
    for part in parts:
        ready = part.select((F.col("until") - F.col("since")).alias("width"), (F.col("until") == F.col("length")).alias("at_end"),
                            "key", "rest", "word", "n")
        ready = ready.repartition("key").sortWithinPartitions("width", "at_end", "key")
        found = ready.mapInPandas(_near_by_blocks, "word string, form string, form_n long, n_near long")
        best = found if best is None else best.unionByName(found)
    return best.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("_best")).select(
        "word", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, its ``root``; forms must not run in circles.

    Every step doubles how far a word looks ahead."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Find for each word the more common word that it is a variant of.

    ``words`` has one row for each occurrence of a ``word``; NULL and other
    columns are left out.  Returned are words of at least ``min_letters`` code
    points that occur ``min_count`` times or more: ``n`` occurrences, ``n_near``
    such words that differ by exactly one inserted, deleted or replaced code
    point, ``form``, the most frequent of these if it occurs at least ``times``
    times as often (else NULL), its count ``form_n``, and ``root``, where
    following forms ends (the word itself if it has none).
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = cut_lineage(counted.where(F.col("n") >= min_count))
    is_form = F.col("form_n") >= times * F.col("n")
    found = cut_lineage(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")))
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
