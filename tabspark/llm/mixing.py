"""Mix text sources to target weights, measured in words.

Each source gets a share of a word budget by its weight, but at most a multiple
of its own size.  Its documents are put into a random order by a hash of their
content; running totals of their sizes in that order say which of them fall
within the budget.  A budget larger than the source takes all of it once or more
often before the cut.  The order is split into ranges, so that a source with a
third of all documents is summed by many tasks: one total per range, then the
running total inside each range.
"""

from __future__ import annotations

from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.operators.ranking import global_row_number
from tabspark.session import cut_lineage
from tabspark.sources.tables import load

#: Documents of one range of a source's random order, about.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, take the weights in turn.  Together
    they get ``share`` times all words.  What a source can't take, since a target
    is at most ``most`` times its size, goes to the others by weight.
    """
    ordered = global_row_number(sources.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "_rank")
    turn = (F.col("_rank") - 1) % len(weights)
    weighed = cut_lineage(ordered.withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))))
    room = F.col("source_size") * float(most)
    level, full_before = 0.0, -1
    while True:  # each round fills at least one more source
        full = F.col("_weight") * level >= room if level != inf else F.lit(True)
        row = weighed.agg(
            (F.sum("source_size") * float(share)).alias("words"), F.count_if(full).alias("full"),
            F.sum(F.when(full, room).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("weight")).first()
        if row["full"] == full_before or row["words"] is None:
            break
        full_before = row["full"]
        level = (row["words"] - row["given"]) / row["weight"] if row["weight"] else inf
    target = room if level == inf else F.least(F.col("_weight") * level, room)
    return weighed.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 11) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to documents
    (``doc_id``, ``text``, ``source``; other columns pass through).

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted.  A source's sum of it is its target, rounded.  NULL is a
    source of its own; repeated rows count as often as they occur; a document
    without words gives none.  Reruns take the same words.
    """
    size = word_count(F.col("text"))
    docs = docs.drop("size", "source_size", "target", "taken")
    ranges = ceil(max(docs.count(), 1) / RANGE_ROWS)
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1) / float(1 << 63)
    placed = docs.withColumn("size", size).withColumn("_place", place).withColumn(
        "_range", F.least(F.floor(F.col("_place") * ranges), F.lit(ranges - 1)).cast("int"))
    totals = cut_lineage(placed.groupBy("source", "_range").agg(F.sum("size").alias("_words")))
    targets = source_targets(totals.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most)

    before = F.sum("_words").over(Window.partitionBy("source").orderBy("_range")) - F.col("_words")
    starts = (totals.withColumn("_start", before).drop("_words").alias("r")
              .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
              .select(F.col("r.source").alias("_source"), F.col("_range").alias("_of"), "_start", "source_size", "target"))
    joined = placed.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of")))
    inside = Window.partitionBy("_source", "_of").orderBy("_place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ahead = F.col("_start") + F.sum("size").over(inside) - F.col("size")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - ahead))
    return joined.withColumn("taken", (passes * F.col("size") + cut).cast("long")).select(
        *docs.columns, "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, in its own columns.

    A document at the end of a source's budget is kept whole.
    """
    times = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    mixed = mix_sources(docs, **options).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times)))
    return mixed.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")
