"""Claim models on claims whose loss was hidden from them."""

import os

from pyspark.sql import functions as F

from tabspark.operators.encoders import LevelEncoder
from tabspark.sources.tables import load


def split(spark, folder):
    table = load(spark, folder, "claims").where("loss IS NOT NULL")
    held = F.xxhash64("claim_id") % 4 == 0
    losses = [r[0] for r in table.where(~held).select("loss").collect()]
    truth = {r.claim_id: r.loss for r in table.where(held).select("claim_id", "loss").collect()}
    return table.withColumn("loss", F.when(~held, F.col("loss"))), losses, truth


def mean_error(truth, predicted):
    return sum(abs(predicted(i) - y) for i, y in truth.items()) / len(truth)


def test_codes_are_the_same_in_batches_and_in_the_plan(spark):
    df = spark.createDataFrame([(1, "b", 7), (2, None, 8), (3, "new", None), (4, "a", 7)], "id long, c string, n int")
    for unseen in (None, 0):
        enc = LevelEncoder({"c": ["a", "b", None], "n": ["7", "8"]} if unseen is None else {"c": ["a", "b"], "n": ["7", "8"]}, 1, unseen)
        plain = df.select("id", enc.code("c").alias("c"), enc.code("n").alias("n"))
        assert sorted(enc.with_codes(df).collect()) == sorted(plain.collect())
