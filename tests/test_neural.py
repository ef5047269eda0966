"""Networks on a signal that the test makes up."""

import gc
import weakref

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tabspark.models.neural import NetSpec, init_weights, pass_over, predict_networks, train_networks


def test_absolute_loss_network_starts_at_zero_and_learns(spark):
    one = F.array(F.lit(0))
    none = F.array().cast("array<int>")
    held = F.col("id") % 5 == 0
    df = spark.range(4000).repartition(2).select(
        (F.col("id") % 7 / 3.0 - 1).alias("a"), (F.col("id") % 2).cast("double").alias("b"),
        F.when(held, none).otherwise(one).alias("_nets"), F.when(held, one).otherwise(none).alias("_valid"))
    df = df.withColumn("y", F.col("a") * F.when(F.col("b") == 1, 2.0).otherwise(-1.0))
    spec = NetSpec(hidden=(40, 20), loss="mae", dropout=(0.1, 0.1), rate=0.01, batch=100, start_at_zero=True)
    unlearned = train_networks(df, ["a", "b"], "y", [spec], epochs=0)
    assert {r.p for r in predict_networks(df.select("a", "b"), ["a", "b"], unlearned, ["p"]).collect()} == {0.0}
    learned = train_networks(df, ["a", "b"], "y", [spec], epochs=10)
    assert learned[0].best_loss < 0.5 * unlearned[0].best_loss


def test_a_task_holds_one_batch_at_a_time():
    seen = []

    def batches():
        for size in (30, 50, 20, 0):
            gc.collect()
            assert not any(batch() is not None for batch in seen)
            pdf = pd.DataFrame({"_x": [np.ones(2)] * size, "_y": np.arange(size), "_nets": [[0]] * size, "_valid": [[0]] * size})
            seen.append(weakref.ref(pdf))
            yield pdf
            del pdf

    [(net, rows, vrows, loss, _)] = pass_over(batches(), [init_weights(2, (3,), 1)], [NetSpec(hidden=(3,))], 1, 1)
    assert (net, rows, vrows) == (0, 100, 100) and loss > 0 and len(seen) == 4
