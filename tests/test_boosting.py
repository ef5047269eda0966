"""Boosted models: held-out labels stay out, and samples agree between training and checks."""

import pickle
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from tabspark.models import blocks, boosting
from tabspark.models.blocks import PRIME, Block, Round, Step, sampled
from tabspark.models.boosting import Booster, BoostParams, default_metric
from tabspark.operators.metrics import RMSE

PARAMS = BoostParams(objective="squared", rounds=3, eta=0.5, max_depth=2, subsample=0.6, min_instances=1, seed=4)


def rows(changed=None):
    dice = random.Random(2)
    out = [(i, float(i % 7), 3.0 * (i % 7) + dice.random(), i % 3) for i in range(60)]
    return [(i, x, 500.0 if i == changed else y, f) for i, x, y, f in out]


def held_out_scores(spark, changed=None):
    df = spark.createDataFrame(rows(changed), "id long, x double, y double, fold int")
    others = F.filter(F.array(*map(F.lit, range(3))), lambda g: g != F.col("fold"))
    models = Booster(PARAMS, ["x"], "y", "id").fit_groups(df, others)
    return {r.id: r.p for f, m in models.items() for r in m.transform(df.where(F.col("fold") == f), "p").collect()}


def test_own_label_never_changes_own_score(spark):
    before, after = held_out_scores(spark), held_out_scores(spark, changed=5)
    assert before[5] == after[5]
    assert any(before[i] != after[i] for i in before)
    y = {r[0]: r[2] for r in rows()}
    mean = sum(y.values()) / len(y)
    assert sum((before[i] - y[i]) ** 2 for i in y) < 0.5 * sum((mean - y[i]) ** 2 for i in y)


def test_samples_have_their_share_and_differ_by_round_and_group():
    hashes = np.random.default_rng(1).integers(0, PRIME, 5000)
    first, again, later, other = (sampled(hashes, 4, n, g, 0.6) for n, g in [(2, 0), (2, 0), (3, 0), (2, 1)])
    assert (first == again).all() and 0.55 < first.mean() < 0.65
    assert 0.3 < (first & later).mean() < 0.42 and 0.3 < (first & other).mean() < 0.42


@pytest.mark.parametrize("objective", ["squared", "logistic", "poisson", "softmax"])
def test_every_objective_learns_and_scores_as_it_was_trained(spark, objective):
    dice = random.Random(3)
    made = [(i, dice.random(), dice.random()) for i in range(400)]
    df = spark.createDataFrame([(i, a, b, int(a > 0.4) + int(a > 0.4 and b > 0.7)) for i, a, b in made], "id long, a double, b double, y int")
    df = df.withColumn("y", F.least("y", F.lit(1))) if objective == "logistic" else df
    params = BoostParams(objective=objective, num_class=3, rounds=30, eta=0.3, max_depth=3, subsample=0.8, colsample=0.5, seed=1)
    booster = Booster(params, ["a", "b"], "y", "id")
    metric = default_metric(objective)
    model = booster.fit(df, {"same": df}, {"m": metric})
    curve = [h["m"] for h in booster.history]
    assert len(curve) == 30 and curve[-1] < curve[0] and curve[-1] < {"poisson": 0.7}.get(objective, 0.25)
    assert metric.evaluate(model.transform(df, "p"), "y", "p") == pytest.approx(curve[-1])


def test_out_of_bag_rows_tell_when_to_stop(spark):
    dice = random.Random(6)
    df = spark.createDataFrame([(i, dice.random(), dice.random()) for i in range(100)], "id long, x double, y double")  # noise only
    booster = Booster(replace(PARAMS, rounds=40), ["x"], "y", "id", out_of_bag=True)
    booster.fit(df)
    assert len(booster.improvement[0]) == 40 and sum(booster.improvement[0][20:]) < 0


def test_folds_stop_together_after_the_mean_error_has_turned(spark):
    dice = random.Random(8)
    df = spark.createDataFrame([(i, dice.random(), dice.random(), i % 2) for i in range(60)],
                               "id long, x double, y double, fold int")
    booster = Booster(replace(PARAMS, rounds=30, patience=2), ["x"], "y", "id")
    booster.fit_groups(df, F.array(1 - F.col("fold")), {"valid": (df, F.array("fold"))}, {"rmse": RMSE}, together=True)
    errors = {}
    for h in booster.history:
        errors.setdefault(h["round"], []).append(h["rmse"])
    assert all(len(e) == 2 for e in errors.values())
    means = [sum(errors[r]) for r in sorted(errors)]
    assert len(means) < 30 and means.index(min(means)) == len(means) - 3


def test_the_driver_gets_splits_and_no_sums(spark, monkeypatch):
    df = spark.range(2000).select("id", *[F.rand(i).alias(f"x{i}") for i in range(20)]).cache()
    df = df.withColumn("y", F.col("x3") * 2 + F.col("x7"))
    booster = Booster(replace(PARAMS, max_depth=4), [f"x{i}" for i in range(20)], "y", "id")
    whole = booster.fit(df)
    monkeypatch.setattr(boosting, "TASK_CELLS", 5000)  # several tasks
    monkeypatch.setattr(boosting, "SUM_BYTES", 50_000, raising=False)  # some nodes at a time
    got, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda self: got.append(collect(self)) or got[-1])
    parts = booster.fit(df)
    assert got and max(len(pickle.dumps(rows)) for rows in got) < 5000
    both = parts.transform(whole.transform(df, "p"), "q")
    assert both.where("abs(p - q) > 1e-9").count() == 0


def test_a_step_takes_little_memory_besides_its_rows():
    dice, rows, features = np.random.default_rng(5), 4000, 600
    bins = dice.integers(0, 2, (rows, features), np.uint8)
    block = Block("b", bins, dice.random(rows), np.ones(rows), dice.integers(0, PRIME, rows), np.ones((rows, 1), bool), np.zeros(features, int))
    step = Step("f", replace(PARAMS, subsample=1.0), 1, np.zeros(1), [], [], np.arange(features + 1) * 2, growing=Round.empty(1, 2),
                leaves=np.array([(0, 1)]), tried=np.ones((1, features), bool), level=1)
    packed = pickle.dumps(block, 5)
    tracemalloc.start()
    try:
        [(_, (_, sums))] = step.sums(0, iter([packed]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (sums[2, 0].reshape(-1, 2)[:, 1] == bins.sum(axis=0)).all()
    assert np.allclose(sums[0, 0].reshape(-1, 2)[:, 1], -block.label @ bins)
    assert peak < 5 * bins.nbytes


def test_fitted_trees_take_little_memory(spark):
    df = spark.range(1500).select("id", *[F.rand(i).alias(f"x{i}") for i in range(4)], F.rand(9).alias("y")).cache()
    booster = Booster(replace(PARAMS, rounds=2, eta=0.0, max_depth=8, subsample=1.0), [f"x{i}" for i in range(4)], "y", "id")
    booster.fit(df)
    tracemalloc.start()
    try:
        models = booster.fit_groups(df, F.sequence(F.lit(0), F.lit(19)))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(models) == 20 and len(models[7].trees) == 2 and "f" in models[7].trees[1][0]["l"]["l"]
    assert held < 40 * 512 * 50  # 50 bytes a node


def test_scores_of_the_last_round_need_no_others(spark):
    df = spark.createDataFrame(rows(), "id long, x double, y double, fold int")
    seen = {}
    for every in (True, False):
        booster = Booster(PARAMS, ["x"], "y", "id")
        booster.fit_groups(df, F.array((F.col("fold") + 1) % 3), {"valid": (df, F.array("fold"))}, {"rmse": RMSE}, every_round=every)
        seen[every] = booster.history
    assert len(seen[False]) == 3 and seen[False] == [h for h in seen[True] if h["round"] == 3]


def test_no_round_is_added_twice_when_margins_outgrow_memory(monkeypatch):
    dice = np.random.default_rng(7)
    parts = [pickle.dumps(Block(f"b{i}", dice.integers(0, 4, (50, 3), np.uint8), dice.random(50), np.ones(50), dice.integers(0, PRIME, 50),
                                dice.random((50, 2)) < 0.7, np.zeros(3, int)), 5) for i in range(3)]
    step = Step("few", replace(PARAMS, subsample=1.0), 1, np.zeros(2), [], [], np.arange(4) * 4, growing=Round.empty(2, 1),
                leaves=np.array([(0, 1), (1, 1)]), tried=np.ones((2, 3), bool), level=2)
    added, values = [], Round.values
    monkeypatch.setattr(Round, "values", lambda self, *a: added.append(self) or values(self, *a))

    def grown(fit):
        step.fit, step.recent, out = fit, [], []
        for number in range(5):
            out += [part for _, (_, part) in step.sums(0, iter(parts))]
            step.recent = [*step.recent, Round.empty(2, 1)]
            step.recent[-1].value[:, 1] = 0.1 * number
        return np.array(out), len(added)

    whole, _ = grown("in memory")
    monkeypatch.setattr(blocks, "REMEMBERED", 100)
    added.clear()
    small, count = grown("beyond memory")
    assert (whole == small).all()
    assert count == 4 * 3 * 2  # rounds, blocks and groups


def test_cut_values_do_not_depend_on_how_features_are_dealt_into_parts(spark, monkeypatch):
    df = spark.range(200).select(F.array(*[(F.col("id") % (i + 2)).cast("double") for i in range(7)]).alias("_x"))
    expected = [sorted(set(df.agg(F.percentile_approx(F.col("_x")[i], [0.25, 0.5, 0.75], 10_000)).first()[0])) for i in range(7)]
    for parts in (1, 3, 64):
        monkeypatch.setattr(boosting, "QUANTILE_PARTS", parts)
        assert boosting.bin_edges(df, list("abcdefg"), 4) == expected
    assert boosting.bin_edges(df.limit(0), list("ab"), 4) == [[], []]
