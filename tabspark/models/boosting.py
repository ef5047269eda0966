"""Second-order gradient boosting on Spark.

Rows become blocks of binned features once.  Each level of a round's trees then
takes one small Spark job: tasks sum first and second derivatives of the loss by
tree node and bin and pick the splits, which are all that the driver gets
(see :mod:`tabspark.models.blocks`).  All classes of a softmax model, and all
groups trained together, such as cross-validation folds, share the same jobs.
Leaves are Newton steps.  Objectives: squared, logistic, Poisson (log link) and
softmax.

Validation sets are scored after every ``PACKED`` rounds for each of these
rounds, which gives learning curves and early stopping with patience.  With
``out_of_bag``, squared-error models also measure each round on the rows left
out of its sample.
"""

from __future__ import annotations

import math
import pickle
import random
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.models.blocks import BLOCK_ROWS, PACKED, PRIME, SUM_BYTES, Block, Round, Step, draws
from tabspark.models.tree_arrays import as_dict, ensemble_margins, first_trees, flatten
from tabspark.models.trees import feature_array, tree_expr
from tabspark.operators.metrics import Metric
from tabspark.session import cut_lineage, load_json, save_json

OBJECTIVES = ("squared", "logistic", "poisson", "softmax")


@dataclass
class BoostParams:
    objective: str = "squared"
    num_class: int = 1
    rounds: int = 10
    eta: float = 0.3
    max_depth: int = 6
    subsample: float = 1.0
    colsample: float = 1.0
    min_instances: int = 1
    max_bins: int = 32
    seed: int = 0
    patience: int | None = None
    min_hessian: float = 1e-6
    max_step: float | None = None
    #: Features tried at each node, and cuts drawn at random for each of them (0: all cuts).
    node_colsample: float = 1.0
    random_cuts: int = 0


def softmax_cols(margins: Sequence[Column]) -> list[Column]:
    top = F.greatest(*margins) if len(margins) > 1 else margins[0]
    exps = [F.exp(m - top) for m in margins]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return [e / total for e in exps]


def default_metric(objective: str) -> Metric:
    if objective == "softmax":
        return Metric("mlogloss", lambda y, p: -F.avg(F.log(F.greatest(
            F.element_at(p, (y + 1).cast("int")), F.lit(1e-15)))))
    if objective == "logistic":
        return Metric("logloss", lambda y, p: -F.avg(
            y * F.log(F.greatest(p, F.lit(1e-15))) + (1 - y) * F.log(F.greatest(1 - p, F.lit(1e-15)))))
    if objective == "poisson":
        return Metric("poisson_nll", lambda y, p: F.avg(p - y * F.log(F.greatest(p, F.lit(1e-15)))))
    return Metric("rmse", lambda y, p: F.sqrt(F.avg((y - p) * (y - p))))


@dataclass
class BoostModel:
    """``forests`` holds by class one tree a round, stacked in arrays as
    :func:`tabspark.models.tree_arrays.flatten` makes them."""

    params: BoostParams
    features: list[str]
    base: list[float]
    forests: list[dict]
    best_round: int | None = None
    fill: float = 0.0

    @property
    def k(self) -> int:
        return self.params.num_class if self.params.objective == "softmax" else 1

    @property
    def rounds(self) -> int:
        return len(self.forests[0]["feat"])

    @property
    def trees(self) -> list[list[dict]]:
        """By round and class, each tree as nested nodes."""
        return [[as_dict(forest, r) for forest in self.forests] for r in range(self.rounds)]

    def margins(self, x: Column, rounds: int | None = None) -> list[Column]:
        n = self.best_round if rounds is None else rounds
        n = self.rounds if n is None else n
        out, trees = [], self.trees
        for c in range(self.k):
            m = F.lit(self.base[c])
            for r in range(n):
                m = m + F.lit(self.params.eta) * tree_expr(trees[r][c], x)
            out.append(m)
        return out

    def transform(self, df: DataFrame, out: str = "prediction", rounds: int | None = None) -> DataFrame:
        """Add ``out``: value (squared), P(1) (logistic), mean (Poisson) or an
        array of class probabilities (softmax).  Trees are applied to Arrow
        batches with vectorised routing (:mod:`tabspark.models.tree_arrays`)."""
        n = self.best_round if rounds is None else rounds
        n = self.rounds if n is None else n
        names = [f"_ms{c}" for c in range(self.k)]
        tmp = df.withColumn("_xs", feature_array(self.features, self.fill))
        tmp = ensemble_margins(tmp, "_xs", [first_trees(f, n) for f in self.forests], self.base, self.params.eta, names)
        tmp = tmp.withColumn(out, link(self.params.objective, [F.col(c) for c in names]))
        return tmp.drop("_xs", *names)

    def save(self, path: str) -> None:
        save_json(path, {"params": asdict(self.params), "features": self.features, "base": self.base,
                         "trees": self.trees, "best_round": self.best_round, "fill": self.fill})

    @classmethod
    def load(cls, path: str) -> BoostModel:
        d = load_json(path)
        forests = [flatten([trees[c] for trees in d["trees"]]) for c in range(len(d["base"]))]
        return cls(BoostParams(**d["params"]), d["features"], d["base"], forests,
                   d["best_round"], d["fill"])


def link(objective: str, margins: list[Column]) -> Column:
    if objective == "softmax":
        return F.array(*softmax_cols(margins))
    m = margins[0]
    if objective == "logistic":
        return 1.0 / (1.0 + F.exp(-m))
    if objective == "poisson":
        return F.exp(m)
    return m


class Booster:
    """Fit boosted models on a frame with named feature columns.

    ``label`` must be numeric; for softmax it holds class indexes 0..K-1.
    ``key`` seeds row sampling so rounds are reproducible under any
    partitioning.  :meth:`fit` trains one model; :meth:`fit_groups` trains one
    independent model per group (for example per cross-validation fold) in the
    same Spark jobs.
    """

    def __init__(self, params: BoostParams, features: Sequence[str], label: str, key: str,
                 weight: str | None = None, fill: float = 0.0, l2: float = 1.0, out_of_bag: bool = False):
        if params.objective not in OBJECTIVES:
            raise ValueError(params.objective)
        self.p = params
        self.features = list(features)
        self.label = label
        self.key = key
        self.weight = weight
        self.fill = fill
        self.l2 = l2
        self.history: list[dict] = []
        self.best: dict[int, tuple[int, float | None]] = {}
        self.out_of_bag = out_of_bag
        #: By group, how much each round improved the mean squared error out of its bag.
        self.improvement: dict[int, list[float]] = {}

    @property
    def k(self) -> int:
        return self.p.num_class if self.p.objective == "softmax" else 1

    def _bases(self, rows: DataFrame) -> dict[int, list[float]]:
        """Starting margins of each group, from its own training labels only."""
        obj, found = self.p.objective, {}
        if obj == "softmax":
            counts: dict[int, dict[int, int]] = {}
            for r in rows.groupBy("_grp", F.col("_y").cast("int").alias("c")).count().collect():
                counts.setdefault(r["_grp"], {})[r["c"]] = r["count"]
            for g, of in counts.items():
                n = sum(of.values())
                found[g] = [math.log(max(of.get(c, 0), 1) / n) for c in range(self.k)]
            return found
        for r in rows.groupBy("_grp").agg(F.avg("_y").alias("mean")).collect():
            mean = r["mean"] or 0.0
            if obj == "logistic":
                mean = min(max(mean, 1e-6), 1 - 1e-6)
                mean = math.log(mean / (1 - mean))
            elif obj == "poisson":
                mean = math.log(max(mean, 1e-6))
            found[r["_grp"]] = [mean]
        return found

    def _prepare(self, df: DataFrame, groups: Column) -> DataFrame:
        return df.select(F.pmod(F.xxhash64(self.key), F.lit(PRIME)).alias("_hash"), F.col(self.label).cast("double").alias("_y"),
                         (F.col(self.weight).cast("double") if self.weight else F.lit(1.0)).alias("_wt"),
                         groups.cast("array<int>").alias("_groups"), feature_array(self.features, self.fill).alias("_x"))

    def fit(self, train: DataFrame, evals: dict[str, DataFrame] | None = None,
            metrics: dict[str, Metric] | None = None, watch: str | None = None) -> BoostModel:
        """Train one model; ``evals`` are scored after every round.

        With ``patience`` set, the model keeps the best round of the first
        metric on the ``watch`` set (default: the first eval set).
        """
        evals = evals or {}
        one = F.array(F.lit(0))
        models = self.fit_groups(train, one, {n: (e, one) for n, e in evals.items()}, metrics, watch)
        return models[0]

    def fit_groups(self, train: DataFrame, train_groups: Column,
                   evals: dict[str, tuple[DataFrame, Column]] | None = None,
                   metrics: dict[str, Metric] | None = None,
                   watch: str | None = None, together: bool = False, every_round: bool = True) -> dict[int, BoostModel]:
        """Train one model per group id.  ``train_groups`` is an array<int>
        column naming the groups a training row belongs to; each eval frame
        comes with the same kind of column.  History records per round, group
        and eval set every metric.  With ``together``, patience counts the rounds
        since the groups' mean was best, and all groups stop in the same round.
        Without ``every_round``, which patience needs, only the last round is scored."""
        if self.p.patience is not None and not every_round:
            raise ValueError("patience needs the scores of every round")
        metrics = metrics or {"default": default_metric(self.p.objective)}
        evals = evals or {}
        watch = watch or next(iter(evals), None)
        rows = self._prepare(train, train_groups)
        bases = self._bases(rows.select("_y", F.explode("_groups").alias("_grp")))
        edges = bin_edges(rows, self.features, self.p.max_bins)
        count = max(bases, default=0) + 1
        base = np.array([m for g in range(count) for m in bases.get(g, [0.0] * self.k)])
        frames = {n: _blocks(self._prepare(e, g), edges, len(base), count) for n, (e, g) in evals.items()}
        blocks = _blocks(rows, edges, len(base), count)
        packed = blocks.rdd.map(lambda row: bytes(row[0])).persist(StorageLevel.MEMORY_AND_DISK)
        step = Step(uuid.uuid4().hex, self.p, self.k, base, [], [],
                    np.cumsum([0] + [len(e) + 1 for e in edges]), l2=self.l2, out_of_bag=self.out_of_bag)
        stops = _Stops(metrics, watch, self.p.patience, together, sorted(bases))
        gains: list[np.ndarray] = []
        done: list[Round] = []
        try:
            while len(done) < self.p.rounds and stops.active:
                while len(step.recent) < PACKED and len(done) < self.p.rounds:
                    done.append(self._grow(packed, step, stops.active, gains))
                    # Trees without a learning rate don't see each other, so tasks need none of them.
                    step.recent.append(done[-1] if self.p.eta else Round.empty(len(base), 0))
                for name, frame in frames.items() if every_round or len(done) == self.p.rounds else ():
                    since = len(done) - (len(step.recent) if every_round else 1)
                    stops.records += _scored(frame, step, name, metrics, since, self.p.objective)
                if len(step.recent) == PACKED:
                    step.packed.append(train.sparkSession.sparkContext.broadcast(step.recent))
                    step.recent = []
                stops.update(len(done))
            if self.out_of_bag and done:
                step.leaves, step.depth, step.first = np.empty((0, 2), int), 0, 0
                gains.append(_found(packed, step)[-1])
        finally:
            packed.unpersist()
            for part in step.packed:
                part.unpersist()
        self.history, self.best = stops.history, stops.best
        self.improvement = {g: [float(gain / max(n, 1)) for gain, n in (s[g] for s in gains[1:])] for g in bases} if self.out_of_bag else {}
        models = {}
        for g in sorted(bases):
            kept = done[:stops.last.get(g, len(done))]
            forests = [_stacked(kept, g * self.k + c, edges, self.p.max_depth) for c in range(self.k)]
            chosen = (stops.best[g][0] or len(kept)) if watch is not None and self.p.patience is not None else None
            models[g] = BoostModel(self.p, self.features, bases[g], forests, chosen, self.fill)
        return models

    def _grow(self, packed, step: Step, active: set[int], gains: list) -> Round:
        """Grow one tree per class and active group, level by level."""
        p, models = self.p, [g * self.k + c for g in sorted(active) for c in range(self.k)]
        tree = step.growing = Round.empty(len(step.base), p.max_depth)
        feature_of = np.repeat(np.arange(len(self.features)), np.diff(step.offsets))
        step.tried, step.drawn = np.ones((len(step.base), len(self.features)), bool), 0
        if p.colsample < 1:
            wanted = max(1, round(p.colsample * len(self.features)))
            step.tried = draws(p.seed, step.number, 0, step.tried.shape).argsort(axis=1) < wanted
            step.drawn = step.tried.size
        leaves = np.array([(m, 1) for m in models])
        together = max(1, SUM_BYTES // (24 * int(step.offsets[-1])))
        for depth in range(p.max_depth):
            step.depth, step.level, following = depth, len(leaves), []
            for step.first in range(0, len(leaves), together):
                step.leaves = leaves[step.first:step.first + together]
                found = _found(packed, step)
                better = found.pop(-1, None)
                if depth == step.first == 0:
                    gains.append(better)
                at, left, whole = (np.concatenate(x, axis=-1) for x in zip(*[found[i] for i in sorted(found)]))
                for i, (m, node) in enumerate(step.leaves):
                    if depth == 0:
                        tree.value[m, 1] = self._leaf(whole[:, i])
                    if at[i] < 0:
                        continue
                    by = feature_of[at[i]]
                    tree.feature[m, node], tree.cut[m, node] = by, at[i] - step.offsets[by]
                    for child, part in ((2 * node, left[:, i]), (2 * node + 1, whole[:, i] - left[:, i])):
                        tree.value[m, child] = self._leaf(part)
                        if part[2] >= 2 * p.min_instances:
                            following.append((m, child))
            step.drawn += len(leaves) * len(self.features) * ((p.node_colsample < 1) + p.random_cuts)
            leaves = np.array(following)
            if not following:
                break
        return tree

    def _leaf(self, sums: np.ndarray) -> float:
        value = -sums[0] / (sums[1] + self.l2) if sums[1] + self.l2 > 0 else 0.0
        limit = self.p.max_step
        return float(value if limit is None else min(max(value, -limit), limit))


#: Parts that the features are dealt into for their quantiles, each of them merged by a task of its own.
QUANTILE_PARTS = 64


def bin_edges(df: DataFrame, features: Sequence[str], max_bins: int = 32, x_col: str = "_x") -> list[list[float]]:
    """Per feature, at most ``max_bins - 1`` ascending cut values from
    approximate quantiles (one aggregation, in which different tasks merge different features)."""
    if not features:
        return []
    probs, each = [i / max_bins for i in range(1, max_bins)], -(-len(features) // QUANTILE_PARTS)
    parts = F.array(*[F.slice(x_col, at + 1, each) for at in range(0, len(features), each)])
    found = (df.select(F.posexplode(parts).alias("part", "x")).groupBy("part")
             .agg(F.array(*[F.percentile_approx(F.get("x", F.lit(i)), probs, 10_000) for i in range(each)]).alias("q")))
    edges: list[list[float]] = [[] for _ in features]
    for row in found.collect():
        for i, values in enumerate(row["q"][:len(features) - row["part"] * each]):
            edges[row["part"] * each + i] = sorted({float(v) for v in values or [] if v is not None})
    return edges


class _Stops:
    """Follows the scores of the watched set and says which groups go on."""

    def __init__(self, metrics: dict[str, Metric], watch: str | None, patience: int | None, together: bool, groups: list[int]):
        self.first, self.metric = next(iter(metrics.items()))
        self.watch, self.patience, self.together = watch, patience, together
        self.active, self.last = set(groups), {}
        self.records: list[dict] = []
        self.history: list[dict] = []
        self.best: dict[int, tuple[int, float | None]] = {g: (0, None) for g in groups}
        self.best_mean: tuple[int, float | None] = 0, None
        self.seen = 0

    def update(self, rounds: int) -> None:
        """Take in the records up to ``rounds``, those of each round together."""
        by_round: dict[int, list[dict]] = {}
        for r in sorted(self.records, key=lambda r: (r["round"], r["group"])):
            by_round.setdefault(r["round"], []).append(r)
        self.records = []
        for number in range(self.seen + 1, rounds + 1):
            kept = [r for r in by_round.get(number, []) if r["group"] in self.active]
            self.history += kept
            watched = [(r["group"], r[self.first]) for r in kept if r["eval"] == self.watch and r[self.first] is not None]
            for g, score in watched:
                if self.metric.better(score, self.best[g][1]):
                    self.best[g] = number, score
            if watched and self.metric.better(mean := sum(s for _, s in watched) / len(watched), self.best_mean[1]):
                self.best_mean = number, mean
            if self.patience is None or self.watch is None:
                continue
            late = {g for g in self.active if number - (self.best_mean if self.together else self.best[g])[0] >= self.patience}
            self.last |= dict.fromkeys(late, number)
            self.active = self.active - late
        self.seen = rounds


#: Features of all rows and models together that are worth a task of their own.
TASK_CELLS = 2_000_000


def _blocks(rows: DataFrame, edges: list[list[float]], models: int, groups: int) -> DataFrame:
    """Checkpointed blocks of ``rows``, spread over all cores if there is enough work for them."""
    kind = np.uint8 if max(map(len, edges), default=0) < 256 else np.uint16

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                part = whole.slice(at, BLOCK_ROWS)
                hashes, label, weight, member, x = part.columns
                x = x.flatten().to_numpy().reshape(part.num_rows, -1)
                bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], axis=1).astype(kind)
                of = np.zeros((part.num_rows, groups), bool)
                sizes = np.diff(member.offsets.to_numpy())
                of[np.repeat(np.arange(part.num_rows), sizes), member.flatten().to_numpy()] = True
                block = Block(uuid.uuid4().hex, bins, label.to_numpy(), weight.to_numpy(), hashes.to_numpy(), of,
                              np.array([np.bincount(column).argmax() for column in bins.T]))
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block, 5)]})

    most = max(rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    spread = min(most, rows.count() * len(edges) * models // TASK_CELLS + 1)
    return cut_lineage(rows.where("_y IS NOT NULL").repartition(spread, "_hash").mapInArrow(run, "block binary"))


def _found(packed, step: Step) -> dict[int, object]:
    """By piece of the open nodes, their splits; see :meth:`Step.splits`."""
    parts = packed.getNumPartitions()
    sums = packed.mapPartitionsWithIndex(step.sums)
    if parts > 1:
        pieces = -(-len(step.leaves) // step.piece()) + step.out_of_bag
        sums = sums.partitionBy(max(1, min(parts, pieces)))
    return dict(sums.mapPartitions(step.splits).collect())


def _scored(frame: DataFrame, step: Step, name: str, metrics: dict[str, Metric], since: int, objective: str) -> list[dict]:
    """Every metric by round and group on the rows of ``frame``, from round ``since`` on."""
    def run(batches):
        for batch in batches:
            for number, group, label, made in step.staged((b.as_py() for b in batch.column(0)), since):
                n = len(label)
                yield pa.RecordBatch.from_pydict({
                    "_round": pa.array(np.full(n, number), pa.int32()), "_grp": pa.array(np.full(n, group), pa.int32()),
                    "_y": label, "_p": made if made.ndim == 1 else
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * made.shape[1]), made.ravel())})

    kind = "array<double>" if objective == "softmax" else "double"
    scored = frame.mapInArrow(run, f"_round int, _grp int, _y double, _p {kind}")
    return [{"round": r, "group": g, "eval": name} | values for (r, g), values in _evaluate(scored, metrics).items()]


def _evaluate(scored: DataFrame, metrics: dict[str, Metric]) -> dict[tuple[int, int], dict]:
    """Plain aggregates in one pass, metrics of whole frames (such as AUC) in their own jobs."""
    by, out = ["_round", "_grp"], {}
    plain = {n: m for n, m in metrics.items() if m.frame_fn is None}
    if plain:
        for r in scored.groupBy(*by).agg(*[m.aggregate(F.col("_y"), F.col("_p")).alias(n) for n, m in plain.items()]).collect():
            out.setdefault((r["_round"], r["_grp"]), {}).update({n: r[n] for n in plain})
    for n, m in metrics.items():
        if m.frame_fn is not None:
            for r in m.frame_fn(scored, "_y", "_p", by).collect():
                out.setdefault((r["_round"], r["_grp"]), {})[n] = r[m.name]
    return {k: v for k, v in out.items() if len(v) == len(metrics)}


def _stacked(rounds: list[Round], model: int, edges: list[list[float]], depth: int) -> dict:
    """The trees of one model in arrays, with cut values in place of bins."""
    shape, first = (len(rounds), 2 ** (depth + 1)), np.cumsum([0] + [len(e) for e in edges])
    by = np.array([r.feature[model] for r in rounds], np.int32).reshape(shape)
    cut = first[by] + np.array([r.cut[model] for r in rounds], int).reshape(shape)
    values = np.array([v for e in edges for v in e] + [0.0])
    return {"feat": by, "thr": np.where(by < 0, 0.0, values[np.where(by < 0, 0, cut)]),
            "val": np.array([r.value[model] for r in rounds], float).reshape(shape), "depth": depth}


def history_frame(spark, booster: Booster) -> DataFrame:
    """The per-round evaluation history as a DataFrame."""
    import pandas as pd
    return spark.createDataFrame(pd.DataFrame(booster.history))
