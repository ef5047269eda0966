"""Feed-forward ReLU regressors trained by parameter averaging on Spark.

Each epoch ships the current weights of every network to the tasks; each
task runs mini-batch SGD with momentum (numpy) over its partition's rows, and
returns its updated weights with its row count.  The driver averages them
weighted by rows (parallel SGD, Zinkevich et al. 2010), so only weights, never
rows, reach the driver.  Several networks (different shapes, or one per
cross-validation fold) train in the same pass: a row carries the ids of the
networks it trains (``_nets``) and of the networks that validate on it
(``_valid``).  Every network keeps its weights from the epoch with the lowest
validation loss.

Losses: Huber (``delta``) or absolute error; optional dropout per hidden layer.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class NetSpec:
    hidden: Sequence[int]
    loss: str = "huber"
    delta: float = 1.0
    dropout: Sequence[float] = ()
    rate: float = 0.01
    momentum: float = 0.9
    batch: int = 64
    start_at_zero: bool = False  # predict 0 for every row before the first step


@dataclass
class NetState:
    spec: NetSpec
    weights: list = field(default_factory=list)
    best: list | None = None
    best_loss: float = float("inf")
    best_epoch: int = 0


def init_weights(n_in: int, hidden: Sequence[int], seed: int) -> list:
    rng = np.random.default_rng(seed)
    sizes = [n_in, *hidden, 1]
    out = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append(rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)))
        out.append(np.zeros(b))
    return out


def forward(w: list, x: np.ndarray, dropout=(), rng=None):
    acts = [x]
    masks = []
    h = x
    layers = len(w) // 2
    for i in range(layers):
        z = h @ w[2 * i] + w[2 * i + 1]
        if i < layers - 1:
            h = np.maximum(z, 0.0)
            p = dropout[i] if i < len(dropout) else 0.0
            if rng is not None and p > 0:
                m = (rng.random(h.shape) >= p) / (1.0 - p)
                h = h * m
                masks.append(m)
            else:
                masks.append(None)
            acts.append(h)
        else:
            return z[:, 0], acts, masks
    return h[:, 0], acts, masks


def loss_grad(pred: np.ndarray, y: np.ndarray, spec: NetSpec):
    r = pred - y
    if spec.loss == "mae":
        return np.abs(r), np.sign(r)
    a = np.abs(r)
    quad = a <= spec.delta
    loss = np.where(quad, 0.5 * r * r, spec.delta * (a - 0.5 * spec.delta))
    grad = np.where(quad, r, spec.delta * np.sign(r))
    return loss, grad


def sgd_epoch(w: list, x: np.ndarray, y: np.ndarray, spec: NetSpec, seed: int) -> list:
    rng = np.random.default_rng(seed)
    w = [a.copy() for a in w]
    vel = [np.zeros_like(a) for a in w]
    order = rng.permutation(len(y))
    layers = len(w) // 2
    for start in range(0, len(y), spec.batch):
        idx = order[start:start + spec.batch]
        xb, yb = x[idx], y[idx]
        pred, acts, masks = forward(w, xb, spec.dropout, rng)
        _, g = loss_grad(pred, yb, spec)
        delta = (g / len(idx))[:, None]
        for i in reversed(range(layers)):
            gw = acts[i].T @ delta
            gb = delta.sum(axis=0)
            if i > 0:
                delta = (delta @ w[2 * i].T) * (acts[i] > 0)
                if masks[i - 1] is not None:
                    delta = delta * masks[i - 1]
            vel[2 * i] = spec.momentum * vel[2 * i] - spec.rate * gw
            vel[2 * i + 1] = spec.momentum * vel[2 * i + 1] - spec.rate * gb
            w[2 * i] = w[2 * i] + vel[2 * i]
            w[2 * i + 1] = w[2 * i + 1] + vel[2 * i + 1]
    return w


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def pass_over(batches: Iterator[pd.DataFrame], weights: list, specs: Sequence[NetSpec], epoch: int, seed: int) -> list[tuple]:
    """Validation loss of ``weights`` and an SGD epoch of each network over the batches
    of one task.  Only one batch is held at a time, whatever the number of rows."""
    new, rows, vrows, vloss = list(weights), [0] * len(specs), [0] * len(specs), [0.0] * len(specs)
    for pdf in batches:
        if not len(pdf):
            continue
        x = _stack(pdf["_x"])
        y = pdf["_y"].to_numpy(dtype=np.float64)
        nets_of, valid = pdf["_nets"].to_numpy(), pdf["_valid"].to_numpy()
        del pdf
        batch_seed = int(abs(hash((seed, epoch, len(y), float(y.sum())))) % (2 ** 31))
        for k, spec in enumerate(specs):
            vm = np.array([k in set(v) for v in valid], dtype=bool)
            if vm.any():
                pred, _, _ = forward(weights[k], x[vm])
                vloss[k] += float(loss_grad(pred, y[vm], NetSpec(hidden=[], loss="mae"))[0].sum())
                vrows[k] += int(vm.sum())
            tm = np.array([k in set(v) for v in nets_of], dtype=bool)
            if tm.any():
                new[k] = sgd_epoch(new[k], x[tm], y[tm], spec, batch_seed + k)
                rows[k] += int(tm.sum())
        del x, y, nets_of, valid
    return [(k, n, vrows[k], vloss[k], pickle.dumps([a * n for a in new[k]]) if n else b"") for k, n in enumerate(rows)]


def _epoch_job(df: DataFrame, nets: list[NetState], epoch: int, seed: int) -> list:
    """One Spark job: per task, validation loss of the current weights and
    SGD updates for each network; returns per-task partial results."""
    weights = [n.weights for n in nets]
    specs = [n.spec for n in nets]

    def run(batches):
        yield pd.DataFrame(pass_over(batches, weights, specs, epoch, seed), columns=["net", "rows", "vrows", "vloss", "blob"])

    return df.mapInPandas(run, "net int, rows long, vrows long, vloss double, blob binary").collect()


def train_networks(df: DataFrame, features: Sequence[str], label: str, specs: Sequence[NetSpec],
                   epochs: int = 20, seed: int = 0) -> list[NetState]:
    """``df`` has ``_nets`` and ``_valid`` (both array<int> of network ids)."""
    x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])
    frame = df.select(x.alias("_x"), F.col(label).cast("double").alias("_y"), "_nets", "_valid")
    frame = frame.persist()
    nets = [NetState(s, init_weights(len(features), s.hidden, seed + i)) for i, s in enumerate(specs)]
    for net in nets:
        if net.spec.start_at_zero:
            net.weights[-2] = np.zeros_like(net.weights[-2])
    for epoch in range(1, epochs + 1):
        parts = _epoch_job(frame, nets, epoch, seed)
        for k, net in enumerate(nets):
            mine = [p for p in parts if p["net"] == k]
            vrows = sum(p["vrows"] for p in mine)
            vloss = sum(p["vloss"] for p in mine) / vrows if vrows else float("inf")
            if vrows and vloss < net.best_loss:
                net.best_loss, net.best, net.best_epoch = vloss, [a.copy() for a in net.weights], epoch - 1
            total = sum(p["rows"] for p in mine)
            if total:
                acc = None
                for p in mine:
                    if p["rows"]:
                        ws = pickle.loads(p["blob"])
                        acc = ws if acc is None else [a + b for a, b in zip(acc, ws)]
                net.weights = [a / total for a in acc]
    parts = _epoch_job(frame, nets, epochs + 1, seed)
    for k, net in enumerate(nets):
        mine = [p for p in parts if p["net"] == k]
        vrows = sum(p["vrows"] for p in mine)
        vloss = sum(p["vloss"] for p in mine) / vrows if vrows else float("inf")
        if vloss < net.best_loss or net.best is None:
            net.best_loss, net.best, net.best_epoch = vloss, [a.copy() for a in net.weights], epochs
    frame.unpersist()
    return nets


def predict_networks(df: DataFrame, features: Sequence[str], nets: Sequence[NetState],
                     out_cols: Sequence[str]) -> DataFrame:
    """Add one prediction column per network (best-epoch weights)."""
    weights = [n.best for n in nets]
    schema = T.StructType(list(df.schema.fields) + [T.StructField(c, T.DoubleType()) for c in out_cols])
    cols = list(features)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{c: pd.Series(dtype="float64") for c in out_cols})
                continue
            x = np.nan_to_num(pdf[cols].to_numpy(dtype=np.float64), nan=0.0)
            out = {}
            for c, w in zip(out_cols, weights):
                out[c] = forward(w, x)[0]
            yield pdf.assign(**out)

    return df.mapInPandas(run, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
