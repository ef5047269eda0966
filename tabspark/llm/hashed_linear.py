"""A logistic scorer over hashed features, trained by FTRL-proximal.

Every weight has its own learning rate, and an L1 term keeps the weights of
features that tell nothing at exactly zero, so the model is a short list that
can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


class Ftrl:
    """Weights for ``size`` hashed features; the last one is the constant."""

    def __init__(self, size: int, rate: float = 0.3, beta: float = 1.0, l1: float = 1.0, l2: float = 0.1):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)
        self.rate, self.beta, self.l1, self.l2 = rate, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.full(len(z), self.l1)
        if isinstance(at, slice) or len(at):
            l1[-1] = 0.0  # the constant isn't held back
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((self.beta + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray | float, label: float) -> None:
        """One step on a row whose features ``at`` end with the constant."""
        w = self.weights(at)
        gradient = (sigmoid(np.sum(w * values)) - label) * values
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + gradient ** 2


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def train(sample: DataFrame, features: Callable[[str], tuple[np.ndarray, np.ndarray | float]], size: int,
          passes: int = 5, by_rarity: bool = False, **options) -> np.ndarray:
    """Fit on a bounded sample (``text``, ``label`` from 0 to 1) in one task.

    ``features`` gives the distinct hashed features of a text and their values.
    ``by_rarity`` makes features smaller the more of the sample they occur in, so
    that everyday words can't outweigh telling ones; the weights include this.
    Returns ``size`` weights and the constant.  Without rows all are zero.
    """
    def run(batches):
        model, rows = Ftrl(size, **options), []
        for pdf in batches:
            for text, label in zip(pdf["text"], pdf["label"]):
                at, values = features(text or "")
                rows.append((np.append(at, size).astype(np.int32), np.append(values, 1.0) if np.ndim(values) else 1.0, label))
        scale = np.ones(size + 1)
        if by_rarity and rows:
            for at, _, _ in rows:
                scale[at] += 1
            scale = np.log((len(rows) + 2) / scale) / np.log(len(rows) + 2)
            scale[size] = 1.0
        for _ in range(passes):
            for at, values, label in rows:
                model.learn(at, values * scale[at], label)
        weights = model.weights() * scale
        found = np.flatnonzero(weights)
        yield pd.DataFrame({"at": found, "weight": weights[found]})

    weights = np.zeros(size + 1)
    learned = sample.select("text", "label").repartition(1).mapInPandas(run, "at long, weight double").toPandas()
    weights[learned["at"].to_numpy(np.int64)] = learned["weight"]
    return weights
