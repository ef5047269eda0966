"""Boosting steps on blocks of binned rows, inside Spark tasks.

A block holds some thousands of rows as small integers.  Each Spark job of the
booster gets the trees so far and one tree under growth per model, and sums
gradients per tree node and bin.  The sums of a node meet in one task, which picks
the node's split, so that the driver gets splits only.  A worker process remembers the margins
of the blocks that it has seen, beyond ``REMEMBERED`` bytes on its disk, and adds only
the trees since then; one that has not seen a block, or took over from a lost one, adds them all.
"""

from __future__ import annotations

import pickle
import random
import tempfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Rows of a block.
BLOCK_ROWS = 16_384

#: Bytes of margins that a worker process holds in memory; it keeps more of them on its disk.
REMEMBERED = 512 << 20

#: Bytes of the sums that a task holds, and of those that travel together, about.
SUM_BYTES, PIECE_BYTES = 64 << 20, 256 << 10

#: Places that are counted at a time.
CACHED = 131_072

#: Share of unusual bins up to which it is faster to count only these.
RARE = 0.2

PRIME = (1 << 31) - 1


@dataclass
class Block:
    """Rows of one data set: ``bins`` by row and feature, and which ``groups`` each row belongs to."""

    name: str
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    hashes: np.ndarray
    groups: np.ndarray
    usual: np.ndarray  # the bin that most rows have, by feature


@dataclass
class Round:
    """One tree per model in arrays by node: the root is 1, the children of n are 2n and 2n + 1.

    ``feature`` is -1 at leaves; rows with a bin up to ``cut`` go left."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, models: int, depth: int) -> Round:
        shape = models, 2 ** (depth + 1)
        return cls(np.full(shape, -1, np.int32), np.zeros(shape, np.int16), np.zeros(shape))

    def nodes(self, bins: np.ndarray, model: int, depth: int, rows: np.ndarray | None = None) -> np.ndarray:
        """The node of each row, or of each of ``rows``, after ``depth`` steps; a row stays where it meets a leaf."""
        rows = np.arange(len(bins)) if rows is None else rows
        node, flat = np.ones(len(rows), np.int64), bins.ravel()
        row, feature, cut = rows * bins.shape[1], self.feature[model], self.cut[model]
        for _ in range(depth):
            by = feature.take(node)
            leaf = by < 0
            if leaf.all():
                break
            below = 2 * node + (flat.take(row + by) > cut.take(node))
            node = np.where(leaf, node, below) if leaf.any() else below
        return node

    def values(self, bins: np.ndarray, models: Sequence[int], rows: np.ndarray) -> np.ndarray:
        depth = self.feature.shape[1].bit_length() - 2
        return np.stack([self.value[m][self.nodes(bins, m, depth, rows)] if self.feature[m, 1] >= 0 else
                         np.full(len(rows), self.value[m, 1]) for m in models], axis=1)


def sampled(hashes: np.ndarray, seed: int, number: int, group: int, share: float) -> np.ndarray:
    """Which rows round ``number`` of a group trains on; the others are out of its bag."""
    dice = random.Random(f"{seed}:{number}:{group}")
    return (hashes * dice.randrange(1, PRIME) + dice.randrange(PRIME)) % PRIME < share * PRIME


def gradients(objective: str, label: np.ndarray, margins: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the loss by each class margin (rows x classes)."""
    if objective == "squared":
        return margins - label[:, None], np.ones_like(margins)
    if objective == "poisson":
        mean = np.exp(margins)
        return mean - label[:, None], np.maximum(mean, least)
    if objective == "logistic":
        p = 1 / (1 + np.exp(-margins))
        return p - label[:, None], np.maximum(p * (1 - p), least)
    p = probabilities(margins)
    return p - (label[:, None] == np.arange(margins.shape[1])), np.maximum(p * (1 - p), least)


def probabilities(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def linked(objective: str, margins: np.ndarray) -> np.ndarray:
    if objective == "softmax":
        return probabilities(margins)
    m = margins[:, 0]
    return m if objective == "squared" else np.exp(m) if objective == "poisson" else 1 / (1 + np.exp(-m))


def draws(seed: int, number: int, skipped: int, shape: tuple[int, int]) -> np.ndarray:
    """Random numbers of round ``number`` after the first ``skipped``, the same in every task."""
    dice = np.random.default_rng([seed, number])
    dice.bit_generator.advance(skipped)
    return dice.random(shape)


def random_cuts(rows: np.ndarray, offsets: np.ndarray, dice: Sequence[np.ndarray]) -> np.ndarray:
    """By node and bin, whether one of the draws in ``dice`` for each feature, within the range of the node's rows, took it."""
    running = rows.cumsum(axis=1)
    whole = running[:, offsets[1] - 1][:, None]
    within = running - np.repeat(whole * np.arange(len(offsets) - 1), np.diff(offsets), axis=1)
    least = offsets[:-1] + np.add.reduceat(within < 0.5, offsets[:-1], axis=1)
    width = np.add.reduceat((within > 0.5) & (within < whole - 0.5), offsets[:-1], axis=1)
    taken = np.zeros(rows.shape, bool)
    for drawn in dice:
        at = least + (drawn * width).astype(int)
        node, feature = np.nonzero(width)
        taken[node, at[node, feature]] = True
    return taken


def best_splits(sums: np.ndarray, offsets: np.ndarray, tried: np.ndarray, least: int, l2: float):
    """For each node, the last bin of the best left side (-1 if no split helps), its sums, and those of the node."""
    first = np.repeat(offsets[:-1], np.diff(offsets))
    running = np.concatenate([np.zeros((*sums.shape[:2], 1)), sums.cumsum(axis=2)], axis=2)
    node, one = np.arange(len(tried)), first[tried.argmax(axis=1)]  # any feature that was summed has all rows
    whole = running[:, node, offsets[np.searchsorted(offsets, one, "right")]] - running[:, node, one]
    left = running[:, :, 1:] - running[:, :, first]
    right = whole[:, :, None] - left

    def score(part):
        return part[0] ** 2 / np.maximum(part[1] + l2, 1e-12)

    gain = score(left) + score(right) - score(whole)[:, None]
    gain[~tried | (left[2] < least - 0.5) | (right[2] < least - 0.5)] = -1
    gain[:, offsets[1:] - 1] = -1
    best = gain.argmax(axis=1)
    return np.where(gain[node, best] > 1e-9 * score(whole) + 1e-12, best, -1), left[:, node, best], whole


_margins: dict[tuple[str, str, str], tuple[int, np.ndarray]] = {}


def _by_group(block: Block, margins: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The rows of each group of a block, and their part of ``margins``, which has the groups one below the other."""
    rows = [np.flatnonzero(of) for of in block.groups.T]
    return list(zip(rows, np.split(margins, np.cumsum([len(r) for r in rows])[:-1])))


def _remembered(fit: str, use: str, block: Block, base: np.ndarray, eta: float, history: Sequence[Round]) -> np.ndarray:
    """Margins by class of the rows of each group of a block after all rounds of ``history``."""
    start = base.reshape(block.groups.shape[1], -1)
    if not eta:  # trees that are grown independently of each other
        return np.repeat(start, block.groups.sum(axis=0), axis=0)
    if any(key[0] != fit for key in _margins):
        _margins.clear()
    done, margins = _margins.pop((fit, use, block.name), (0, None))
    if margins is None or done > len(history):
        done, margins = 0, np.repeat(start, block.groups.sum(axis=0), axis=0)
    if done < len(history):
        margins = np.concatenate([_moved(block, group, rows, of, eta, history[done:])
                                  for group, (rows, of) in enumerate(_by_group(block, margins))])
        if margins.nbytes + sum(m.nbytes for _, m in _margins.values() if not isinstance(m, np.memmap)) > REMEMBERED:
            margins = _on_disk(margins)
    _margins[fit, use, block.name] = len(history), margins
    return margins


def _moved(block: Block, group: int, rows: np.ndarray, margins: np.ndarray, eta: float, rounds: Sequence[Round]) -> np.ndarray:
    """Margins of a group's rows after further rounds."""
    models = range(group * margins.shape[1], (group + 1) * margins.shape[1])
    for past in rounds:
        margins = margins + eta * past.values(block.bins, models, rows)
    return margins


def _on_disk(margins: np.ndarray) -> np.ndarray:
    """The same numbers in a file without a name, which goes when they are let go."""
    if not margins.size:
        return margins
    with tempfile.TemporaryFile() as file:
        margins.tofile(file)
        file.flush()
        return np.memmap(file, margins.dtype, "r", shape=margins.shape)


@dataclass
class Step:
    """What the tasks of one job need; see :meth:`sums` and :meth:`staged`."""

    fit: str
    params: object  # BoostParams
    classes: int
    base: np.ndarray  # starting margin of each model
    packed: list  # broadcast lists of past rounds
    recent: list[Round]
    offsets: np.ndarray  # first bin of each feature, and the number of all bins
    growing: Round | None = None
    depth: int = 0
    leaves: np.ndarray | None = None  # model and node of each node that may be split, by model
    first: int = 0  # number of the first of these among all of their level
    level: int = 0  # nodes of the level
    drawn: int = 0  # random numbers that the round took before this level
    tried: np.ndarray | None = None  # whether a model's tree may use a feature
    l2: float = 1.0
    out_of_bag: bool = False

    @property
    def number(self) -> int:
        return len(self.packed) * PACKED + len(self.recent) + 1

    def history(self) -> list[Round]:
        return [r for part in self.packed for r in part.value] + self.recent

    def piece(self) -> int:
        """Nodes whose sums travel together."""
        return max(1, PIECE_BYTES // (24 * int(self.offsets[-1])))

    def sums(self, part: int, blocks: Iterator[bytes]) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        """Sums of gradients, second derivatives and rows by open node and bin, in pieces
        of some nodes, and as piece -1 by group what the last round took off the squared
        error of rows out of its bag."""
        history, bins = self.history(), int(self.offsets[-1])
        total = np.zeros((3, len(self.leaves), bins))
        better = np.zeros((len(self.base) // self.classes, 2))
        for packed in blocks:
            block = pickle.loads(packed)
            margins = _remembered(self.fit, "sums", block, self.base, self.params.eta, history)
            groups = _by_group(block, margins)
            if self.out_of_bag and history and not self.first and not self.depth:
                better += self._improvement(block, groups, history)
            unusual = self._unusual(block)
            for group in np.unique(self.leaves[:, 0] // self.classes):
                self._add(total, block, unusual, group, *groups[group])
        if self.out_of_bag:
            yield -1, (part, better)
        total = total.astype(np.float32 if self.classes > 1 else np.float64)
        for number, at in enumerate(range(0, len(self.leaves), self.piece())):
            yield number, (part, total[:, at:at + self.piece()])

    def splits(self, pieces: Iterator[tuple[int, tuple[int, np.ndarray]]]) -> Iterator[tuple]:
        """The split of each node in ``pieces``, whose parts are added in the order of the blocks."""
        parts: dict[int, list] = {}
        for number, part in pieces:
            parts.setdefault(number, []).append(part)
        for number, found in parts.items():
            found.sort(key=lambda part: part[0])
            total = found[0][1]
            for _, more in found[1:]:
                total = total + more
            yield number, (total if number < 0 else self._split(number * self.piece(), total))

    def _split(self, at: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p, nodes, features = self.params, sums.shape[1], len(self.offsets) - 1
        drawn = self.drawn + (self.first + at) * features
        allowed = self.tried[self.leaves[at:at + nodes, 0]]
        if p.node_colsample < 1:
            order = draws(p.seed, self.number, drawn, (nodes, features)).argsort(axis=1)
            allowed = allowed & (order < max(1, p.node_colsample * features))
            drawn += self.level * features
        allowed = np.repeat(allowed, np.diff(self.offsets), axis=1)
        if p.random_cuts:
            dice = [draws(p.seed, self.number, drawn + i * self.level * features, (nodes, features)) for i in range(p.random_cuts)]
            allowed &= random_cuts(sums[2], self.offsets, dice)
        return best_splits(sums.astype(float), self.offsets, allowed, p.min_instances, self.l2)

    def _bag(self, block: Block, group: int, rows: np.ndarray, number: int) -> np.ndarray:
        """Which of a group's rows round ``number`` trains on."""
        if self.params.subsample >= 1:
            return np.ones(len(rows), bool)
        return sampled(block.hashes[rows], self.params.seed, number, group, self.params.subsample)

    def _unusual(self, block: Block) -> tuple | None:
        """Row, feature and bin of all that differs from the usual bins, unless one model's rows have too much of it."""
        differs = block.bins != block.usual
        if self.classes == 1 and np.count_nonzero(differs) > RARE * differs.size:
            return None
        row, column = np.nonzero(differs)
        return row, column, block.bins[row, column] + self.offsets[column]

    def _add(self, total: np.ndarray, block: Block, unusual: tuple | None, group: int, rows: np.ndarray, margins: np.ndarray) -> None:
        bag = self._bag(block, group, rows, self.number)
        rows = rows[bag]
        g, h = gradients(self.params.objective, block.label[rows], margins[bag], self.params.min_hessian)
        weights = block.weight[rows]
        plain = self.params.objective == "squared" and (weights == 1).all()
        if unusual is not None and len(rows) < len(block.label):
            place = np.full(len(block.label), -1)
            place[rows] = np.arange(len(rows))
            place = place.take(unusual[0])
            inside = np.flatnonzero(place >= 0)
            unusual = place.take(inside), unusual[1].take(inside), unusual[2].take(inside)
        for c in range(self.classes):
            model = group * self.classes + c
            first, end = np.searchsorted(self.leaves[:, 0], [model, model + 1])
            if first == end:
                continue
            open_nodes = np.full(self.growing.feature.shape[1], -1)
            open_nodes[self.leaves[first:end, 1]] = np.arange(end - first)
            number = open_nodes.take(self.growing.nodes(block.bins, model, self.depth, rows))
            here = np.flatnonzero(number >= 0)
            if not len(here):
                continue
            sums = total[:, first:end]
            if unusual is not None:
                self._add_unusual(sums, model, number, here, unusual, [g[:, c] * weights, None if plain else h[:, c] * weights, None], block.usual)
                continue
            weight = weights[here]
            self._add_columns(sums, np.flatnonzero(self.tried[model]), number[here], block.bins.take(rows[here], axis=0),
                              [g[here, c] * weight, None if plain else h[here, c] * weight, None])

    def _add_columns(self, sums: np.ndarray, columns: np.ndarray, number: np.ndarray, binned: np.ndarray, values: list) -> None:
        """Add ``values`` (None: 1 a row) by node and bin, some features at a time, so that what is counted stays in the cache."""
        nodes, together = sums.shape[1], max(1, CACHED // len(number))
        for at in range(0, len(columns), together):
            some = columns[at:at + together]
            first, end = self.offsets[some[0]], self.offsets[some[-1] + 1]
            # Row by row: counting is slow if neighbours go to the same place.
            place = binned.take(some, axis=1) + (self.offsets[some] - first)
            place += (number * (end - first))[:, None]
            place = place.ravel()
            counted = None
            for i, of in enumerate(values):
                if of is not None:
                    found = np.bincount(place, np.repeat(of, len(some)), nodes * (end - first))
                elif counted is None:
                    found = counted = np.bincount(place, minlength=nodes * (end - first))
                else:
                    found = counted
                sums[i, :, first:end] += found.reshape(nodes, -1)

    def _add_unusual(self, sums: np.ndarray, model: int, number: np.ndarray, here: np.ndarray, unusual: tuple, values: list, usual: np.ndarray) -> None:
        """Add ``values`` (None: 1 a row) of only the rows that differ from the usual bin of a
        feature; what a node's rows have besides is in that bin.  Rounding by the difference is
        far below the single precision in which sums of several classes travel."""
        row, column, place = unusual
        _, nodes, bins = sums.shape
        node, columns = number.take(row), np.flatnonzero(self.tried[model])
        if len(here) < len(number) or len(columns) < self.tried.shape[1]:
            inside = np.flatnonzero((node >= 0) & self.tried[model].take(column))
            row, place, node = row.take(inside), place.take(inside), node.take(inside)
        at = place + node * bins
        rest, counted = np.empty((3, nodes, len(columns))), None
        for i, of in enumerate(values):
            if of is None and counted is not None:
                sums[i] += counted
                rest[i] = rest[i - 1]
                continue
            found = np.bincount(at, None if of is None else of.take(row), nodes * bins).reshape(nodes, bins)
            whole = np.bincount(number[here], None if of is None else of[here], nodes)
            rest[i] = whole[:, None] - np.add.reduceat(found, self.offsets[:-1], axis=1)[:, columns]
            sums[i] += found
            counted = found if of is None else None
        sums[:, :, self.offsets[columns] + usual[columns]] += np.where(rest[2] > 0, rest, 0.0)

    def _improvement(self, block: Block, groups: list[tuple[np.ndarray, np.ndarray]], history: list[Round]) -> np.ndarray:
        out = np.zeros((len(groups), 2))
        for group, (rows, margins) in enumerate(groups):
            before = margins - self.params.eta * history[-1].values(block.bins, [group], rows)
            left = ~self._bag(block, group, rows, len(history))
            error = (block.label[rows, None] - np.concatenate([before, margins], axis=1))[left] ** 2
            out[group] = (error[:, 0] - error[:, 1]).sum(), left.sum()
        return out

    def staged(self, blocks: Iterator[bytes], since: int) -> Iterator[tuple]:
        """Label and prediction of each row in each of its groups, after every round from ``since`` on."""
        history = self.history()
        for packed in blocks:
            block = pickle.loads(packed)
            found = _remembered(self.fit, "staged", block, self.base, self.params.eta, history[:since])
            for group, (rows, margins) in enumerate(_by_group(block, found)):
                for number in range(since, len(history) if len(rows) else since):
                    margins = _moved(block, group, rows, margins, self.params.eta, history[number:number + 1])
                    yield number + 1, group, block.label[rows], linked(self.params.objective, margins)


#: Rounds that are broadcast together.
PACKED = 25
