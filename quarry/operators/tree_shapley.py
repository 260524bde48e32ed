"""Exact Shapley values of tree-ensemble predictions against a whole training table.

An input's contribution is the mean, over all orders in which the inputs become known, of how much the
expected prediction changes when this one does; unknown inputs come together from a training row.

A row reaches a leaf if it meets the leaf's conditions on every input. So all that matters about a row, per
leaf, is the set of inputs whose conditions it meets. One pass over the training rows counts those
sets; from the counts follows a small table of contributions per leaf and set, and a row's explanation is a
sum of look-ups. The table has trees x leaves x 2^inputs entries, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are compared with all leaves at once.
BLOCK = 512


@dataclass
class Leaves:
    """All leaves of a forest. Conditions are sorted by leaf and input; ``groups`` begin at ``begin``."""

    slot: np.ndarray
    threshold: np.ndarray
    low_side: np.ndarray
    begin: np.ndarray
    group_bit: np.ndarray
    group_leaf: np.ndarray
    value: np.ndarray
    inputs: int

    def met(self, x: np.ndarray) -> np.ndarray:
        """Per row and leaf, the inputs whose conditions the row meets, as bits."""
        out = np.full((len(x), len(self.value)), (1 << self.inputs) - 1, np.int64)
        if len(self.slot):
            missed = (x[:, self.slot] <= self.threshold) != self.low_side
            failed = np.logical_or.reduceat(missed, self.begin, axis=1) * self.group_bit
            first = np.flatnonzero(np.diff(self.group_leaf, prepend=-1))
            out[:, self.group_leaf[first]] -= np.add.reduceat(failed, first, axis=1)
        return out


def forest_leaves(model, inputs: dict[str, list[int]]) -> Leaves:
    """The leaves of a random-forest classifier and their shares of the probability of class 1.

    ``inputs`` names the inputs and the vector slots of each.
    """
    owner = {slot: place for place, slots in enumerate(inputs.values()) for slot in slots}
    conditions, values = [], []

    def walk(node, path: list[tuple[int, float, bool]], share: float) -> None:
        if node.numDescendants() == 0:
            counts = list(node.impurityStats().stats())
            conditions.extend((len(values), owner[slot], slot, threshold, low) for slot, threshold, low in path)
            values.append(share * counts[1] / sum(counts) if len(counts) > 1 else 0.0)
            return
        split = node.split()
        slot, threshold = split.featureIndex(), split.threshold()
        walk(node.leftChild(), [*path, (slot, threshold, True)], share)
        walk(node.rightChild(), [*path, (slot, threshold, False)], share)

    for tree in model.trees:
        walk(tree._call_java("rootNode"), [], 1 / len(model.trees))
    conditions.sort()
    leaf, place, slot = (np.array([c[i] for c in conditions], np.int64) for i in range(3))
    begin = np.flatnonzero(np.diff(leaf * len(inputs) + place, prepend=-1))
    return Leaves(slot, np.array([c[3] for c in conditions]), np.array([c[4] for c in conditions], bool), begin,
                  1 << place[begin], leaf[begin], np.array(values), len(inputs))


def _contributions(leaves: Leaves, counts: np.ndarray) -> np.ndarray:
    """Contribution of each leaf to each input, by the set of inputs whose conditions a row meets."""
    n, sets = leaves.inputs, np.arange(1 << leaves.inputs)
    inside = (sets[:, None] & sets[None, :]) == sets[None, :]  # [a, s]: s is part of a
    # reach[leaf, s]: the share of training rows that meet the conditions on all inputs outside s.
    reach = (counts @ inside)[:, sets[::-1]] / max(1, counts[0].sum())
    size = np.array([bin(s).count("1") for s in sets])
    table = np.zeros((len(counts), len(sets), n))
    for j in range(n):
        known = (sets >> j) & 1 == 1
        before = np.where(known, size - 1, size)
        weight = np.array([factorial(b) * factorial(n - b - 1) / factorial(n) for b in before]) * np.where(known, 1, -1)
        table[:, :, j] = (reach * weight) @ inside.T * leaves.value[:, None]
    return table


def explain_forest(model, train: DataFrame, rows: DataFrame, key: str, inputs: dict[str, list[int]], features: str = "features") -> DataFrame:
    """One row per row of ``rows`` and input: ``key``, feature, contribution, base_value, prediction.

    ``prediction`` is the probability of class 1; the base value, its mean over ``train``, and a row's
    contributions add up to it. An input that no tree asks for contributes 0. Work and memory grow with
    2^inputs, so slots that belong together, such as the levels of one column, should be one input.
    """
    leaves = forest_leaves(model, inputs)
    shared = rows.sparkSession.sparkContext.broadcast(leaves)
    sets = 1 << len(inputs)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(shared.value.value) * sets, np.int64)
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                met = shared.value.met(np.stack(frame["x"].iloc[at:at + BLOCK]))
                held += np.bincount((met + np.arange(met.shape[1]) * sets).ravel(), minlength=len(held))
        used = np.flatnonzero(held)
        yield pd.DataFrame({"cell": used, "n": held[used]})

    found = (train.select(vector_to_array(features).alias("x")).mapInPandas(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())  # at most leaves x 2^inputs rows
    counts = np.zeros(len(leaves.value) * sets)
    counts[found["cell"].to_numpy(np.int64)] = found["n"]
    counts = counts.reshape(-1, sets)
    base = float(leaves.value @ counts[:, -1] / max(1, counts[0].sum()))
    table = rows.sparkSession.sparkContext.broadcast(_contributions(leaves, counts))
    names = list(inputs)

    def explain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at:at + BLOCK]
                met = shared.value.met(np.stack(part["x"]))
                parts = np.stack([table.value[np.arange(met.shape[1]), row].sum(axis=0) for row in met])
                score = (met == sets - 1) @ shared.value.value
                yield pd.DataFrame({key: np.repeat(part[key].to_numpy(), len(names)), "feature": names * len(part),
                                    "contribution": parts.ravel(), "base_value": base, "prediction": np.repeat(score, len(names))})

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, vector_to_array(features).alias("x")).mapInPandas(
        explain, f"{key} {kind}, feature string, contribution double, base_value double, prediction double")
