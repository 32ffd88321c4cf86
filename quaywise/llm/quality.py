"""A quality classifier: kernel ridge regression through random Fourier features.

Cosines of random projections stand for a Gaussian kernel over the standardised
statistics of a text. Ridge regression on them needs only sums over rows, which
every partition adds up for itself. Rows left out of the fit then calibrate its
outputs to probabilities by isotonic regression on narrow classes of output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm.statistics import SHARES

FEATURES = 256
#: Width of the kernel, in standard deviations per statistic.
WIDTH = 4.0
RIDGE = 1e-3
CALIBRATED = 5  # one training row in so many is kept for calibration
CLASSES = 2000
SUMMERS = 16


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    shares: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        turn, shift = rng.normal(size=(x.shape[1], FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES)
        cosines = np.cos(np.clip((x - self.mean) / self.scale, -8, 8) @ turn + shift) * np.sqrt(2 / FEATURES)
        return np.column_stack([cosines, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.outputs, self.shares)


def rising(outputs: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: pool neighbours until the share of good rows nowhere falls; gives the points of a line."""
    pools: list[list[float]] = []
    for x, g, k in zip(outputs, good, n, strict=True):
        pools.append([x * k, g, k])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    x, g, k = np.array(pools).T
    return x / k, g / k


def _added(parts: DataFrame) -> np.ndarray:
    """The sum of all vectors; a few tasks add up the partitions' sums, so that the driver gets few, however many there are."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for rows in batches:
            for v in rows["v"]:
                total = total + np.asarray(v)
        if not isinstance(total, int):
            yield pd.DataFrame({"v": [total]})

    rows = parts.repartition(SUMMERS).mapInPandas(add, "v array<double>").collect()
    return np.sum([r.v for r in rows], axis=0)


def fit(labelled: DataFrame) -> Model:
    """Fit to all rows of (shares array<double>, label int), a stored or cheap frame without nulls.

    With no rows, or labels of one kind only, every score is the share of good labels (0.5 if there are none).
    """
    columns = [F.col("shares")[i] for i in range(len(SHARES))]
    first = labelled.agg(F.count("*").alias("n"), F.avg("label").alias("good"), F.array([F.avg(c) for c in columns]).alias("mean"),
                         F.array([F.stddev_pop(c) for c in columns]).alias("scale")).first()
    if not first.n or first.good in (0.0, 1.0):
        rate = 0.5 if first.good is None else first.good
        width = len(SHARES)
        return Model(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.array([rate]))
    model = Model(np.array(first.mean), np.maximum(first.scale, 1e-3), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    part = F.pmod(F.xxhash64("shares"), F.lit(CALIBRATED))
    size = FEATURES + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for rows in batches:
            if len(rows):
                z = model.features(np.stack(rows["shares"]))
                total += z.T @ np.column_stack([z, rows["label"].to_numpy(dtype=float)])
        yield pd.DataFrame({"v": [total.ravel()]})

    total = _added(labelled.where(part != 0).mapInPandas(sums, "v array<double>")).reshape(size, size + 1)
    rows = max(1.0, total[-1, -2])
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * rows / FEATURES * np.eye(size), total[:, -1])
    output = F.pandas_udf(lambda x: pd.Series(model.raw(np.stack(x)) if len(x) else [], dtype="float64"), "double")
    left = labelled.where(part == 0).select(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), output("shares"))).alias("y"), "label")
    pools = left.groupBy(F.floor(F.col("y") * CLASSES / 3).alias("class")).agg(F.avg("y").alias("y"), F.sum("label").alias("good"), F.count("*").alias("n"))
    pools = pools.toPandas().sort_values("class")
    if len(pools):
        model.outputs, model.shares = rising(pools["y"].to_numpy(), pools["good"].to_numpy(dtype=float), pools["n"].to_numpy(dtype=float))
    else:
        model.outputs, model.shares = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score(shares, model: Model) -> F.Column:
    """Column of probabilities that a text is good, from its statistics."""
    return F.pandas_udf(lambda x: pd.Series(model.score(np.stack(x)) if len(x) else [], dtype="float64"), "double")(shares)
