"""Linear and logistic regression by gradient descent, for sweeps over its settings.

``pyspark.ml`` fits with L-BFGS, which has no step size, no share of rows per step and
no path to look at.  Here the step of iteration t is ``step / sqrt(t)`` and weights start
at zero.  Features are standardised by the training rows; the intercept is never penalised.

Logistic regression: one Spark job per iteration adds up the gradients of all settings
at once.  A setting with fewer iterations is an earlier point of the same path, so the
number of jobs is the largest number of iterations, not the number of settings.

Linear regression: a gradient follows from sums of products of the features alone.  One
Spark job takes these sums for each of 64 random blocks of rows.  A step on a random share
of the rows then adds up a random choice of blocks, and needs no further pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.exactsums import (BITS, column_most, feature_matrix, product_sums, units)
from quarry.sources.sinks import replace_table

BLOCKS = 64


def margin(features: Column, weights: list[float]) -> Column:
    """w·x for an array<double> feature column and fixed weights."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0),
                       lambda acc, x: acc + x)


@dataclass(frozen=True)
class LinearModel:
    """Intercept and coefficients for features as they come, not standardised."""

    intercept: float
    coefficients: list[float]

    def margin(self, features: str | Column) -> Column:
        column = F.col(features) if isinstance(features, str) else features
        return F.lit(self.intercept) + margin(column, self.coefficients)

    def save(self, spark: SparkSession, path: str) -> None:
        replace_table(spark.createDataFrame([(self.intercept, self.coefficients)],
                                            "intercept double, coefficients array<double>"), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        row = spark.read.parquet(path).first()
        return cls(row.intercept, list(row.coefficients))


class Scaling(NamedTuple):
    """Means and sample deviations of the features; a feature that never varies is left at 0."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of_products(cls, products: np.ndarray) -> Scaling:
        """From the sums of products of (1, features) with themselves."""
        count, total, squares = products[0, 0], products[0, 1:], np.diag(products)[1:]
        mean = total / max(count, 1)
        spread = squares - total * mean
        varies = spread > 1e-9 * squares
        return cls(mean, np.where(varies, np.sqrt(np.maximum(spread, 0) / max(count - 1, 1)), np.inf))

    def model(self, weights: np.ndarray) -> LinearModel:
        """The model for plain features that equals these weights (intercept first)."""
        plain = weights[1:] / self.deviation
        return LinearModel(float(weights[0] - plain @ self.mean), plain.tolist())


def _width(rows: DataFrame) -> int:
    first = rows.select(F.size("features").alias("n")).first()
    return first.n if first else 0


def _ones(x: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(x), 1)), x])


# ---------------------------------------------------------------- logistic regression

class Penalised(NamedTuple):
    """One path of a logistic sweep: the step and a penalty ``none``, ``l2`` or ``l1``."""

    step: float
    penalty: str = "none"
    strength: float = 0.0


def _next_weights(w: np.ndarray, gradient: np.ndarray, settings: list[Penalised], t: int) -> np.ndarray:
    """Weights (one row per setting) after a step along the mean gradient."""
    step = np.array([[s.step] for s in settings]) / math.sqrt(t)
    strength = np.array([[s.strength] for s in settings])
    l2, l1 = (np.array([[s.penalty == p] for s in settings]) for p in ("l2", "l1"))
    moved = w - step * (gradient + np.where(l2, strength, 0) * w)
    # L1: weights move towards zero by a fixed amount and stop there.
    shrunk = np.sign(moved) * np.maximum(np.abs(moved) - step * strength, 0)
    out = np.where(l1, shrunk, moved)
    out[:, 0] = (w - step * gradient)[:, 0]
    return out


def chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def fit_logistic_paths(train: DataFrame, settings: list[Penalised],
                       iterations: tuple[int, ...]) -> dict[tuple[Penalised, int], LinearModel]:
    """A model for each setting after each of the given numbers of iterations.

    ``train`` has features (array<double>, all of one length) and label (0 or 1), and should be
    cached.  The same rows give the same models, however they are laid out.  Without rows all
    weights are 0.
    """
    width = _width(train)
    rows = train.select("features", F.col("label").cast("double").alias("label"))
    most = np.append(1.0, column_most(rows, "features", width))
    unit = units(most)

    def products(batch):
        x = np.rint(_ones(feature_matrix(batch)) / unit)
        yield 0, x, x
    totals = product_sums(rows, products, 1, (width + 1, width + 1))[0] * np.outer(unit, unit)
    count, scaling = totals[0, 0], Scaling.of_products(totals)
    scaled_unit = units(np.append(1.0, (most[1:] + np.abs(scaling.mean)) / scaling.deviation))
    w = np.zeros((len(settings), width + 1))
    out = {}
    for t in range(1, max(iterations) + 1):
        def gradients(batch, w=w):
            x = _ones((feature_matrix(batch) - scaling.mean) / scaling.deviation)
            error = chance(x @ w.T) - batch.column("label").to_numpy()[:, None]
            yield 0, np.rint(error * 2.0 ** BITS), np.rint(x / scaled_unit)
        sums = product_sums(rows, gradients, 1, w.shape)[0] * 2.0 ** -BITS * scaled_unit
        w = _next_weights(w, sums / max(count, 1), settings, t)
        if t in iterations:
            out |= {(s, t): scaling.model(w[i]) for i, s in enumerate(settings)}
    return out


def count_hits(test: DataFrame, models: list[LinearModel]) -> list[tuple[int, int, int, int]]:
    """(tp, fp, tn, fn) of each logistic model, all in one pass; above 0.5 counts as 1."""
    weights = np.array([[m.intercept, *m.coefficients] for m in models])

    def hits(batch):
        positive = chance(_ones(feature_matrix(batch)) @ weights.T) > 0.5
        label = batch.column("label").to_numpy()[:, None] == 1
        one = np.ones((len(label), 1))
        yield 0, np.hstack([positive, one]).astype(float), np.hstack([label, ~label]).astype(float)
    rows = test.select("features", F.col("label").cast("double").alias("label"))
    found = product_sums(rows, hits, 1, (len(models) + 1, 2))[0].astype(int).tolist()
    ones, zeros = found.pop()
    return [(tp, fp, zeros - fp, ones - tp) for tp, fp in found]


# ---------------------------------------------------------------- linear regression

class Sampled(NamedTuple):
    """One path of a linear sweep: the step and the share of the rows that each step uses."""

    step: float
    share: float = 1.0


def fit_linear_paths(train: DataFrame, validation: DataFrame, settings: list[Sampled],
                     iterations: tuple[int, ...], seed: int = 42,
                     ) -> dict[tuple[Sampled, int], tuple[LinearModel, float | None]]:
    """A model and its validation error (rmse) for each setting and number of iterations.

    Both tables have features (array<double>, all of one length) and label.  Each iteration draws
    its blocks of training rows anew; equal rows share a block.  The error is None if it is not
    finite or there is nothing to validate on.  The same rows give the same result, however they
    are laid out.
    """
    width = _width(train)
    label = F.col("label").cast("double")
    block = F.pmod(F.xxhash64("features", label, F.lit(seed)), F.lit(BLOCKS)).cast("int")
    rows = (train.select(F.concat("features", F.array(label)).alias("v"), block.alias("block"))
            .union(validation.select(F.concat("features", F.array(label)), F.lit(BLOCKS))))
    unit = units(np.append(1.0, column_most(rows, "v", width + 1)))

    def products(batch):
        v, blocks = np.rint(_ones(feature_matrix(batch, "v")) / unit), batch.column("block").to_numpy()
        for b in np.unique(blocks).tolist():
            yield b, v[blocks == b], v[blocks == b]
    sums = product_sums(rows, products, BLOCKS + 1, (width + 2, width + 2)) * np.outer(unit, unit)
    blocks, held_out, tested = sums[:BLOCKS], sums[BLOCKS], sums[BLOCKS][0, 0]
    scaling = Scaling.of_products(blocks.sum(0)[:-1, :-1])
    # Rows of ``turn`` take (1, features, label) to the intercept and each standardised feature.
    turn = np.zeros((width + 1, width + 2))
    turn[0, 0] = 1
    turn[1:, 0] = -scaling.mean / scaling.deviation
    turn[1:, 1:-1] = np.diag(1 / scaling.deviation)
    among, with_label = turn @ blocks @ turn.T, (turn @ blocks)[:, :, -1]
    # Squared errors as the length of a vector: rounding can't make them vanish or go below 0.
    both = np.vstack([turn, np.eye(width + 2)[-1]])
    values, directions = np.linalg.eigh(both @ held_out @ both.T)
    root = np.sqrt(np.maximum(values, 0))[:, None] * directions.T
    out = {}
    for setting in settings:
        w = np.zeros(width + 1)
        for t in range(1, max(iterations) + 1):
            some = np.random.default_rng([seed, t]).permutation(BLOCKS)[
                :max(1, round(setting.share * BLOCKS))]
            count = blocks[some, 0, 0].sum()
            with np.errstate(over="ignore", invalid="ignore"):
                gradient = among[some].sum(0) @ w - with_label[some].sum(0)
                w = w - setting.step / math.sqrt(t) * gradient / max(count, 1)
                if t in iterations:
                    rmse = float(np.linalg.norm(root @ np.append(w, -1)) / math.sqrt(max(tested, 1)))
                    good = tested > 0 and math.isfinite(rmse)
                    out[setting, t] = scaling.model(w), rmse if good else None
    return out
