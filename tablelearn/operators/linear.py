"""Linear models trained by deterministic full-batch gradient descent.

At iteration ``t = 1, 2, ...`` the step is ``eta = step / sqrt(t)`` and ``g`` is the mean row
gradient. The L2 update is ``w <- (1 - eta reg) w - eta g``; the L1 update soft-thresholds
``v = w - eta g`` by ``eta reg``. From ``t = 2`` the loop stops when
``||w_t - w_(t-1)|| < tol * max(||w_t||, 1)``. The start is ``w = 0`` and there is no intercept.

Two training paths share these rules:

* :func:`fit_gradient` runs one Spark aggregate per iteration (logistic and hinge losses).
* For least squares the mean gradient is ``(G w - b) / n`` with ``G = X^T X`` and ``b = X^T y``,
  so :func:`least_squares_stats` computes ``G``, ``b`` and ``n`` in a single pass over the
  rows (partial sums per partition, merged by Spark) and :func:`descend_least_squares` runs
  any number of iterations and settings on those model-sized statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.columns import dot_literal


def _update(w: np.ndarray, g: np.ndarray, eta: float, reg: float, reg_type: str | None) -> np.ndarray:
    if reg_type == "l1":
        v = w - eta * g
        out = np.sign(v) * np.maximum(0.0, np.abs(v) - eta * reg)
        return out + 0.0  # turns -0.0 into 0.0
    shrink = 1.0 - eta * reg if reg_type in ("l2", None) and reg else 1.0
    return shrink * w - eta * g


def _converged(prev: np.ndarray, cur: np.ndarray, tol: float) -> bool:
    return float(np.linalg.norm(prev - cur)) < tol * max(float(np.linalg.norm(cur)), 1.0)


def row_multiplier(loss: str, margin: Column, label: Column) -> Column:
    """Per-row factor ``m`` such that the row gradient is ``m * x``."""
    if loss == "logistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - label
    if loss == "hinge":
        s = label * 2.0 - 1.0
        return F.when(s * margin < 1.0, -s).otherwise(F.lit(0.0))
    if loss == "squared":
        return margin - label
    raise ValueError(loss)


def fit_gradient(df: DataFrame, dim: int, loss: str, iterations: int = 10, step: float = 1.0, reg: float = 0.0,
                 reg_type: str | None = "l2", tol: float = 0.001, features: str = "features",
                 label: str = "label") -> np.ndarray:
    """Full-batch gradient descent with one aggregate per iteration. ``df`` should be persisted."""
    w = np.zeros(dim)
    y = F.col(label).cast("double")
    for t in range(1, iterations + 1):
        mult = row_multiplier(loss, dot_literal(F.col(features), w), y)
        row = df.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.sum(mult * F.get(F.col(features), j)).alias(f"g{j}") for j in range(dim)]).first()
        n = row["_n"]
        if not n:
            break
        g = np.array([row[f"g{j}"] or 0.0 for j in range(dim)]) / n
        prev, w = w, _update(w, g, step / math.sqrt(t), reg, reg_type)
        if t >= 2 and _converged(prev, w, tol):
            break
    return w


@dataclass
class LeastSquaresStats:
    n: int
    xtx: np.ndarray
    xty: np.ndarray


def least_squares_stats(df: DataFrame, dim: int, features: str = "features", label: str = "label") -> LeastSquaresStats:
    """``n``, ``X^T X`` and ``X^T y`` in one pass: NumPy partial sums per Arrow batch, merged by Spark."""
    import pandas as pd

    width = dim * dim + dim + 1

    def partial(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        acc = np.zeros(width)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.asarray(np.stack(pdf["f"].to_numpy()), dtype=float).reshape(len(pdf), dim)
            yv = pdf["y"].to_numpy(dtype=float)
            acc[: dim * dim] += (x.T @ x).ravel()
            acc[dim * dim: dim * dim + dim] += x.T @ yv
            acc[-1] += len(pdf)
        nz = np.nonzero(acc)[0]
        yield pd.DataFrame({"pos": nz.astype("int32"), "v": acc[nz]})

    rows = df.select(F.col(features).alias("f"), F.col(label).cast("double").alias("y"))
    merged = rows.mapInPandas(partial, "pos int, v double").groupBy("pos").agg(F.sum("v").alias("v")).collect()
    acc = np.zeros(width)
    for r in merged:
        acc[r["pos"]] = r["v"]
    return LeastSquaresStats(int(round(acc[-1])), acc[: dim * dim].reshape(dim, dim), acc[dim * dim: dim * dim + dim])


def running_least_squares_stats(df: DataFrame, dim: int, group: str, features: str = "features",
                                label: str = "label") -> list[tuple[object, LeastSquaresStats]]:
    """For each value of ``group`` in order, the statistics of all rows with smaller values, from one pass over the rows.

    The driver gets as many numbers per group as one model has.
    """
    import pandas as pd

    def partial(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for pdf in batches:
            for key, rows in pdf.groupby("g"):
                x, y = np.stack(rows["f"].to_numpy()).astype(float), rows["y"].to_numpy(dtype=float)
                both = np.concatenate([(x.T @ x).ravel(), x.T @ y, [len(rows)]])
                at = np.flatnonzero(both)
                yield pd.DataFrame({"g": key, "pos": at.astype("int32"), "v": both[at]})

    rows = df.select(F.col(group).alias("g"), F.col(features).alias("f"), F.col(label).cast("double").alias("y"))
    parts = rows.mapInPandas(partial, df.select(F.col(group).alias("g")).schema.add("pos", T.IntegerType()).add("v", T.DoubleType())).groupBy("g", "pos").agg(F.sum("v").alias("v"))
    merged, total, out = parts.toPandas(), np.zeros(dim * dim + dim + 1), []
    for key, own in sorted(merged.groupby("g"), key=lambda part: part[0]):
        out.append((key, LeastSquaresStats(int(total[-1]), total[:dim * dim].reshape(dim, dim).copy(), total[dim * dim:-1].copy())))
        total[own["pos"]] += own["v"]
    return out


def descend_least_squares(stats: LeastSquaresStats, iterations: int = 10, step: float = 0.1, reg: float = 0.0,
                          reg_type: str | None = "l2", tol: float = 0.001,
                          snapshots: Sequence[int] | None = None) -> np.ndarray | dict[int, np.ndarray]:
    """Gradient descent on least-squares statistics; with ``snapshots``, the weights after each listed
    iteration count (a run stopped early keeps its final weights for every later count)."""
    dim = stats.xty.shape[0]
    w = np.zeros(dim)
    wanted = sorted(set(snapshots)) if snapshots else [iterations]
    out: dict[int, np.ndarray] = {}
    last = max(wanted)
    stopped = False
    for t in range(1, last + 1):
        if not stopped and stats.n:
            g = (stats.xtx @ w - stats.xty) / stats.n
            prev, w = w, _update(w, g, step / math.sqrt(t), reg, reg_type)
            if t >= 2 and _converged(prev, w, tol):
                stopped = True
        if t in wanted:
            out[t] = w.copy()
    return out if snapshots else out[iterations]


def holdout_log_errors(test: DataFrame, weights: Sequence[np.ndarray], features: str = "features",
                       label: str = "label") -> list[tuple[int, int, float | None]]:
    """For each weight vector: ``(n_test, n_invalid, rmsle)`` over ``test`` in one pass.

    Predictions ``p = w.x``; rows with ``p <= -1`` are invalid, and rmsle is null when any is.
    """
    import pandas as pd

    wmat = np.column_stack([np.asarray(w, dtype=float) for w in weights]) if weights else np.zeros((0, 0))
    k = wmat.shape[1]
    dim = wmat.shape[0]

    def partial(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        n = np.zeros(k)
        bad = np.zeros(k)
        sq = np.zeros(k)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.asarray(np.stack(pdf["f"].to_numpy()), dtype=float).reshape(len(pdf), dim)
            yv = pdf["y"].to_numpy(dtype=float)
            p = x @ wmat
            invalid = p <= -1.0
            with np.errstate(invalid="ignore", divide="ignore"):
                d = np.where(invalid, 0.0, np.log1p(np.where(invalid, 0.0, p)) - np.log1p(yv)[:, None])
            n += len(pdf)
            bad += invalid.sum(axis=0)
            sq += (d * d).sum(axis=0)
        yield pd.DataFrame({"s": np.arange(k, dtype="int32"), "n": n, "bad": bad, "sq": sq})

    rows = test.select(F.col(features).alias("f"), F.col(label).cast("double").alias("y"))
    merged = (rows.mapInPandas(partial, "s int, n double, bad double, sq double")
              .groupBy("s").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum("sq").alias("sq"))
              .collect())
    by = {r["s"]: r for r in merged}
    out = []
    for s in range(k):
        r = by.get(s)
        n, bad, sq = (int(r["n"]), int(r["bad"]), r["sq"]) if r else (0, 0, 0.0)
        out.append((n, bad, math.sqrt(sq / n) if n and not bad else None))
    return out


def weights_table(spark, w: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "dim int, weight double")


def weights_from_table(table: DataFrame) -> np.ndarray:
    """The weights that :func:`weights_table` describes."""
    return np.array([r["weight"] for r in table.orderBy("dim").collect()])
