"""Multinomial naive Bayes over dense non-negative feature arrays (two or more classes)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import dot_literal


@dataclass
class NaiveBayesModel:
    classes: list[float]
    prior: list[float]
    theta: list[list[float]]

    def score(self, features: Column, c: float) -> Column:
        """``prior_c + theta_c . x``, or null for a class the training rows never had."""
        if c not in self.classes:
            return F.lit(None).cast("double")
        i = self.classes.index(c)
        return F.lit(self.prior[i]) + dot_literal(features, self.theta[i])

    def table(self, spark) -> DataFrame:
        rows = [(c, p, [float(v) for v in th]) for c, p, th in zip(self.classes, self.prior, self.theta)]
        return spark.createDataFrame(rows, "label double, prior double, theta array<double>")

    @staticmethod
    def from_table(table: DataFrame) -> NaiveBayesModel:
        """The model that :meth:`table` describes."""
        rows = table.orderBy("label").collect()  # one row for each class
        return NaiveBayesModel([r["label"] for r in rows], [r["prior"] for r in rows], [r["theta"] for r in rows])


def fit_naive_bayes(df: DataFrame, dim: int, smoothing: float = 1.0, features: str = "features",
                    label: str = "label", n_classes: int = 2) -> NaiveBayesModel:
    """Class counts and per-class feature sums in one grouped aggregate (one row per class).

    ``n_classes`` is how many classes there are; the rows needn't have all of them.
    """
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"),
                                 *[F.sum(F.get(F.col(features), j)).alias(f"s{j}") for j in range(dim)]).collect()
    rows = sorted(rows, key=lambda r: r[label])
    n = sum(r["_n"] for r in rows)
    k = max(n_classes, len(rows))
    classes, prior, theta = [], [], []
    for r in rows:
        sums = [float(r[f"s{j}"] or 0.0) for j in range(dim)]
        total = sum(sums)
        classes.append(float(r[label]))
        prior.append(math.log((r["_n"] + smoothing) / (n + k * smoothing)))
        theta.append([math.log((s + smoothing) / (total + dim * smoothing)) for s in sums])
    return NaiveBayesModel(classes, prior, theta)
