"""Why a model gives a resident their score: contributions of every input, for one resident and on average.

A logistic model's contributions are its terms. For boosted trees they are exact Shapley values: what an input adds on
average over all orders in which the inputs could become known, where a tree's unknown inputs follow its training rows.
Both add up to the resident's score before it becomes a probability, less one constant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civix.risk.models import TERMS, LogisticResult, model_inputs


@dataclass(frozen=True)
class Leaf:
    """A leaf's weighted value and, per input on its path, the open lower and closed upper limit and the share of rows that pass."""

    value: float
    path: dict[int, tuple[float, float, float]]


def boosted_leaves(spark: SparkSession, model: GBTClassificationModel, path: str) -> list[Leaf]:
    """All leaves of the boosted trees, read from the form in which Spark saves them under ``path``, a new folder."""
    model.save(path)
    trees: dict[int, dict[int, object]] = {}
    for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect():
        trees.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData
    leaves = []

    def descend(nodes: dict, at: int, weight: float, limits: dict) -> None:
        node = nodes[at]
        if node.leftChild < 0:
            leaves.append(Leaf(weight * node.prediction, limits))
            return
        if node.split.numCategories >= 0:
            raise ValueError("only splits of numeric inputs can be explained")
        feature, cut = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        low, high, share = limits.get(feature, (-math.inf, math.inf, 1.0))
        for child, within in ((node.leftChild, (low, min(high, cut))), (node.rightChild, (max(low, cut), high))):
            # The first statistic of a node is the weight of its training rows.
            passed = nodes[child].impurityStats[0] / node.impurityStats[0]
            descend(nodes, child, weight, limits | {feature: (*within, share * passed)})

    for number, nodes in trees.items():
        descend(nodes, 0, model.treeWeights[number], {})
    return leaves


def shapley_values(leaves: list[Leaf], rows: np.ndarray) -> np.ndarray:
    """Contribution of every column of ``rows`` to every row's sum of leaf values.

    A leaf is worth its value times, per input on its path, 1 or 0 if the input is known and the passing share if not. The
    products over all sets of known inputs are summed by set size, so a path of m inputs takes m squared steps.
    """
    out = np.zeros(rows.shape)
    for leaf in leaves:
        inputs, m = list(leaf.path), len(leaf.path)
        known = [((rows[:, f] > leaf.path[f][0]) & (rows[:, f] <= leaf.path[f][1])).astype(float) for f in inputs]
        for j, feature in enumerate(inputs):
            by_size = [np.ones(len(rows))]
            for k, other in enumerate(inputs):
                if k != j:
                    unknown = [s * leaf.path[other][2] for s in by_size] + [0.0]
                    by_size = [u + s for u, s in zip(unknown, [0.0] + [s * known[k] for s in by_size], strict=True)]
            orders = [math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)]
            out[:, feature] += leaf.value * (known[j] - leaf.path[feature][2]) * sum(o * s for o, s in zip(orders, by_size, strict=True))
    return out


def boosted_contributions(model: PipelineModel, rows: DataFrame, path: str) -> DataFrame:
    """(person_id, as_of, one column per input): Shapley values of the boosted model's raw score; ``path`` is a new folder."""
    leaves = rows.sparkSession.sparkContext.broadcast(boosted_leaves(rows.sparkSession, model.stages[-1], path))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shapley_values(leaves.value, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]]))
            yield pa.record_batch([*batch.columns[:2], *(pa.array(values[:, i]) for i in range(len(TERMS)))], names=["person_id", "as_of", *TERMS])

    imputed = model.stages[0].transform(model_inputs(rows)).select("person_id", "as_of", *TERMS)
    return imputed.mapInArrow(explain, "person_id long, as_of date, " + ", ".join(f"{t} double" for t in TERMS))


def logistic_contributions(result: LogisticResult, rows: DataFrame) -> DataFrame:
    """(person_id, as_of, one column per input): each term's coefficient times the value's distance from the training mean."""
    imputed = result.model.stages[0].transform(model_inputs(rows))
    return imputed.select("person_id", "as_of", *[(F.lit(result.coefficients[t]) * (F.col(t) - F.lit(result.train_means[t]))).alias(t) for t in TERMS])


def global_reasons(contributions: DataFrame, model: str) -> DataFrame:
    """(model, feature, mean_abs_contribution, rank) over all rows of ``contributions``, ranked from 1, ties by name."""
    means = contributions.agg(*[F.coalesce(F.avg(F.abs(t)), F.lit(0.0)).alias(t) for t in TERMS])
    rows = means.select(F.explode(F.array(*[F.struct(F.lit(t).alias("feature"), F.col(t).alias("mean")) for t in TERMS])).alias("r"))
    order = Window.partitionBy("model").orderBy(F.desc("mean_abs_contribution"), "feature")
    return (rows.select(F.lit(model).alias("model"), "r.feature", F.col("r.mean").alias("mean_abs_contribution"))
            .withColumn("rank", F.row_number().over(order)))
