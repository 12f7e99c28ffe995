"""Ridge regression with more features than rows, solved exactly through the rows' inner products.

The coefficients are a weighted sum of the rows, and the weights solve a linear system as wide as the
rows are many. Its matrix is summed over slices of the features, so no task holds all of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.models.network import matrix_of
from windcast.session import ship_by_value

SLICE = 2048  # features of one task
MAX_ROWS = 10_000  # the task that solves the system holds two matrices of this width, 1.6 GB


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))


def _centred(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    x = matrix_of(group.sort_by("id").column("x").combine_chunks())
    mean = x.mean(axis=0)
    return x - mean, mean


def _products(group: pa.Table) -> pa.Table:
    """The lower half of the rows' inner products over a slice; the first slice adds the labels as row -1."""
    x, _mean = _centred(group)
    batches = []
    for at in range(0, len(x), 256):
        block = x[at : at + 256] @ x[: at + 256].T
        number = np.arange(at, at + len(block))
        batches.append(pa.record_batch([pa.array(number), _lists([row[: i + 1] for i, row in zip(number, block)])], ["row", "part"]))
    if group.column("slice")[0].as_py() == 0:
        batches.append(pa.record_batch([pa.array([-1]), _lists([group.sort_by("id").column("y").to_numpy()])], ["row", "part"]))
    return pa.Table.from_batches(batches)


class WideRidge:
    """Fits ``(features, label)`` like :class:`LinearRegression` with an L2 penalty on unscaled features.

    ``otherwise`` is the estimator for more than ``MAX_ROWS`` rows.
    """

    def __init__(self, penalty: float, otherwise: LinearRegression):
        self.penalty, self.otherwise = penalty, otherwise

    def fit(self, rows: DataFrame) -> LinearRegressionModel:
        n, penalty = rows.count(), self.penalty
        if n > MAX_ROWS:
            return self.otherwise.fit(rows)
        ship_by_value(sys.modules[__name__], sys.modules[matrix_of.__module__])

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix_of(batch.column("x"))
                for i, at in enumerate(range(0, x.shape[1], SLICE)):
                    yield pa.record_batch([pa.array([i] * len(x), pa.int32()), batch.column("id"), batch.column("y"), _lists(list(x[:, at : at + SLICE]))], ["slice", "id", "y", "x"])

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            products, y = np.zeros((n, n)), None
            for batch in batches:
                for i, part in zip(batch.column("row").to_pylist(), batch.column("part")):
                    values = part.values.to_numpy()
                    if i < 0:
                        y = values
                    else:
                        products[i, : i + 1] += values
            for i in range(n):
                products[i, i + 1 :] = products[i + 1 :, i]
            spread = y.std(ddof=1) if n > 1 else 0.0
            products[np.diag_indices(n)] += n * penalty / (spread or 1.0)
            yield pa.record_batch([_lists([np.linalg.solve(products, y - y.mean()), np.array([y.mean()])])], ["weights"])

        numbered = rows.select(F.monotonically_increasing_id().alias("id"), F.col("label").cast("double").alias("y"), vector_to_array("features").alias("x"))
        slices = numbered.mapInArrow(cut, "slice int, id long, y double, x array<double>").repartition("slice").cache()
        products = slices.groupBy("slice").applyInArrow(_products, "row long, part array<double>")
        weights, (mean,) = (np.array(r[0]) for r in products.repartition(1).mapInArrow(solve, "weights array<double>").collect())

        def combine(group: pa.Table) -> pa.Table:
            x, centre = _centred(group)
            found = weights @ x
            return pa.table([group.column("slice")[:1], _lists([found]), pa.array([float(found @ centre)])], ["slice", "coefficients", "shift"])

        found = sorted(slices.groupBy("slice").applyInArrow(combine, "slice int, coefficients array<double>, shift double").collect())
        slices.unpersist()
        coefficients = Vectors.dense(np.concatenate([r["coefficients"] for r in found]))
        context = rows.sparkSession.sparkContext
        made = context._jvm.org.apache.spark.ml.regression.LinearRegressionModel(self.otherwise.uid, _py2java(context, coefficients), float(mean - sum(r["shift"] for r in found)))
        return LinearRegressionModel(made)
