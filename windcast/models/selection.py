"""Forward choice of the few stations that together explain each zone's wind generation.

Each choice takes the series that lowers the squared error of a linear fit most, given the earlier
ones. That needs the products of one series with all others, which one pass over the rows adds up on
the executors; no matrix of all pairs of series is built.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.models.network import matrix_of
from windcast.session import ship_by_value

ROWS = 512  # rows in memory at once
TIE = 1e-12  # relative difference of errors that only rounding makes
COLLINEAR = 1e-10  # share of a series' variance below which earlier choices explain all of it


def _products(vectors: DataFrame, means: dict[str, np.ndarray], columns: dict[str, int]) -> dict[str, np.ndarray]:
    """Per zone of ``columns``, the centred products of that column with each one, and each one's squares.

    The label is the last column.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {zone: np.zeros((2, len(means[zone]))) for zone in columns}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                values, zones = np.column_stack((matrix_of(part.column("features")), part.column("label"))), np.array(part.column("zone").to_pylist())
                for zone, column in columns.items():
                    x = np.nan_to_num(values[zones == zone] - means[zone])
                    sums[zone] += x[:, column] @ x, (x * x).sum(axis=0)
        for zone, (products, squares) in sums.items():
            yield pa.record_batch([pa.array([zone] * len(products)), pa.array(range(len(products)), pa.int32()), pa.array(products), pa.array(squares)], ["zone", "column", "product", "square"])

    parts = vectors.where(F.col("zone").isin(*columns)).mapInArrow(add_up, "zone string, column int, product double, square double")
    found = {zone: np.zeros((2, len(means[zone]))) for zone in columns}
    for row in parts.groupBy("zone", "column").agg(F.sum("product"), F.sum("square")).collect():
        found[row[0]][:, row[1]] = row[2:]
    return found


class Choice:
    """What is left to explain of a zone's target and of each series after some choices."""

    def __init__(self, products: np.ndarray, usable: np.ndarray, n: int):
        (*tells, self.rest), squares = products[0], products[1][:-1]
        self.tells, self.left, self.least = np.array(tells), squares.copy(), squares * COLLINEAR
        self.usable, self.n, self.basis = usable.copy(), n, []

    def best(self, min_gain: float) -> int | None:
        """The series that lowers the error most, the first of equals; None if none lowers it enough."""
        open_ = self.usable & (self.left > self.least)
        gains = np.where(open_, self.tells**2 / np.where(open_, self.left, 1), 0)
        most = gains.max(initial=0)
        if not most > min_gain * self.rest:
            return None
        return int(np.flatnonzero(gains >= most - TIE * self.rest)[0])

    def take(self, chosen: int, products: np.ndarray) -> float:
        """The mean squared error with the chosen series, whose products with all series are given."""
        length = np.sqrt(self.left[chosen])
        part = (products - sum(b * b[chosen] for b in self.basis)) / length
        told = self.tells[chosen] / length
        self.rest = max(self.rest - told**2, 0.0)
        self.left, self.tells = self.left - part**2, self.tells - part * told
        self.usable[chosen] = False
        self.basis.append(part)
        return self.rest / self.n


def select_zone_stations(vectors: DataFrame, names: list[str], min_gain: float = 0.01) -> DataFrame:
    """``(zone, rank, series, mse)``: the chosen series per zone, each with the error once it is included.

    ``vectors`` has ``zone``, ``label`` without nulls and ``features``, the values of the series
    ``names``, which stand in binary order. Missing values count as the series' mean; series with fewer
    than two different values are never chosen. The choice ends before a series that lowers the error
    by no more than ``min_gain`` of what it is so far. Zones without rows have no choice.
    """
    ship_by_value(sys.modules[__name__], sys.modules[matrix_of.__module__])
    labels = {r[0]: r[1:] for r in vectors.groupBy("zone").agg(F.avg("label"), F.count("*")).collect()}
    means = {zone: np.append(np.zeros(len(names)), mean) for zone, (mean, _n) in labels.items()}
    usable = {zone: np.zeros(len(names), bool) for zone in labels}
    values = vectors.select("zone", F.posexplode("features").alias("column", "value")).groupBy("zone", "column")
    for zone, column, mean, varied in values.agg(F.avg("value"), F.min("value") < F.max("value")).collect():
        means[zone][column], usable[zone][column] = mean or 0.0, bool(varied)

    first = _products(vectors, means, dict.fromkeys(labels, len(names))) if labels else {}
    choices = {zone: Choice(products, usable[zone], labels[zone][1]) for zone, products in first.items()}
    chosen = []
    while True:
        best = {zone: choice.best(min_gain) for zone, choice in choices.items()}
        best = {zone: column for zone, column in best.items() if column is not None}
        if not best:
            return vectors.sparkSession.createDataFrame(chosen, "zone string, rank int, series string, mse double")
        choices = {zone: choices[zone] for zone in best}
        for zone, products in _products(vectors, means, best).items():
            mse = choices[zone].take(best[zone], products[0][:-1])
            chosen.append((zone, len(choices[zone].basis), names[best[zone]], float(mse)))
