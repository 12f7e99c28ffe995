"""Models: held-out accuracy against the mean baseline, gradients, early stopping."""

import os

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.types import DoubleType, StructField, StructType

from windcast import jobs


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_zone_models_beat_the_mean(spark, medium_dir):
    rows = jobs.train_zone_models(spark, medium_dir).collect()
    assert {r["zone"] for r in rows} == {"50HzT", "AMP", "TBW", "TEN"}
    for r in rows:
        assert r["n_train"] > 0 and r["n_test"] > 0
        assert r["test_mse"] < r["baseline_mse"], r


def test_cross_validation_folds(spark, medium_dir):
    rows = jobs.cross_validate_zones(spark, medium_dir).collect()
    sizes = {r["zone"]: r for r in jobs.train_split_sizes(spark, medium_dir).collect()}
    assert len(rows) == 20
    for r in rows:
        s = sizes[r["zone"]]
        assert r["n_val"] == s["fold_size"] and r["n_fit"] == s["n_train"] - s["fold_size"]
    models = {r["zone"]: r for r in jobs.train_zone_models(spark, medium_dir).collect()}
    for zone, m in models.items():
        folds = [r["test_mse"] for r in rows if r["zone"] == zone]
        assert sum(folds) / len(folds) < m["baseline_mse"]


def test_zone_forecasts_have_skill(spark, medium_dir):
    rows = jobs.forecast_zone_errors(spark, medium_dir).collect()
    assert rows and all(r["n"] > 0 and r["mae"] < r["baseline_mae"] for r in rows)
