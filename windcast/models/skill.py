"""How far ahead the zone models can be trusted: their errors per lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.functions.numeric import mask_infinite
from windcast.functions.physics import lead_hours, usable_wind_power
from windcast.models.zones import make_estimator, prepare
from windcast.operators.joins import join_small, restrict_stations
from windcast.schemas import ZONES


def fit_weights(matrix: DataFrame, seed: int = 42) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Linear zone models fitted on all labelled rows of a training matrix.

    Returns ``(zone, feature, mean, weight)``, weights being per unit of the unscaled feature, and per
    zone the intercept and the mean target.
    """
    _rows, stats, data = prepare(matrix, seed, train_fraction=1.0)
    data = data.drop("fv").checkpoint()
    features = [r[0] for r in stats.select("feature").distinct().orderBy("feature").collect()]
    weights, constants = [], {}
    for zone, mean in data.groupBy("zone").agg(F.avg("label")).collect():
        model = make_estimator(seed=seed, n_features=len(features)).fit(data.where(F.col("zone") == zone))
        weights += [(zone, f, float(w)) for f, w in zip(features, model.coefficients)]
        constants[zone] = (float(model.intercept), mean)
    found = matrix.sparkSession.createDataFrame(weights, "zone string, feature string, weight double").join(stats, ["zone", "feature"])
    return found.select("zone", "feature", "mean", F.when(F.col("std") != 0, F.col("weight") / F.col("std")).alias("weight")), constants


def forecast_runs(forecasts: DataFrame, stations: DataFrame, weights: DataFrame, constants: dict[str, tuple[float, float]]) -> DataFrame:
    """``(zone, lead, timestamp, forecast, mean)``: one forecast per zone, run and valid time ahead of the run.

    A linear model is a sum over stations, so each row adds its part for all zones at once and no
    feature vectors are built. Missing values and absent stations add nothing, like the mean. The
    forecast is for the interval that starts an hour before the valid time, as in training.
    """
    zones = sorted(constants)
    wide = weights.groupBy("feature").agg(*(F.max(F.when(F.col("zone") == zone, F.struct("weight", "mean"))).alias(f"z{i}") for i, zone in enumerate(zones)))
    ahead = restrict_stations(forecasts.where(lead_hours() >= 1), stations)
    rows = ahead.select("time_of_prediction", "forecast_timestamp", F.concat("stationid", F.lit("_vw")).alias("feature"), mask_infinite(usable_wind_power()).alias("vw")).distinct()
    parts = [F.sum(F.col(f"z{i}.weight") * (F.col("vw") - F.col(f"z{i}.mean"))).alias(f"s{i}") for i in range(len(zones))]
    sums = join_small(rows, wide, "feature", "left").groupBy("time_of_prediction", "forecast_timestamp").agg(*parts)
    each = [F.struct(F.lit(zone).alias("zone"), (F.coalesce(f"s{i}", F.lit(0.0)) + constants[zone][0]).alias("forecast"), F.lit(constants[zone][1]).alias("mean")) for i, zone in enumerate(zones)]
    start = F.timestamp_add("HOUR", F.lit(-1), F.col("forecast_timestamp"))
    return sums.select(lead_hours().alias("lead"), start.alias("timestamp"), F.inline(F.array(*each)))


def skill_by_lead(predicted: DataFrame, actual: DataFrame, published: DataFrame) -> DataFrame:
    """Mean absolute errors per zone and lead of the model, the published forecast and the mean training target.

    ``actual`` and ``published`` are ``(datetime, mapcode, value)``; intervals count where both have a value.
    """
    names = F.create_map(*[F.lit(x) for zone, (mapcode, _capacity) in ZONES.items() for x in (mapcode, zone)])
    known = actual.toDF("timestamp", "mapcode", "actual").dropna().join(published.toDF("timestamp", "mapcode", "published").dropna(), ["timestamp", "mapcode"])
    known = known.withColumn("zone", names[F.col("mapcode")])
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual")))
    return predicted.join(known, ["zone", "timestamp"]).groupBy("zone", "lead").agg(
        F.count("*").alias("n"), error("forecast").alias("model_mae"), error("published").alias("published_mae"), error("mean").alias("baseline_mae"))
