"""Runnable jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables
(``<name>.parquet``), runs one query of the library and returns its result
as a DataFrame.  Jobs that maintain tables (ingest, retention, backfills)
first copy the given tables into a fresh folder below the session's
checkpoint folder and work there, so the given tables are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcast import session as sess
from windcast.models import zones as zone_models
from windcast.models.backtest import backtest
from windcast.models.network import evaluate, save_networks, train_networks
from windcast.models.selection import select_zone_stations as choose_stations
from windcast.models.skill import fit_weights, forecast_runs, skill_by_lead
from windcast.plans import forecasts as fc
from windcast.plans import analysis, ingest, landing, market, monthly, neighbours, serving, training
from windcast.schemas import MARKET_DATASETS, WIND_SPEEDS
from windcast.sources.archives import decode_archives
from windcast.sources.sinks import ForecastTable, MonthTable, export_csv, overwrite_partitions
from windcast.sources.tables import Tables

DEFAULT_NOW = dt.datetime(2020, 5, 30, 7, 10)
DEFAULT_MULTI_HORIZON_NOW = dt.datetime(2020, 5, 30, 6, 10)
DEFAULT_RUN_DATE = dt.date(2020, 5, 2)
DEFAULT_FORECAST_TIME = dt.datetime(2020, 5, 30, 6, 0)
SEED = 42


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    sess.prepare(spark)
    sess.checkpoint_root(spark)
    return Tables(spark, data_dir)


# ---------------------------------------------------------------------------
# Forecast features


def next_hour_forecasts(spark, data_dir):
    t = _tables(spark, data_dir)
    return fc.next_hour_forecasts(t.forecast_values, t.german_stations)


def air_density_features(spark, data_dir):
    return fc.air_density_features(_tables(spark, data_dir).forecast_values)


def usable_wind_power(spark, data_dir):
    return fc.usable_wind_power(_tables(spark, data_dir).forecast_values)


def weather_vw_series(spark, data_dir, export_to: str | None = None):
    t = _tables(spark, data_dir)
    sess.checkpoint_root(spark)
    series = fc.weather_vw_series(t.forecast_values, t.german_stations).checkpoint()
    _export_matrix(spark, series, "timestamp", "series", "vw", export_to, "weather_vw_matrix")
    return series


def weather_direction_series(spark, data_dir, export_to: str | None = None):
    t = _tables(spark, data_dir)
    sess.checkpoint_root(spark)
    series = fc.weather_direction_series(t.forecast_values, t.german_stations).checkpoint()
    _export_matrix(spark, series, "timestamp", "series", "dd", export_to, "weather_dd_matrix")
    return series


def forecast_error_by_lead(spark, data_dir):
    return analysis.forecast_error_by_lead(_tables(spark, data_dir).forecast_values)


def fill_missing_station_wind(spark, data_dir, max_km: float = neighbours.MAX_KM):
    t = _tables(spark, data_dir)
    return neighbours.fill_missing_station_wind(t.forecast_values, t.german_stations, t.station_coords, max_km)


def latest_run_forecasts(spark, data_dir):
    t = _tables(spark, data_dir)
    return fc.latest_run_forecasts(t.forecast_values, t.german_stations)


def direction_components(spark, data_dir):
    t = _tables(spark, data_dir)
    return fc.direction_components(t.forecast_values, t.german_stations)


def mean_direction_components(spark, data_dir):
    t = _tables(spark, data_dir)
    return fc.mean_direction_components(t.forecast_values, t.german_stations)


def direction_sectors(spark, data_dir):
    t = _tables(spark, data_dir)
    return fc.direction_sectors(t.forecast_values, t.german_stations)


def serving_timeline(spark, data_dir):
    t = _tables(spark, data_dir)
    return fc.serving_timeline(t.forecast_values, t.german_stations)


def quarter_hour_grid(spark, data_dir):
    t = _tables(spark, data_dir)
    return serving.quarter_hour_grid(t.forecast_values, t.german_stations)


def serving_vw_grid(spark, data_dir):
    t = _tables(spark, data_dir)
    return serving.serving_vw_grid(t.forecast_values, t.german_stations)


def interpolate_vw_gaps(spark, data_dir, limit: int = 4):
    from windcast.operators import timeseries as ts

    t = _tables(spark, data_dir)
    series = fc.weather_vw_series(t.forecast_values, t.german_stations)
    grid, start = ts.quarter_grid(series, "series", "timestamp", "vw")
    if grid is None:
        return series.limit(0)
    filled = ts.interpolate_linear(grid, "series", "vw", limit)
    return filled.select(ts.regular_time(ts.POS, start, 900).alias("timestamp"), "series", "vw")


def interpolate_wind_direction(spark, data_dir):
    from windcast.operators import timeseries as ts

    t = _tables(spark, data_dir)
    series = fc.weather_direction_series(t.forecast_values, t.german_stations)
    grid, start = ts.quarter_grid(series, "series", "timestamp", "dd")
    if grid is None:
        return series.limit(0)
    filled = ts.interpolate_circular(grid, "series", "dd")
    return filled.select(ts.regular_time(ts.POS, start, 900).alias("timestamp"), "series", "dd")


def drop_sparse_series(spark, data_dir, min_values: int = 3000):
    filled = interpolate_vw_gaps(spark, data_dir)
    counts = filled.groupBy("series").agg(F.count("vw").alias("n_values"))
    return counts.where(F.col("n_values") >= min_values)


# ---------------------------------------------------------------------------
# Market series


def zone_generation_series(spark, data_dir, export_to: str | None = None):
    series = market.zone_generation_series(_tables(spark, data_dir).market_generation).checkpoint()
    _export_matrix(spark, series, "datetime", "mapcode", "actualgenerationoutput", export_to, "generation_matrix")
    return series


def zone_generation_forecast_series(spark, data_dir, export_to: str | None = None):
    series = market.zone_generation_forecast_series(_tables(spark, data_dir).market_wind_solar).checkpoint()
    _export_matrix(spark, series, "datetime", "mapcode", "aggregatedgenerationforecast", export_to,
                   "generation_forecast_matrix")
    return series


def day_ahead_forecast_error(spark, data_dir):
    t = _tables(spark, data_dir)
    return market.day_ahead_forecast_error(t.market_generation, t.market_wind_solar)


def capacity_as_of(spark, data_dir):
    t = _tables(spark, data_dir)
    return market.capacity_at_generation_times(t.market_generation, t.installed_capacity)


def forward_fill_zone_generation(spark, data_dir):
    return market.forward_fill_zone_generation(_tables(spark, data_dir).market_generation)


def market_key_conflicts(spark, data_dir):
    return market.market_key_conflicts(_tables(spark, data_dir).market_generation)


def market_interval_gaps(spark, data_dir):
    return analysis.market_interval_gaps(_tables(spark, data_dir).market_generation)


def wind_market_value(spark, data_dir):
    t = _tables(spark, data_dir)
    return analysis.wind_market_value(t.market_generation, t.market_prices)


def station_zone_correlation(spark, data_dir):
    t = _tables(spark, data_dir)
    return analysis.station_zone_correlation(t.forecast_values, t.german_stations, t.market_generation)


def _export_matrix(spark, long_df, index, key, value, export_to, name) -> None:
    """Write the times x series matrix as CSV.

    The lines are range-sorted by time, so the part files in name order form
    one time-ordered matrix that starts with the header line.  No single task
    writes the whole matrix.
    """
    from windcast.operators.reshape import matrix_lines

    path = export_to or f"{sess.work_dir(spark, 'exports')}/{name}"
    matrix_lines(long_df, index, key, value).write.mode("overwrite").text(path)


# ---------------------------------------------------------------------------
# Forecast ingest and maintenance


def _stored_forecasts(spark, t: Tables, job: str) -> tuple[ForecastTable, str]:
    """A run-partitioned copy of the forecast table in a fresh work folder."""
    root = sess.work_dir(spark, job)
    table = ForecastTable(spark, f"{root}/forecasts")
    table.write_runs(t.forecast_values)
    return table, root


def decode_forecast_archives(spark, data_dir):
    t = _tables(spark, data_dir)
    return decode_archives(t.landing_placemarks, t.landing_steps)


def load_archive_files(spark, data_dir, tables_path: str | None = None):
    """Load new archives; ``tables_path`` names lasting tables, whose runs are not loaded again."""
    t = _tables(spark, data_dir)
    root = tables_path or sess.work_dir(spark, "load_archive_files")
    loaded = t.forecast_values.select("time_of_prediction")
    return landing.load_archive_files(t.archive_files, loaded, ForecastTable(spark, f"{root}/forecasts"), f"{root}/stations")


def station_snapshot(spark, data_dir):
    t = _tables(spark, data_dir)
    root = sess.work_dir(spark, "station_snapshot")
    ingest.replace_station_snapshot(spark, t.landing_placemarks, f"{root}/stations")
    return spark.read.schema(t.station_coords.schema).parquet(f"{root}/stations")


def pending_forecast_runs(spark, data_dir, now: dt.datetime = DEFAULT_NOW):
    t = _tables(spark, data_dir)
    return ingest.pending_forecast_runs(t.forecast_values, t.landing_placemarks, now)


def forecast_run_gaps(spark, data_dir):
    t = _tables(spark, data_dir)
    return ingest.forecast_run_gaps(t.forecast_values, t.landing_placemarks)


def forecast_key_duplicates(spark, data_dir):
    return ingest.forecast_key_duplicates(_tables(spark, data_dir).forecast_values)


def ingest_forecast_runs(spark, data_dir):
    t = _tables(spark, data_dir)
    table, root = _stored_forecasts(spark, t, "ingest_forecast_runs")
    return ingest.ingest_forecast_runs(spark, t.landing_placemarks, t.landing_steps, table,
                                       f"{root}/stations", f"{root}/staging")


def ingest_forecast_runs_multi_horizon(spark, data_dir, now: dt.datetime = DEFAULT_MULTI_HORIZON_NOW):
    from windcast.functions.timekeys import candidate_runs

    t = _tables(spark, data_dir)
    table, root = _stored_forecasts(spark, t, "ingest_multi_horizon")
    return ingest.ingest_forecast_runs(
        spark, t.landing_placemarks, t.landing_steps, table, f"{root}/stations", f"{root}/staging",
        policy="multi_horizon", exempt_newest=False, candidates=candidate_runs(now, 5, 6),
    )


def prune_next_hour(spark, data_dir):
    t = _tables(spark, data_dir)
    table, root = _stored_forecasts(spark, t, "prune_next_hour")
    ingest.apply_retention(table, f"{root}/staging", "next_hour", exempt_newest=True)
    return table.read()


def prune_multi_horizon(spark, data_dir):
    t = _tables(spark, data_dir)
    table, root = _stored_forecasts(spark, t, "prune_multi_horizon")
    ingest.apply_retention(table, f"{root}/staging", "multi_horizon", exempt_newest=False)
    return table.read()


def compact_forecast_table(spark, data_dir):
    t = _tables(spark, data_dir)
    table, root = _stored_forecasts(spark, t, "compact_forecast_table")
    ingest.compact(table, f"{root}/staging")
    return table.read()


def conform_wind_speed_table(spark, data_dir):
    t = _tables(spark, data_dir)
    root = sess.work_dir(spark, "conform_wind_speed_table")
    passing, failing = ingest.conform_wind_speeds(t.forecast_values)
    failing.write.mode("overwrite").parquet(f"{root}/quarantine")
    passing.write.mode("overwrite").parquet(f"{root}/wind_speeds")
    return spark.read.schema(WIND_SPEEDS).parquet(f"{root}/wind_speeds")


# ---------------------------------------------------------------------------
# Monthly market loads


def _month_job(spark, data_dir, table_name, dataset, run_date):
    t = _tables(spark, data_dir)
    root = sess.work_dir(spark, f"month_{dataset}")
    table = MonthTable(spark, f"{root}/{dataset}", MARKET_DATASETS[dataset]["schema"])
    return monthly.daily_load(getattr(t, table_name), table, run_date)


def ingest_generation_month(spark, data_dir, run_date: dt.date = DEFAULT_RUN_DATE):
    return _month_job(spark, data_dir, "market_generation", "generation", run_date)


def ingest_generation_forecast_month(spark, data_dir, run_date: dt.date = DEFAULT_RUN_DATE):
    return _month_job(spark, data_dir, "market_wind_solar", "wind_solar", run_date)


def ingest_prices_month(spark, data_dir, run_date: dt.date = DEFAULT_RUN_DATE):
    return _month_job(spark, data_dir, "market_prices", "prices", run_date)


def load_market_files(spark, data_dir, tables_path: str | None = None):
    """Load all delivered market files; ``tables_path`` names lasting tables, whose other months stay."""
    t = _tables(spark, data_dir)
    root = tables_path or sess.work_dir(spark, "load_market_files")
    tables = {name: MonthTable(spark, f"{root}/{name}", meta["schema"]) for name, meta in MARKET_DATASETS.items()}
    return landing.load_market_files(t.market_files, tables)


def _backfill_job(spark, data_dir, table_name, dataset, tables_path):
    """Months finished in an earlier call with the same ``tables_path`` are not loaded again."""
    t = _tables(spark, data_dir)
    root = tables_path or sess.work_dir(spark, f"backfill_{dataset}")
    table = MonthTable(spark, f"{root}/{dataset}", MARKET_DATASETS[dataset]["schema"])
    progress = monthly.MonthProgress(spark, f"{root}/_{dataset}_months_done")
    return monthly.backfill(getattr(t, table_name), table, progress)


def backfill_generation_history(spark, data_dir, tables_path: str | None = None):
    return _backfill_job(spark, data_dir, "market_generation", "generation", tables_path)


def backfill_wind_solar_history(spark, data_dir, tables_path: str | None = None):
    return _backfill_job(spark, data_dir, "market_wind_solar", "wind_solar", tables_path)


def backfill_price_history(spark, data_dir, tables_path: str | None = None):
    return _backfill_job(spark, data_dir, "market_prices", "prices", tables_path)


# ---------------------------------------------------------------------------
# Training


def _matrix(spark, data_dir, **kw):
    t = _tables(spark, data_dir)
    return training.training_matrix(t.market_generation, t.installed_capacity, t.forecast_values,
                                    t.german_stations, **kw)


def training_set(spark, data_dir, export_to: str | None = None):
    sess.checkpoint_root(spark)
    matrix = _matrix(spark, data_dir).checkpoint()
    _export_matrix(spark, matrix, "timestamp", "column", "value", export_to, "training_matrix")
    return matrix


def training_set_with_direction(spark, data_dir):
    return _matrix(spark, data_dir, with_direction=True)


def train_split_sizes(spark, data_dir):
    return training.train_split_sizes(_matrix(spark, data_dir))


def assemble_feature_vectors(spark, data_dir):
    return training.feature_vectors(_matrix(spark, data_dir))


def _checkpointed_matrix(spark, data_dir):
    sess.checkpoint_root(spark)
    return _matrix(spark, data_dir).checkpoint()


def zone_scaler_statistics(spark, data_dir, seed: int = SEED):
    matrix = _checkpointed_matrix(spark, data_dir)
    features = training.station_features(matrix)
    rows = zone_models.assign_split(matrix, seed)
    stats = zone_models.scaler_statistics(rows, features)
    root = sess.work_dir(spark, "zone_scaler_statistics")
    stats.write.mode("overwrite").partitionBy("zone").parquet(f"{root}/scaler")
    return spark.read.parquet(f"{root}/scaler").select("zone", "feature", "mean", "std")


def train_zone_models(spark, data_dir, seed: int = SEED):
    matrix = _checkpointed_matrix(spark, data_dir)
    root = sess.work_dir(spark, "train_zone_models")
    metrics, stats, models = zone_models.train_zone_models(matrix, seed)
    zone_models.save_zone_models(models, stats, root)
    return metrics


def cross_validate_zones(spark, data_dir, seed: int = SEED):
    return zone_models.cross_validate_zones(_checkpointed_matrix(spark, data_dir), seed)


def backtest_zone_models(spark, data_dir, first_start: dt.datetime = dt.datetime(2020, 4, 1), days: int = 7):
    return backtest(training.feature_vectors(_checkpointed_matrix(spark, data_dir)), first_start, days)


def select_zone_stations(spark, data_dir, min_gain: float = 0.01):
    matrix = _checkpointed_matrix(spark, data_dir)
    return choose_stations(training.feature_vectors(matrix).checkpoint(), training.feature_order(matrix), min_gain)


def zone_forecast_skill_by_lead(spark, data_dir, train_until: dt.datetime = dt.datetime(2020, 4, 13), seed: int = SEED):
    """Errors per lead of models that know nothing after ``train_until``, over the runs from then on."""
    t = _tables(spark, data_dir)
    matrix = _checkpointed_matrix(spark, data_dir).where(F.col("timestamp") < fc.ntz(train_until))
    weights, constants = fit_weights(matrix, seed)
    later = t.forecast_values.where(F.col("time_of_prediction") >= fc.ntz(train_until))
    predicted = forecast_runs(later, t.german_stations, weights, constants)
    series = [f.select("datetime", "mapcode", value) for f, value in (
        (market.zone_generation_series(t.market_generation), "actualgenerationoutput"),
        (market.zone_generation_forecast_series(t.market_wind_solar), "aggregatedgenerationforecast"))]
    return skill_by_lead(predicted, *series)


def _network_data(spark, data_dir, seed):
    """Scaled rows of all zones: fold 0 of the training rows validates, the others fit."""
    matrix = _checkpointed_matrix(spark, data_dir)
    rows, stats, data = zone_models.prepare(matrix, seed)
    part = F.when(~F.col("train"), "test").when(F.col("_rank") < F.floor(F.col("n_train") / zone_models.FOLDS), "val").otherwise("fit")
    data = data.select("zone", F.col("_rank").alias("row"), "fv", F.col("label").alias("y"), part.alias("part")).checkpoint()
    return data, [r[0] for r in stats.select("feature").distinct().orderBy("feature").collect()]


def _mean_errors(data) -> DataFrame:
    """Per zone, the mean squared error on test rows of predicting the mean target of all training rows."""
    means = data.where("part <> 'test'").groupBy("zone").agg(F.avg("y").alias("mean"))
    return data.where("part = 'test'").join(means, "zone").groupBy("zone").agg(F.avg((F.col("y") - F.col("mean")) ** 2).alias("baseline_mse"))


def train_zone_networks(spark, data_dir, seed: int = SEED, max_epochs: int = 500, training_path: str | None = None, **network):
    """Every check of each zone's network training, to its early stop.

    ``training_path`` is a lasting folder: training found there goes on from its last check. It holds
    the training states and, once all zones have ended, their best networks with the feature order.
    """
    root = training_path or sess.work_dir(spark, "train_zone_networks")
    data, features = _network_data(spark, data_dir, seed)
    checks, states = train_networks(data, max_epochs=max_epochs, seed=seed, state_path=f"{root}/states", **network)
    save_networks(spark, states, features, f"{root}/networks")
    return checks.join(_mean_errors(data), "zone")


def fit_network(spark, data_dir, seed: int = SEED, shards: int = 4):
    """Held-out errors of each zone's best network, trained on several shards of the rows at once, next to the mean's."""
    data, _features = _network_data(spark, data_dir, seed)
    checks, states = train_networks(data, shards=shards, seed=seed)
    errors = evaluate(data.where("part = 'test'"), {z: (s.best, s.mean, s.std) for z, s in states.items()})
    rows = [(z, s.control.best_epoch, s.control.best, *errors.get((z, "test"), (None, None))) for z, s in sorted(states.items())]
    best = spark.createDataFrame(rows, "zone string, best_epoch int, best_val_mse double, test_mse double, test_mae double")
    return checks.groupBy("zone").agg(F.count("*").cast("int").alias("checks")).join(best, "zone").join(_mean_errors(data), "zone")


def select_checkpoint(spark, data_dir, seed: int = SEED):
    """The check whose network each zone keeps, and why its training ended there."""
    checks = train_zone_networks(spark, data_dir, seed)
    ends = checks.groupBy("zone").agg(
        F.max(F.when(F.col("saved"), F.struct("epoch", "val_mse", "test_mse"))).alias("kept"),
        F.max("epoch").alias("last_epoch"), F.count_distinct("rate").cast("int").alias("rates_used"), F.min("rate").alias("last_rate"))
    return ends.select("zone", F.col("kept.epoch").alias("best_epoch"), F.col("kept.val_mse").alias("val_mse"), F.col("kept.test_mse").alias("test_mse"),
                       "last_epoch", "rates_used", "last_rate")


# ---------------------------------------------------------------------------
# Serving


def serving_features(spark, data_dir, seed: int = SEED):
    t = _tables(spark, data_dir)
    stats = zone_scaler_statistics(spark, data_dir, seed)
    grid = serving.serving_vw_grid(t.forecast_values, t.german_stations)
    return serving.feature_rows(serving.serving_features(grid, stats), stats)


def forecast_zones(spark, data_dir, now: dt.datetime = DEFAULT_FORECAST_TIME, seed: int = SEED, tables_path: str | None = None):
    """The zone forecasts of ``now``, added to the predictions table below ``tables_path``.

    The table is partitioned by the time of forecast, so a repeated call replaces its own rows only.
    """
    t = _tables(spark, data_dir)
    matrix = _checkpointed_matrix(spark, data_dir)
    root = sess.work_dir(spark, "forecast_zones")
    _metrics, stats, models = zone_models.train_zone_models(matrix, seed)
    # Serving reads the models and statistics back, as a separate scoring job would.
    zone_models.save_zone_models(models, stats, f"{root}/models")
    models, stats = zone_models.load_zone_models(spark, f"{root}/models")
    grid = serving.serving_vw_grid(t.forecast_values, t.german_stations)
    features = serving.serving_features(grid, stats)
    result = serving.forecast_zones(features, models, now).checkpoint()
    issued = result.withColumn("issued", F.date_format("time_of_forecast", "yyyyMMddHHmmss"))
    overwrite_partitions(issued, f"{tables_path or root}/predictions", ["issued"])
    export_csv(result.orderBy("forecast_timestamp"), f"{root}/predictions_csv", header=False, null_value="-")
    return result


def forecast_zone_errors(spark, data_dir, now: dt.datetime = DEFAULT_FORECAST_TIME, seed: int = SEED):
    """How good the zone forecasts are where actual generation is known.

    The models are trained on the time before the first forecast hour only.
    Per zone, over forecast quarter hours with an actual value: rows, mean
    absolute error of the model, mean absolute error of predicting the
    training target mean, and the skill 1 - mae / baseline_mae.
    """
    from windcast.schemas import ZONES

    t = _tables(spark, data_dir)
    matrix = _checkpointed_matrix(spark, data_dir).where(F.col("timestamp") <= fc.ntz(fc.HISTORY_AFTER))
    _metrics, stats, models = zone_models.train_zone_models(matrix, seed)
    rows = zone_models.assign_split(matrix, seed)
    means = {r["zone"]: r["m"] for r in rows.where("train").groupBy("zone").agg(F.avg("label").alias("m")).collect()}
    grid = serving.serving_vw_grid(t.forecast_values, t.german_stations)
    predicted = serving.forecast_zones(serving.serving_features(grid, stats.checkpoint()), models, now).checkpoint()
    actual = market.zone_generation_series(t.market_generation)
    parts = []
    for zone, (mapcode, _c) in ZONES.items():
        fc_col = f"DE_{zone}_FC"
        pairs = predicted.select("forecast_timestamp", F.col(fc_col).alias("fc")).join(
            actual.where(F.col("mapcode") == mapcode).select(
                F.col("datetime").alias("forecast_timestamp"), F.col("actualgenerationoutput").alias("actual")),
            "forecast_timestamp",
        ).where(F.col("actual").isNotNull() & F.col("fc").isNotNull())
        parts.append(pairs.agg(
            F.lit(zone).alias("zone"),
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(F.col("fc") - F.col("actual"))).alias("mae"),
            F.avg(F.abs(F.lit(means.get(zone)) - F.col("actual"))).alias("baseline_mae"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("skill", 1 - F.col("mae") / F.col("baseline_mae"))
