"""Weather features from the forecast table.

All functions take the forecast table (long: one row per station, run and
valid time) and return DataFrames; nothing is collected except the scalar
newest run time, which turns into a literal filter that prunes run
partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.functions import angles, physics
from windcast.functions.physics import finite, lead_hours
from windcast.functions.timekeys import ntz
from windcast.operators.filters import filter_lead
from windcast.operators.joins import newest_run, of_run, restrict_stations

KEYS = ["forecast_timestamp", "time_of_prediction", "stationid"]
USED = ["pppp", "ttt", "td", "ff", "dd"]

#: Serving uses next-hour forecasts valid after this time.
HISTORY_AFTER = dt.datetime(2020, 5, 10)


def _clean(forecasts: DataFrame, cols=USED) -> DataFrame:
    """Keys plus the used elements with NaN as null, exact repeats once."""
    return forecasts.select(*KEYS, *[finite(c).alias(c) for c in cols]).distinct()


def next_hour_forecasts(forecasts: DataFrame, stations: DataFrame) -> DataFrame:
    """Lead-1 rows of the selected stations with the used elements."""
    rows = restrict_stations(filter_lead(forecasts), stations)
    return _clean(rows).select(*KEYS, "pppp", "ttt", "td", "ff", "dd")


def air_density_features(forecasts: DataFrame) -> DataFrame:
    """Vapour pressure, humidity, gas constant, air density and raw wind power per row."""
    rows = _clean(forecasts, ["pppp", "ttt", "td", "ff"])
    return rows.select(
        "time_of_prediction",
        "stationid",
        "forecast_timestamp",
        physics.saturation_pressure().alias("e"),
        physics.relative_humidity().alias("phi"),
        physics.moist_gas_constant().alias("rf"),
        physics.air_density().alias("rho"),
        physics.wind_power_density().alias("vw_raw"),
    )


def usable_wind_power(forecasts: DataFrame) -> DataFrame:
    """Usable wind power per row, training (missing gives 0) and serving (missing gives null)."""
    rows = _clean(forecasts, ["pppp", "ttt", "td", "ff"])
    return rows.select(
        "time_of_prediction",
        "stationid",
        "forecast_timestamp",
        physics.usable_wind_power(fill_null=True).alias("vw_train"),
        physics.usable_wind_power(fill_null=False).alias("vw_serve"),
    )


def _next_hour_rows(forecasts: DataFrame, stations: DataFrame, cols) -> DataFrame:
    """Lead-1 rows of selected stations, one per (stationid, forecast_timestamp)."""
    rows = restrict_stations(filter_lead(forecasts), stations)
    return rows.select("stationid", "forecast_timestamp", *[finite(c).alias(c) for c in cols]).distinct()


def weather_vw_series(forecasts: DataFrame, stations: DataFrame, shift_hours: int = -1) -> DataFrame:
    """Training wind power per station, ``<stationid>_vw``, shifted to the energy interval.

    Exact repeats collapse in one distinct on the (narrow) result rows.
    """
    rows = restrict_stations(filter_lead(forecasts), stations)
    return rows.select(
        F.timestamp_add("HOUR", F.lit(shift_hours), F.col("forecast_timestamp")).alias("timestamp"),
        F.concat("stationid", F.lit("_vw")).alias("series"),
        physics.usable_wind_power(fill_null=True).alias("vw"),
    ).distinct()


def weather_direction_series(forecasts: DataFrame, stations: DataFrame, shift_hours: int = -1) -> DataFrame:
    """Wind direction per station, ``<stationid>_dd``, shifted to the energy interval."""
    rows = restrict_stations(filter_lead(forecasts), stations)
    return rows.select(
        F.timestamp_add("HOUR", F.lit(shift_hours), F.col("forecast_timestamp")).alias("timestamp"),
        F.concat("stationid", F.lit("_dd")).alias("series"),
        finite("dd").alias("dd"),
    ).distinct()


def latest_run_forecasts(forecasts: DataFrame, stations: DataFrame) -> DataFrame:
    """Wind speed and serving wind power of the newest run for the selected stations."""
    run = newest_run(forecasts)
    rows = restrict_stations(of_run(forecasts, run), stations)
    rows = rows.select(*KEYS, *[finite(c).alias(c) for c in ["pppp", "ttt", "td", "ff"]]).distinct()
    return rows.select(
        "stationid",
        "forecast_timestamp",
        lead_hours().alias("lead"),
        "ff",
        physics.usable_wind_power(fill_null=False).alias("vw"),
    )


def direction_components(forecasts: DataFrame, stations: DataFrame, radians: bool = False) -> DataFrame:
    """Sine and cosine of direction per station and hour, also weighted by training wind power."""
    rows = _next_hour_rows(forecasts, stations, ["pppp", "ttt", "td", "ff", "dd"])
    sin_dd, cos_dd = angles.direction_components("dd", radians=radians)
    vw = physics.usable_wind_power(fill_null=True)
    return rows.select(
        "stationid",
        F.timestamp_add("HOUR", F.lit(-1), F.col("forecast_timestamp")).alias("timestamp"),
        sin_dd.alias("sin_dd"),
        cos_dd.alias("cos_dd"),
        (sin_dd * vw).alias("vw_sin"),
        (cos_dd * vw).alias("vw_cos"),
    )


def mean_direction_components(forecasts: DataFrame, stations: DataFrame, radians: bool = False) -> DataFrame:
    """Per hour, mean sine and cosine of direction over stations with a direction."""
    comps = direction_components(forecasts, stations, radians).where(F.col("sin_dd").isNotNull())
    return comps.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sin_dd").alias("mean_sin"),
        F.avg("cos_dd").alias("mean_cos"),
    )


def direction_sectors(forecasts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compass sector (0 north, 1 east, 2 south, 3 west) and one indicator per sector."""
    rows = _next_hour_rows(forecasts, stations, ["dd"])
    sector = angles.direction_sector("dd")
    return rows.select(
        "stationid",
        F.timestamp_add("HOUR", F.lit(-1), F.col("forecast_timestamp")).alias("timestamp"),
        sector.alias("sector"),
        *[angles.one_hot(sector, i).alias(name) for i, name in enumerate(["north", "east", "south", "west"])],
    )


def serving_timeline(forecasts: DataFrame, stations: DataFrame,
                     history_after: dt.datetime = HISTORY_AFTER,
                     run: dt.datetime | None = None) -> DataFrame:
    """Next-hour history after a cutoff, plus the whole newest run, with serving wind power.

    The two parts are kept together without removing repeats.  A selected
    station without rows in the newest run gives one row with null times and
    wind power 0.  ``run`` scores a given run instead of the newest; history
    then stops at that run.
    """
    cols = ["forecast_timestamp", "time_of_prediction", "stationid"]
    vw = physics.usable_wind_power(fill_null=False)
    recent = filter_lead(forecasts).where(F.col("forecast_timestamp") > ntz(history_after))
    if run is not None:
        recent = recent.where(F.col("time_of_prediction") < ntz(run))
    history = restrict_stations(recent, stations).select(*cols, vw.alias("vw"))
    run = newest_run(forecasts) if run is None else run
    latest = restrict_stations(of_run(forecasts, run), stations).select(*cols, vw.alias("vw"))
    selected = stations.select("stationid").distinct()
    missing = selected.join(latest.select("stationid").distinct(), "stationid", "left_anti").select(
        F.lit(None).cast("timestamp_ntz").alias("forecast_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("time_of_prediction"),
        "stationid",
        F.lit(0.0).alias("vw"),
    )
    return history.unionByName(latest).unionByName(missing)
