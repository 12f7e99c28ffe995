"""Wind power of stations without a value, taken from the nearest station that has one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windcast.functions.physics import finite, usable_wind_power
from windcast.operators import timeseries as ts
from windcast.operators.filters import filter_lead
from windcast.operators.joins import join_small, restrict_stations
from windcast.session import materialize

EARTH_KM = 6371.0
MAX_KM = 200.0
NEAREST = 8  # neighbours that are tried before all others


def _distance_km(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Great-circle distance of two positions in radians, to the metre."""
    part = F.sin((other_lat - lat) / 2) ** 2 + F.cos(lat) * F.cos(other_lat) * F.sin((other_lon - lon) / 2) ** 2
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0)))), 3)


def nearby_stations(stations: DataFrame, others: DataFrame, coords: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """``(stationid, source, distance_km, nearness)``: for each station the others at most ``max_km`` away, nearest first.

    ``coords`` holds the longitude as ``lat`` and the latitude as ``long``; stations without a position
    have no neighbours. Space is cut into cubes as wide as the greatest distance, so that neighbours
    stand in the same or in adjoining cubes, at the poles and the date line too.
    """
    width = 2 * math.sin(min((max_km + 0.001) / (2 * EARTH_KM), math.pi / 2))
    places = coords.select("stationid", F.radians(finite("lat")).alias("lon"), F.radians(finite("long")).alias("lat")).dropna()
    axes = {"x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat")}
    places = places.withColumns({axis: F.floor(value / width) for axis, value in axes.items()})
    asked = places.join(stations.select("stationid").distinct(), "stationid", "left_semi")
    for axis in axes:
        asked = asked.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    found = places.join(others.select("stationid").distinct(), "stationid", "left_semi")
    pairs = asked.join(found.select(F.col("stationid").alias("source"), F.col("lon").alias("lon_"), F.col("lat").alias("lat_"), *axes), list(axes))
    pairs = pairs.select("stationid", "source", _distance_km(*map(F.col, ("lon", "lat", "lon_", "lat_"))).alias("distance_km"))
    order = Window.partitionBy("stationid").orderBy("distance_km", "source")
    return pairs.where((F.col("stationid") != F.col("source")) & (F.col("distance_km") <= max_km)).withColumn("nearness", F.row_number().over(order))


def fill_missing_station_wind(forecasts: DataFrame, stations: DataFrame, coords: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """Next-hour wind power per selected station and hour, missing values from the nearest station with one.

    ``source`` names the station a value comes from, and ``distance_km`` how far away it is. A missing
    wind speed is a missing value, not calm. Of several runs the latest counts. Where no station within
    ``max_km`` has a value, ``vw``, ``source`` and ``distance_km`` are null.
    """
    value = F.when(finite("ff").isNotNull(), usable_wind_power(fill_null=False))
    latest = filter_lead(forecasts).groupBy("stationid", "forecast_timestamp").agg(F.max(F.struct("time_of_prediction", value.alias("vw")))["vw"].alias("vw"))
    latest = materialize(latest)
    times = materialize(ts.time_positions(latest, "forecast_timestamp"))
    known = materialize(join_small(latest.dropna(), times, "forecast_timestamp", max_rows=2_000_000).select("stationid", ts.POS, "vw"))
    grid = materialize(ts.dense_grid(restrict_stations(known, stations), stations, "stationid", times.count(), ["vw"]).select("stationid", ts.POS, "vw"))

    near = materialize(nearby_stations(stations, known, coords, max_km))
    missing = grid.where("vw is null").select("stationid", ts.POS)
    filled = grid.dropna().withColumns({"source": F.col("stationid"), "distance_km": F.lit(0.0)})
    # Most values come from one of the nearest stations, so only hours that these leave open meet all others.
    for some in (F.col("nearness") <= NEAREST, F.col("nearness") > NEAREST):
        asked = join_small(missing, near.where(some), "stationid")
        found = asked.join(known.withColumnRenamed("stationid", "source"), ["source", ts.POS]).groupBy("stationid", ts.POS)
        found = materialize(found.agg(F.min(F.struct("distance_km", "source", "vw")).alias("best")).select("stationid", ts.POS, "best.vw", "best.source", "best.distance_km"))
        filled = filled.unionByName(found)
        missing = missing.join(found, ["stationid", ts.POS], "left_anti")
    filled = filled.unionByName(missing, allowMissingColumns=True)
    return join_small(filled, times, ts.POS, max_rows=2_000_000).select("stationid", "forecast_timestamp", "vw", "source", "distance_km")
