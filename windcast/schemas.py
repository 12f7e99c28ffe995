"""Declared schemas of every stored table.

Tables are always read with these schemas, never inferred, and columns are
addressed by name.  Timestamps carry no time zone (TIMESTAMP_NTZ, UTC wall
clock).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 40 forecast elements of a point forecast, in table order.
ELEMENTS = [
    "pppp", "tx", "ttt", "td", "tn", "t5cm", "dd", "ff", "fx1", "fx3",
    "fxh", "fxh25", "fxh40", "fxh55", "n", "neff", "nh", "nm", "nl", "n05",
    "vv", "wwm", "wwm6", "wwmh", "ww", "w1w2", "rr1c", "rrs1c", "rr3c", "rrs3c",
    "r602", "r650", "rh00", "rh02", "rh10", "rh50", "rd02", "rd50", "rad1h", "sund1",
]

FORECAST_KEYS = ["forecast_timestamp", "time_of_prediction", "stationid"]

_NTZ = T.TimestampNTZType()

FORECASTS = T.StructType(
    [
        T.StructField("forecast_timestamp", _NTZ),
        T.StructField("time_of_prediction", _NTZ),
        T.StructField("stationid", T.StringType()),
    ]
    + [T.StructField(e, T.DoubleType()) for e in ELEMENTS]
)

STATIONS = T.StructType(
    [
        T.StructField("stationid", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
    ]
)

SELECTED_STATIONS = T.StructType([T.StructField("stationid", T.StringType())])

# Typed next-hour wind speed table with NOT NULL, length and decimal limits.
WIND_SPEEDS = T.StructType(
    [
        T.StructField("forecasttime", _NTZ, False),
        T.StructField("time_of_prediction", _NTZ, False),
        T.StructField("stationid", T.StringType(), False),
        T.StructField("ff", T.DecimalType(4, 2)),
    ]
)
WIND_SPEED_STATIONID_MAX = 5

PLACEMARKS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", _NTZ),
        T.StructField("station_name", T.StringType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("element_names", T.ArrayType(T.StringType())),
        T.StructField("value_vectors", T.ArrayType(T.StringType())),
    ]
)

TIME_STEPS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("step_no", T.IntegerType()),
        T.StructField("time_step", T.StringType()),
    ]
)

_MARKET_PREFIX = [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("datetime", _NTZ),
    T.StructField("resolutioncode", T.StringType()),
    T.StructField("areacode", T.StringType()),
    T.StructField("areatypecode", T.StringType()),
    T.StructField("areaname", T.StringType()),
    T.StructField("mapcode", T.StringType()),
]

GENERATION = T.StructType(
    _MARKET_PREFIX
    + [
        T.StructField("productiontype", T.StringType()),
        T.StructField("actualgenerationoutput", T.DoubleType()),
        T.StructField("actualconsumption", T.DoubleType()),
        T.StructField("updatetime", _NTZ),
    ]
)

GENERATION_FORECAST = T.StructType(
    _MARKET_PREFIX
    + [
        T.StructField("productiontype", T.StringType()),
        T.StructField("aggregatedgenerationforecast", T.DoubleType()),
        T.StructField("updatetime", _NTZ),
    ]
)

PRICES = T.StructType(
    _MARKET_PREFIX
    + [
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("updatetime", _NTZ),
    ]
)

CAPACITY = T.StructType(
    [
        T.StructField("datum", _NTZ),
        T.StructField("cap_50hzt", T.DoubleType()),
        T.StructField("cap_amp", T.DoubleType()),
        T.StructField("cap_tbw", T.DoubleType()),
        T.StructField("cap_ten", T.DoubleType()),
    ]
)

# Delivered files as rows: where each lay, when it came and what it holds.
FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", _NTZ),
        T.StructField("content", T.BinaryType()),
    ]
)

# Stored table name -> schema.
TABLES = {
    "forecast_values": FORECASTS,
    "station_coords": STATIONS,
    "german_stations": SELECTED_STATIONS,
    "landing_placemarks": PLACEMARKS,
    "landing_steps": TIME_STEPS,
    "market_generation": GENERATION,
    "market_wind_solar": GENERATION_FORECAST,
    "market_prices": PRICES,
    "installed_capacity": CAPACITY,
    "archive_files": FILES,
    "market_files": FILES,
}

# Market datasets: schema, value columns and the key a revision replaces.
MARKET_DATASETS = {
    "generation": {
        "schema": GENERATION,
        "values": ["actualgenerationoutput", "actualconsumption"],
        "key": ["datetime", "resolutioncode", "areacode", "mapcode", "productiontype"],
        "file_suffix": "AggregatedGenerationPerType",
    },
    "wind_solar": {
        "schema": GENERATION_FORECAST,
        "values": ["aggregatedgenerationforecast"],
        "key": ["datetime", "resolutioncode", "areacode", "mapcode", "productiontype"],
        "file_suffix": "DayAheadGenerationForecastWindSolar",
    },
    "prices": {
        "schema": PRICES,
        "values": ["price"],
        "key": ["datetime", "resolutioncode", "areacode", "mapcode"],
        "file_suffix": "DayAheadPrices",
    },
}

# German control zones: zone code -> (generation mapcode, capacity column).
ZONES = {
    "50HzT": ("DE_50HzT", "cap_50hzt"),
    "AMP": ("DE_Amprion", "cap_amp"),
    "TBW": ("DE_TransnetBW", "cap_tbw"),
    "TEN": ("DE_TenneT_GER", "cap_ten"),
}
# Order of the zone forecast columns in the predictions table.
FORECAST_COLUMN_ORDER = ["50HzT", "TBW", "AMP", "TEN"]


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL string, e.g. for applyInPandas output."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
