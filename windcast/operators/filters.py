"""Row filters: leads, retention rules and market series selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcast.functions.physics import finite, lead_hours, lead_parts
from windcast.functions.timekeys import ntz


def filter_lead(forecasts: DataFrame, hours: int = 1) -> DataFrame:
    """Rows whose whole-hour lead (hour part + 24 x day part) equals ``hours``."""
    return forecasts.where(lead_hours() == hours)


def next_hour_rule() -> Column:
    """Deletion rule of next-hour retention: hour part != 1 or day part > 0."""
    day, hour = lead_parts()
    return (hour != 1) | (day > 0)


def multi_horizon_rule() -> Column:
    """Deletion rule of multi-horizon retention.

    Deletes when the hour part is not 1 and (the hour part is not 13 or the
    day part is above 1): leads 1, 13, 25, 37, 49, 73, 97, ... 217 remain.
    """
    day, hour = lead_parts()
    return (hour != 1) & ((hour != 13) | (day > 1))


def keep_unless(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which the deletion ``rule`` is not definitely true (null keeps the row)."""
    return df.where(~F.coalesce(rule, F.lit(False)))


def select_market_series(df: DataFrame, value: str, since: dt.date = dt.date(2018, 1, 1),
                         resolution: str = "PT15M", mapcode_like: str = "DE_%",
                         area_type: str = "CTA", production_type: str = "Wind Onshore") -> DataFrame:
    """Quarter-hourly onshore wind rows of the German control areas.

    ``LIKE 'DE_%'``: the underscore matches any one character.  Exact,
    case-sensitive comparisons without trimming.
    """
    return df.where(
        (F.col("datetime") >= ntz(dt.datetime.combine(since, dt.time())))
        & (F.col("resolutioncode") == resolution)
        & F.col("mapcode").like(mapcode_like)
        & (F.col("areatypecode") == area_type)
        & (F.col("productiontype") == production_type)
    ).select("datetime", "mapcode", value)


def nan_as_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NaN by null in the given double columns."""
    return df.select(*[finite(c).alias(c) if c in cols else F.col(c) for c in df.columns])
