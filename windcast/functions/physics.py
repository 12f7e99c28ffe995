"""Air density and wind power density from point forecast elements.

The formulas follow the Magnus approximation with the constants used by the
forecast pipeline, applied to the stored units (pressure in Pa, temperatures in
Kelvin).  ``units='physical'`` converts to hPa and degrees Celsius where the
constants expect them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gas constants of dry air and water vapour, J/(kg K).
R_DRY = 287.058
R_VAPOUR = 461.523
# Magnus constants for relative humidity from dew point.
RH_C2 = 17.5043
RH_C3 = 241.2
# Magnus constants for saturation vapour pressure (hPa).
SAT_E0 = 6.112
SAT_C2 = 17.62
SAT_C3 = 243.12
KELVIN = 273.15
# Wind speeds outside (LOW, HIGH) m/s give no usable power.
USABLE_SPEED_LOW = 3.0
USABLE_SPEED_HIGH = 32.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """NaN as null; other values unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def lead_hours(valid="forecast_timestamp", run="time_of_prediction") -> Column:
    """Whole hours between run and valid time: hour part + 24 x day part.

    Minutes are dropped, and the sign follows the interval as a whole.
    """
    return F.timestamp_diff("HOUR", _col(run), _col(valid)).cast("int")


def lead_parts(valid="forecast_timestamp", run="time_of_prediction") -> tuple[Column, Column]:
    """(day part, hour part) of the interval valid - run."""
    total = F.timestamp_diff("HOUR", _col(run), _col(valid))
    # Integer division truncating toward zero, like an interval's fields.
    day = (total / 24).cast("long")
    hour = total - day * 24
    return day, hour


def saturation_pressure(ttt="ttt", units: str = "stored") -> Column:
    """Saturation vapour pressure e = 6.112 exp(17.62 c / (243.12 + c)), c = ttt - 273.15."""
    c = finite(ttt) - KELVIN
    return SAT_E0 * F.exp(SAT_C2 * c / (SAT_C3 + c))


def relative_humidity(ttt="ttt", td="td", units: str = "stored") -> Column:
    """phi = exp(17.5043 td/(241.2+td) - 17.5043 ttt/(241.2+ttt)).

    The forecast pipeline applies these Celsius constants to the stored Kelvin values;
    ``units='physical'`` converts to Celsius first.
    """
    t, d = finite(ttt), finite(td)
    if units == "physical":
        t, d = t - KELVIN, d - KELVIN
    return F.exp(F.try_divide(RH_C2 * d, RH_C3 + d) - F.try_divide(RH_C2 * t, RH_C3 + t))


def moist_gas_constant(pppp="pppp", ttt="ttt", td="td", units: str = "stored") -> Column:
    """Rf = 287.058 / (1 - phi (e / p) (1 - 287.058/461.523))."""
    p = finite(pppp)
    if units == "physical":
        p = p / 100.0
    phi = relative_humidity(ttt, td, units)
    e = saturation_pressure(ttt, units)
    return F.try_divide(F.lit(R_DRY), 1 - phi * F.try_divide(e, p) * (1 - R_DRY / R_VAPOUR))


def air_density(pppp="pppp", ttt="ttt", td="td", units: str = "stored") -> Column:
    """rho = p / (T Rf)."""
    return F.try_divide(finite(pppp), finite(ttt) * moist_gas_constant(pppp, ttt, td, units))


def wind_power_density(pppp="pppp", ttt="ttt", td="td", ff="ff", units: str = "stored") -> Column:
    """Raw wind power density vw = (rho/2) ff^3, without speed limits."""
    v = finite(ff)
    return (air_density(pppp, ttt, td, units) / 2) * v * v * v


def usable_wind_power(pppp="pppp", ttt="ttt", td="td", ff="ff", fill_null: bool = True,
                      units: str = "stored") -> Column:
    """Wind power density when 3 < ff < 32 m/s (strict), otherwise 0.

    With ``fill_null`` (training) a missing result is 0; without it (serving) a
    missing pressure, temperature or dew point inside the speed range stays
    null.  A missing speed always gives 0.
    """
    v = finite(ff)
    in_range = (v > USABLE_SPEED_LOW) & (v < USABLE_SPEED_HIGH)
    vw = F.when(in_range, wind_power_density(pppp, ttt, td, ff, units)).otherwise(F.lit(0.0))
    if fill_null:
        vw = F.coalesce(vw, F.lit(0.0))
    return vw
