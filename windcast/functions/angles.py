"""Wind direction helpers: shortest arc, interpolation steps, components, sectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windcast.functions.physics import finite


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shortest_angle(a, b) -> Column:
    """d = ((((a - b) mod 360) + 540) mod 360) - 180 with a non-negative modulo.

    Moving from a by -d reaches b along the shorter arc; a 180 degree tie
    moves upward.
    """
    return F.pmod(F.pmod(_col(a) - _col(b), F.lit(360.0)) + 540.0, F.lit(360.0)) - 180.0


def angle_step(a, b, k, steps: int = 4, wrap: bool = False) -> Column:
    """The k-th of ``steps - 1`` intermediate angles from a to b: a - k d / steps.

    Results are not wrapped into [0, 360) unless ``wrap`` is set.
    """
    value = _col(a) - _col(k) * shortest_angle(a, b) / steps
    return F.pmod(value, F.lit(360.0)) if wrap else value


def direction_components(dd, radians: bool = False) -> tuple[Column, Column]:
    """(sin, cos) of a direction.

    The training pipeline feeds the stored degrees to sin and cos unchanged;
    ``radians=True`` converts first.
    """
    x = finite(dd)
    if radians:
        x = F.radians(x)
    return F.sin(x), F.cos(x)


def direction_sector(dd) -> Column:
    """Compass sector: floor(((dd + 45) mod 360) / 90), 0 north, 1 east, 2 south, 3 west."""
    return F.floor(F.pmod(finite(dd) + 45.0, F.lit(360.0)) / 90.0).cast("int")


def one_hot(c, value) -> Column:
    """1 when c equals value, else 0 (also when c is null)."""
    return F.coalesce((_col(c) == F.lit(value)).cast("int"), F.lit(0))
