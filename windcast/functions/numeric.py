"""Numeric clean-up: infinities, rounding and safe scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_infinite(c) -> Column:
    """NaN, +inf and -inf as null."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_even(c, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties to even on the scaled double.

    ``rint(x * 10^d) / 10^d`` matches array-style rounding: 0.125 -> 0.12,
    1.005 -> 1.0 (1.005 is stored just below), 0.285 -> 0.28.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def standardize(x, mean, std) -> Column:
    """(x - mean) / std; null when std is 0 or null."""
    s = _col(std)
    return F.when(s != 0, (_col(x) - _col(mean)) / s)


def round_half_away(c, digits: int = 2) -> Column:
    """Decimal rounding with ties away from zero (SQL ROUND on a decimal)."""
    return F.round(_col(c).cast("decimal(38,18)"), digits)
