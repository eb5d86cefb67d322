"""Exact kWh arithmetic.

Readings carry 4 decimals, so a reading is a whole number of 0.0001 kWh units.
Sums are taken over those integer units: they are exact and do not depend on
the order in which partitions are combined, which floating-point sums do.
Rounding is half to even everywhere, from the helpers here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of whole units in one kWh (readings have 4 decimals).
UNITS_PER_KWH = 10000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kwh_units(kwh="kwh") -> Column:
    """kWh as a long count of 0.0001 kWh units."""
    return F.round(_col(kwh) * UNITS_PER_KWH).cast("long")


def units_to_kwh(units) -> Column:
    """A whole number of units back to kWh (the nearest double)."""
    return _col(units) / F.lit(float(UNITS_PER_KWH))


def round_units(units, places: int) -> Column:
    """A unit total as kWh rounded half to even to ``places`` decimals (<= 4)."""
    step = 10 ** (4 - places)
    return F.rint(_col(units) / F.lit(float(step))) / F.lit(float(10 ** places))


def mean_units(units, count, places: int | None = 4) -> Column:
    """Mean kWh of ``count`` readings summing to ``units``.

    With ``places`` the exact mean is rounded half to even; with ``None`` it
    is returned unrounded.
    """
    ratio = _col(units) / _col(count)
    if places is None:
        return ratio / F.lit(float(UNITS_PER_KWH))
    step = 10 ** (4 - places)
    return F.rint(ratio / F.lit(float(step))) / F.lit(float(10 ** places))


def round_half_even(c, places: int) -> Column:
    """Round a double half to even on its decimal representation."""
    return F.bround(_col(c), places)


def finite(c) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
