"""Energy values: units, missing values, exact sums and report rounding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Units:
    """Accepted units in lower case, each with the factor and the divisor that turn a value into kWh.

    ``padded`` says whether spaces around a unit are ignored.
    """

    to_kwh: tuple[tuple[str, float, float], ...]
    padded: bool = False

    def name(self, unit: Column | str) -> Column:
        unit = F.lower(_col(unit))
        return F.trim(unit) if self.padded else unit


METER_UNITS = Units((("wh", 1.0, 1000.0), ("kwh", 1.0, 1.0)))
ALL_ENERGY_UNITS = Units((*METER_UNITS.to_kwh, ("mj", 1.0, 3.6), ("mwh", 1000.0, 1.0)), padded=True)

# Doubles have at most 17 digits. Below SMALL they are exact to 18 decimals, from there to LARGE
# to 7, and either kind can be added ten billion times before its decimal sum overflows.
SMALL, LARGE = 1e10, 1e21
# Most meter values have at most 6 decimals. Counted in millionths, so many of them can be added as whole numbers.
MILLION, MOST_MILLIONTHS = 1e6, 9e8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_is_known(unit: Column | str = "unit", units: Units = METER_UNITS) -> Column:
    """True when the unit is accepted, by default Wh or kWh in any case; false for null."""
    return F.coalesce(units.name(unit).isin(*[name for name, _, _ in units.to_kwh]), F.lit(False))


def to_kwh(value: Column | str = "value", unit: Column | str = "unit", units: Units = METER_UNITS) -> Column:
    """Value in kWh; that of a unit not accepted passes unchanged."""
    value = _col(value)
    result = value
    for name, factor, divisor in units.to_kwh:
        if factor != divisor:
            result = F.when(units.name(unit) == name, value * F.lit(factor) / F.lit(divisor)).otherwise(result)
    return result


def is_missing(value: Column | str = "value") -> Column:
    """True when a value is null or NaN."""
    value = _col(value)
    return value.isNull() | F.isnan(value)


def nan_to_null(value: Column | str) -> Column:
    value = _col(value)
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def exact_sum(value: Column | str) -> Column:
    """Aggregate: the exact decimal sum of a double column, as the nearest double; null without values.

    Values of few decimals are summed as whole millionths, which is fastest; other small and large values as
    decimals of their own. All are joined exactly, so the sum does not depend on the order in which partitions
    are combined. Only values of 1e21 and more (no meter's), infinite ones and NaN are added as doubles.
    """
    value = _col(value)
    size = F.abs(value)
    millionths = F.rint(value * F.lit(MILLION))
    is_whole = (F.abs(millionths) <= MOST_MILLIONTHS) & (millionths / F.lit(MILLION) == value)
    whole = F.sum(F.when(is_whole, millionths.cast("long"))).cast("decimal(19,0)") * F.expr("0.000001BD")
    small = F.sum(F.when(~is_whole & (size < SMALL), value).cast("decimal(28,18)"))
    large = F.sum(F.when((size >= SMALL) & (size < LARGE), value).cast("decimal(28,7)"))
    beyond = F.sum(F.when(size >= LARGE, value))
    nothing = F.lit(0).cast("decimal(37,18)")
    small = F.coalesce(small.try_cast("decimal(37,18)"), nothing) + F.coalesce(whole, nothing).cast("decimal(19,6)")
    joined = small.try_cast("decimal(37,18)") + F.coalesce(large, nothing).try_cast("decimal(37,18)")
    # A large sum that leaves no room for 18 decimals is coarser than those as a double, too.
    total = F.coalesce(joined.cast("double"), small.cast("double") + large.cast("double"))
    return F.when(F.count(value) > 0, F.when(beyond.isNull(), total).otherwise(total + beyond))


def round_energy(total: Column | str) -> Column:
    """Round to 0.01: scale by 100, round half to even, scale back.

    0.125 gives 0.12, 1.015 gives 1.01 and 0.545 gives 0.55, as the binary
    doubles of those products fall.
    """
    return F.rint(_col(total) * F.lit(100.0)) / F.lit(100.0)


def energy_total(value: Column | str) -> Column:
    """Aggregate: exact sum rounded for reports."""
    return round_energy(exact_sum(value))
