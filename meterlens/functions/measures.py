"""The seven measures of a reading and the aggregates built over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven measures in file order: active power kW, reactive power kW, voltage V,
# current A, then sub-meter energy in Wh for kitchen, laundry, water heater and A/C.
MEASURES = (
    "active_power_kw",
    "reactive_power_kw",
    "voltage_v",
    "intensity_a",
    "kitchen_wh",
    "laundry_wh",
    "water_heater_and_ac_wh",
)

# Sub-metered areas and the measure each one reads.
AREAS = {
    "kitchen": "kitchen_wh",
    "laundry": "laundry_wh",
    "water_heater_and_ac": "water_heater_and_ac_wh",
}

# Sums are kept in bands by size, each a decimal that adds up exactly in any order: up to a
# billion with 18 decimal places, then ten digits of size at a time, scaled down by 2**33 from
# band to band. They reach as far as single-precision readings; what is larger still is added
# up in doubles.
_USUAL, _BAND_WIDTH, _BAND_SHIFT, _BANDS = 1e9, 1e10, 33, 3


def area_measure(area: str) -> str:
    """The measure column of a named area; unknown names are an error."""
    try:
        return AREAS[area]
    except KeyError:
        raise ValueError(f"area must be one of {sorted(AREAS)}, got {area!r}") from None


def banded_sum(c: Column | str) -> Column:
    """The sum of a column as one struct of exact partial sums; see ``banded_total``."""
    column = F.col(c) if isinstance(c, str) else c
    size = F.abs(column)
    parts = [F.sum(F.when(size < _USUAL, column).cast("decimal(38,18)")).alias("usual")]
    for band in range(_BANDS):
        low = _USUAL * _BAND_WIDTH**band
        scaled = F.when((size >= low) & (size < low * _BAND_WIDTH), column * 2.0 ** (-_BAND_SHIFT * band))
        parts.append(F.sum(scaled.cast("decimal(38,8)")).alias(f"band_{band}"))
    parts.append(F.sum(F.when(size >= _USUAL * _BAND_WIDTH**_BANDS, column)).alias("beyond"))
    return F.struct(*parts)


def merged_sums(c: str) -> Column:
    """The sum of sums made by ``banded_sum``."""
    names = ["usual", *(f"band_{band}" for band in range(_BANDS)), "beyond"]
    return F.struct(*(F.sum(f"{c}.{name}").alias(name) for name in names))


def banded_total(sums: Column) -> Column:
    """The value of a banded sum as a double; null if nothing was added."""
    scales = {"beyond": 1.0} | {f"band_{band}": 2.0 ** (_BAND_SHIFT * band) for band in reversed(range(_BANDS))} | {"usual": 1.0}
    parts = [sums[name].cast("double") * scale for name, scale in scales.items()]
    total = F.coalesce(parts[0], F.lit(0.0))
    for part in parts[1:]:
        total = total + F.coalesce(part, F.lit(0.0))
    return F.when(F.coalesce(*parts).isNotNull(), total)


def exact_sum(c: Column | str) -> Column:
    """Sum that does not depend on the order of the rows."""
    return banded_total(banded_sum(c))


def exact_mean(c: Column | str) -> Column:
    """Mean as the exact sum over the non-null count."""
    column = F.col(c) if isinstance(c, str) else c
    return exact_sum(column) / F.count(column).cast("double")
