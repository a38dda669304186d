"""Column expressions for price units and resolutions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotgrid.functions import ColumnOrName, to_column

EUR_MWH = "EUR/MWh"
NOK_KWH = "NOK/kWh"
KWH_PER_MWH = 1000

# Resolution names are case-sensitive. The default returns points as published, without resampling.
NATIVE_RESOLUTION = "SDAC_MTU"
HOURLY_ALIASES = ("60min", "60", "h", "H", "hour", "HOUR", "hourly")
QUARTER_HOURLY_ALIASES = ("15min", "15", "q", "Q", "quarter", "QUARTER", "quarterly")
SUPPORTED_RESOLUTIONS = (NATIVE_RESOLUTION, *HOURLY_ALIASES, *QUARTER_HOURLY_ALIASES)

CHART_PADDING = 0.02


def to_nok_kwh(price: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert EUR/MWh to NOK/kWh using a rate in NOK per EUR, without rounding."""
    return to_column(price) * to_column(rate) / KWH_PER_MWH


def unit_name(is_converted: ColumnOrName) -> Column:
    """Return the unit label: NOK/kWh for converted prices, otherwise EUR/MWh."""
    return F.when(to_column(is_converted), NOK_KWH).otherwise(EUR_MWH)


def resolution_or_default(resolution: ColumnOrName) -> Column:
    """Return the resolution, defaulting to the native resolution if it is null."""
    return F.coalesce(resolution, F.lit(NATIVE_RESOLUTION))


def step_minutes(resolution: ColumnOrName) -> Column:
    """Return a resolution's period length in minutes; unknown resolutions default to 15."""
    return F.when(to_column(resolution).isin(*HOURLY_ALIASES), 60).otherwise(15)


def is_filled(resolution: ColumnOrName) -> Column:
    """Check whether a resolution is forward-filled; all but the default are, even unknown ones."""
    return resolution_or_default(resolution) != NATIVE_RESOLUTION


def is_supported_resolution(resolution: ColumnOrName) -> Column:
    """Check whether a resolution is one of the supported names."""
    return resolution_or_default(resolution).isin(*SUPPORTED_RESOLUTIONS)


def padded_range(
    min_value: ColumnOrName, max_value: ColumnOrName
) -> tuple[Column, Column]:
    """Return the padded bounds of a chart's value axis, with the lower bound at or below zero."""
    lower_bound = to_column(min_value) - CHART_PADDING * F.abs(min_value)
    return F.when(lower_bound > 0, 0.0).otherwise(lower_bound), to_column(
        max_value
    ) + CHART_PADDING * F.abs(max_value)
