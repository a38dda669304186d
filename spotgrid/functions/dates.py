"""Date helpers and parsers for user-entered date references such as ``2024-02`` or ``WEEK-2W``."""

from datetime import MAXYEAR, MINYEAR
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotgrid.functions import ColumnOrName, to_column
from spotgrid.functions.clock import local_date, local_hour
from spotgrid.market import OSLO, Market

Period = Literal["day", "week", "month"]

TODAY = "DAY"
LAST_AUCTION = "LAST_SDAC"

# Accepted formats: yyyy[-mm[-dd[ hh:mm]]], or an anchor keyword with at most one offset.
# Offsets are limited to five digits so that date arithmetic cannot overflow.
ABSOLUTE_REFERENCE_PATTERN = r"^\d{4}(-\d\d(-\d\d( ([01]\d|2[0-3]):[0-5]\d)?)?)?\z"
RELATIVE_REFERENCE_PATTERN = r"^(DAY|WEEK|MONTH|YEAR)[^+-]*(?:([+-]\d{0,5})([DWMY]))?\z"


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(day, "month")


def delivery_period_start(
    ts: ColumnOrName, period: Period, market: Market = OSLO
) -> Column:
    """Return the start date of the delivery day, week or month that contains a timestamp."""
    return period_start(local_date(ts, market), period)


def period_start(day: ColumnOrName, period: Period) -> Column:
    """Truncate a date to the start of its day, week or month."""
    return to_column(day) if period == "day" else F.trunc(day, period)


def date_range_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if the range is reversed."""
    return F.when(to_column(start) <= to_column(end), F.sequence(start, end))


def date_range_exclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from ``start`` up to but excluding ``end``, or null if there are none."""
    return date_range_inclusive(start, F.date_sub(end, 1))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def roll_back_weekend(day: ColumnOrName) -> Column:
    """Roll a weekend date back to the preceding Friday, leaving weekdays unchanged."""
    return F.date_sub(day, F.greatest(F.weekday(day) - 4, F.lit(0)))


def parse_absolute_date(reference: ColumnOrName) -> Column:
    """Parse an absolute reference, defaulting a missing month or day to 1; null if invalid."""
    day = F.substring(reference, 1, 10).try_cast("date")
    return F.when(
        to_column(reference).rlike(ABSOLUTE_REFERENCE_PATTERN),
        _null_if_out_of_range(day),
    )


def last_auction_end(as_of: ColumnOrName, market: Market = OSLO) -> Column:
    """Return the day after the last delivery day auctioned by ``as_of``."""
    days_ahead = F.when(local_hour(as_of, market) < market.auction_hour, 1).otherwise(2)
    return F.date_add(local_date(as_of, market), days_ahead)


def anchor_date(reference: ColumnOrName, today: ColumnOrName) -> Column:
    """Return the start of the day, week, month or year that a relative reference is anchored to."""
    anchor_unit = F.regexp_extract(reference, RELATIVE_REFERENCE_PATTERN, 1)
    truncated_date = F.call_function("trunc", to_column(today), anchor_unit)
    return F.when(anchor_unit == TODAY, to_column(today)).otherwise(truncated_date)


def offset_days(reference: ColumnOrName) -> Column:
    """Return a relative reference's signed ``D`` or ``W`` offset in days, or null if absent."""
    return _parse_offset(reference, {"D": 1, "W": 7})


def offset_months(reference: ColumnOrName) -> Column:
    """Return a relative reference's signed ``M`` or ``Y`` offset in months, or null if absent."""
    return _parse_offset(reference, {"M": 1, "Y": 12})


def resolve_relative_date(reference: ColumnOrName, today: ColumnOrName) -> Column:
    """Resolve a relative reference to a date; null if invalid. Month offsets clamp to month end."""
    months = F.coalesce(offset_months(reference), F.lit(0))
    days = F.coalesce(offset_days(reference), F.lit(0))
    return _null_if_out_of_range(
        F.date_add(F.add_months(anchor_date(reference, today), months), days)
    )


def resolve_reference(
    reference: ColumnOrName, as_of: ColumnOrName, market: Market = OSLO
) -> Column:
    """Resolve any reference to a date relative to ``as_of``, or null if it cannot be parsed."""
    return F.coalesce(
        parse_absolute_date(reference),
        F.when(to_column(reference) == LAST_AUCTION, last_auction_end(as_of, market)),
        resolve_relative_date(reference, local_date(as_of, market)),
    )


def range_error(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``invalid_date`` for a null bound, ``invalid_range`` for an empty range, else null."""
    start, end = to_column(start), to_column(end)
    return F.when(start.isNull() | end.isNull(), "invalid_date").when(
        start >= end, "invalid_range"
    )


def _parse_offset(reference: ColumnOrName, unit_multipliers: dict[str, int]) -> Column:
    signed_digits = F.regexp_extract(reference, RELATIVE_REFERENCE_PATTERN, 2)
    unit = F.regexp_extract(reference, RELATIVE_REFERENCE_PATTERN, 3)
    count = F.regexp_replace(
        signed_digits, "(?<=[+-])$", "1"
    )  # A bare sign means +1 or -1
    multiplier_map = F.map_from_arrays(
        F.lit(list(unit_multipliers)), F.lit(list(unit_multipliers.values()))
    )
    return F.nullif(count, F.lit("")).cast("int") * F.try_element_at(
        multiplier_map, unit
    )


def _null_if_out_of_range(day: Column) -> Column:
    # Filtering a one-element array evaluates ``day`` once; a CASE would evaluate it three times.
    in_range = F.filter(
        F.array(day), lambda item: F.year(item).between(MINYEAR, MAXYEAR)
    )
    return F.get(in_range, 0)
