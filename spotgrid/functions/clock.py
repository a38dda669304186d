"""Column expressions for timestamps, local delivery days and quarter-hour slots.

All calculations use epoch arithmetic with an explicit market time zone. The session time zone is
never used, and the two occurrences of the repeated hour at the end of DST stay distinct.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotgrid.functions import ColumnOrName, to_column
from spotgrid.market import OSLO, Market

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 4
SLOT_SECONDS = 900
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def is_slot_aligned(ts: ColumnOrName) -> Column:
    """Check whether a timestamp is on a quarter-hour boundary, to microsecond precision."""
    return F.unix_micros(ts) % (SLOT_SECONDS * 1_000_000) == 0


def add_slots(ts: ColumnOrName, slots: Column | int) -> Column:
    """Add a number of quarter-hour slots of elapsed time to a timestamp."""
    return F.timestamp_seconds(
        F.unix_seconds(ts) + F.lit(slots).cast("long") * SLOT_SECONDS
    )


def slots_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole quarter-hour slots between two timestamps."""
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / SLOT_SECONDS).cast("int")


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_seconds_to_date(F.unix_seconds(ts))


def local_date(ts: ColumnOrName, market: Market = OSLO) -> Column:
    """Return the delivery day of a timestamp in the market's time zone."""
    return _epoch_seconds_to_date(_local_epoch_seconds(ts, market))


def local_hour(ts: ColumnOrName, market: Market = OSLO) -> Column:
    """Return the local hour of a timestamp, from 0 to 23."""
    return (F.pmod(_local_epoch_seconds(ts, market), DAY_SECONDS) / HOUR_SECONDS).cast(
        "int"
    )


def local_instant(day: ColumnOrName, hour: int, market: Market = OSLO) -> Column:
    """Convert a local date and hour to a UTC timestamp."""
    wall_clock_seconds = (
        F.unix_date(day).cast("long") * DAY_SECONDS + hour * HOUR_SECONDS
    )
    return F.to_utc_timestamp(F.timestamp_seconds(wall_clock_seconds), market.timezone)


def local_midnight(day: ColumnOrName, market: Market = OSLO) -> Column:
    """Return the start timestamp of a delivery day."""
    return local_instant(day, 0, market)


def day_slots(day: ColumnOrName, market: Market = OSLO) -> Column:
    """Return the number of slots in a delivery day: 96, or 92 or 100 on DST transition days."""
    return slots_between(
        local_midnight(day, market), local_midnight(F.date_add(day, 1), market)
    )


def offset_minutes(ts: ColumnOrName, market: Market = OSLO) -> Column:
    """Return the market's UTC offset in minutes at a timestamp."""
    return ((_local_epoch_seconds(ts, market) - F.unix_seconds(ts)) / 60).cast("int")


def format_local_time(ts: ColumnOrName, market: Market = OSLO) -> Column:
    """Format a timestamp as ``HH:mm`` in local time."""
    return _format_hours_minutes(
        (F.pmod(_local_epoch_seconds(ts, market), DAY_SECONDS) / 60).cast("int")
    )


def format_local_timestamp(ts: ColumnOrName, market: Market = OSLO) -> Column:
    """Format a period start as local time with a UTC offset, e.g. ``2023-10-29 02:00:00+01:00``."""
    offset = offset_minutes(ts, market)
    return F.concat(
        local_date(ts, market).cast("string"),
        F.lit(" "),
        format_local_time(ts, market),
        F.when(offset < 0, ":00-").otherwise(":00+"),
        _format_hours_minutes(F.abs(offset)),
    )


def format_delivery_period(
    ts: ColumnOrName, step_minutes: ColumnOrName, market: Market = OSLO
) -> Column:
    """Format a period as ``HH:mm - HH:mm``, reflecting DST transitions, e.g. ``01:00 - 03:00``."""
    end = add_slots(ts, to_column(step_minutes) / SLOT_MINUTES)
    return F.concat(
        format_local_time(ts, market), F.lit(" - "), format_local_time(end, market)
    )


def _local_epoch_seconds(ts: ColumnOrName, market: Market) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(ts, market.timezone))


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))


def _format_hours_minutes(minutes: Column) -> Column:
    parts = ((minutes / 60).cast("int"), minutes % 60)
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))
