"""Calendar configuration for the day-ahead market."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Market:
    """Calendar rules shared by every job.

    Attributes:
        timezone: The time zone that defines delivery day boundaries. Its offset from UTC must be a
            whole number of hours.
        auction_hour: The local hour by which the next day's prices are published.
        rate_lookback_days: The maximum number of days to look back for an initial exchange rate,
            from a range's start date or from the preceding Friday if it starts on a weekend.
    """

    timezone: str = "Europe/Oslo"
    auction_hour: int = 13
    rate_lookback_days: int = 3


OSLO = Market()
