"""Helpers for building test inputs and collecting results. All prices and rates are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from spotgrid import schemas
from spotgrid.workspace import create_small_df

OSLO_TIME = ZoneInfo("Europe/Oslo")
QUARTER = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DEFAULT_FETCHED_AT = datetime(2020, 1, 1, tzinfo=UTC)

day = date.fromisoformat


def at(local_time: str) -> datetime:
    """Parse an ISO timestamp in Oslo local time and convert it to UTC."""
    return datetime.fromisoformat(local_time).replace(tzinfo=OSLO_TIME).astimezone(UTC)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    records = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))
    ]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def make_points_df(spark, points) -> DataFrame:
    """Build price points from ``(zone, ts, price)`` or ``(zone, ts, price, fetched_at)`` tuples."""
    records = [
        (zone, ts, price, 1, rest[0] if rest else DEFAULT_FETCHED_AT)
        for zone, ts, price, *rest in points
    ]
    return create_small_df(spark, schemas.PRICE_POINTS, records)


def make_hourly_points(zone: str, start_date: str, prices) -> list[tuple]:
    return [
        (zone, at(start_date) + hour * HOUR, float(price))
        for hour, price in enumerate(prices)
    ]


def make_rates_df(spark, rates: dict[str, float | None]) -> DataFrame:
    return create_small_df(
        spark,
        schemas.FX_RATES,
        [(day(date_str), rate) for date_str, rate in rates.items()],
    )


def make_request(
    request_id,
    zones=None,
    start=None,
    end=None,
    resolution=None,
    nok=None,
    as_of=DEFAULT_FETCHED_AT,
):
    return (request_id, zones, start, end, resolution, nok, as_of, True)


def reply(dates: list, observations: dict | list) -> str:
    """Build an SDMX-JSON response body. A list of rates is matched to ``dates`` by position."""
    if isinstance(observations, list):
        observations = {
            str(index): [str(rate)] for index, rate in enumerate(observations)
        }
    values = [{"id": date_str, "name": date_str} for date_str in dates]
    data = {
        "dataSets": [{"series": {"0:0:0:0": {"observations": observations}}}],
        "structure": {"dimensions": {"observation": [{"values": values}]}},
    }
    return json.dumps({"data": data})


def make_price_series_xml(
    start: str, resolution: str, prices: dict, sequence: int | None = None
) -> str:
    """Build a ``TimeSeries`` with a single one-day period from EUR/MWh prices keyed by position."""
    tag = "classificationSequence_AttributeInstanceComponent.position"
    sequence_xml = f"<{tag}>{sequence}</{tag}>" if sequence else ""
    end = f"{datetime.fromisoformat(start) + DAY:%Y-%m-%dT%H:%MZ}"
    points_xml = "".join(
        f"<Point><position>{position}</position><price.amount>{price}</price.amount></Point>"
        for position, price in prices.items()
    )
    return f"""<TimeSeries><in_Domain.mRID>AREA</in_Domain.mRID>{sequence_xml}
        <currency_Unit.name>EUR</currency_Unit.name>
        <price_Measure_Unit.name>MWH</price_Measure_Unit.name>
        <Period><timeInterval><start>{start}</start><end>{end}</end></timeInterval>
        <resolution>{resolution}</resolution>{points_xml}</Period></TimeSeries>"""


def make_price_document(content: str, root: str = "Publication_MarketDocument") -> str:
    return (
        '<?xml version="1.0" encoding="utf-8"?>\n'
        f'<{root} xmlns="urn:example:prices"><type>A44</type>{content}</{root}>'
    )
