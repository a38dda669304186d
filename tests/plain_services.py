"""Standard-library reference parsers for recorded price and exchange rate responses."""

import json
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime, timedelta
from xml.etree import ElementTree

import pyarrow.parquet as pq

from tests.building import OSLO_TIME

ROOT_TAGS = ("Publication_MarketDocument", "Acknowledgement_MarketDocument")
PARSE_ERRORS = (AttributeError, LookupError, OverflowError, TypeError, ValueError)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_local_date(ts: datetime) -> date:
    return ts.astimezone(OSLO_TIME).date()


def number(text: str) -> float:
    value = float(re.fullmatch(r"[-+.0-9eE]+", text)[0])
    if not math.isfinite(value):
        raise ValueError(text)
    return value


def parse_xml_root(body: str | None) -> ElementTree.Element:
    try:
        root = ElementTree.fromstring((body or "").encode())
    except ElementTree.ParseError:
        return ElementTree.Element("unreadable")
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def extract_price_points(response: dict) -> Iterator[tuple]:
    """Yield ``(area, ts, minutes, price)`` for each valid point in an accepted response."""

    def get_text(element: ElementTree.Element, path: str) -> str:
        return (element.findtext(path) or "").strip()

    def parse_bound(period: ElementTree.Element, bound: str) -> datetime:
        raw_ts = get_text(period, f"timeInterval/{bound}")
        return datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\dZ", raw_ts)[0]
        )

    root = parse_xml_root(response["body"])
    if response["status"] != 200 or root.tag not in ROOT_TAGS:
        return
    for series in root.findall("TimeSeries"):
        units = get_text(series, "currency_Unit.name"), get_text(
            series, "price_Measure_Unit.name"
        )
        for period in series.findall("Period") if units == ("EUR", "MWH") else ():
            for point in period.findall("Point"):
                with suppress(*PARSE_ERRORS):
                    minutes = {"PT15M": 15, "PT30M": 30, "PT60M": 60}[
                        get_text(period, "resolution")
                    ]
                    position = int(
                        re.fullmatch("0*[1-9][0-9]*", get_text(point, "position"))[0]
                    )
                    ts = parse_bound(period, "start") + (position - 1) * timedelta(
                        minutes=minutes
                    )
                    price = number(get_text(point, "price.amount"))
                    if ts < parse_bound(period, "end"):
                        yield get_text(series, "in_Domain.mRID"), ts, minutes, price


def extract_rates(response: dict) -> list[tuple] | None:
    """Return ``(date, rate)`` for each valid observation, or None if the response is rejected."""
    rates = None
    with suppress(*PARSE_ERRORS):
        data = json.loads(response["body"])["data"]
        if response["status"] == 200 and data["dataSets"]:
            rates, dates = (
                [],
                data["structure"]["dimensions"]["observation"][0]["values"],
            )
            for key, observation in data["dataSets"][0]["series"]["0:0:0:0"][
                "observations"
            ].items():
                with suppress(*PARSE_ERRORS):
                    raw_date = dates[int(re.fullmatch("0|[1-9][0-9]*", key)[0])]["name"]
                    if isinstance(observation, list) and re.fullmatch(
                        r"\d{4}-\d\d-\d\d", raw_date
                    ):
                        rates.append(
                            (date.fromisoformat(raw_date), number(str(observation[0])))
                        )
    return rates


class ReferenceServices:
    """Prices and rates from the latest valid recorded response. None means a failed download."""

    def __init__(self, data_dir: str) -> None:
        self.areas = {
            row["zone"]: row["area_code"] for row in table(data_dir, "zone_areas")
        }
        self._prices, self._rates = (
            sorted(
                table(data_dir, name),
                key=lambda row: (row["fetched_at"], row["reply_id"]),
            )
            for name in ("price_replies", "fx_year_replies")
        )

    def prices(self, zone: str, month: date) -> dict[datetime, float] | None:
        if not (area := self.areas.get(zone)):
            return {}
        for response in reversed(self._prices):
            if (response["area_code"], response["month_start"]) != (area, month):
                continue
            if parse_xml_root(response["body"]).tag in {
                200: ROOT_TAGS,
                404: ROOT_TAGS[1:],
            }.get(response["status"], ()):
                points = sorted(
                    extract_price_points(response),
                    key=lambda point: (-point[2], point[3]),
                )
                return {
                    ts: price
                    for point_area, ts, _, price in points
                    if (point_area, to_local_date(ts).replace(day=1)) == (area, month)
                }
        return None

    def rates(self, year: int) -> dict[date, float] | None:
        for response in (
            row for row in reversed(self._rates) if row["fetch_year"] == year
        ):
            observations = [] if response["status"] == 404 else extract_rates(response)
            if observations is not None:
                return {
                    rate_date: rate
                    for rate_date, rate in sorted(observations)
                    if rate_date.year == year
                }
        return None
