"""Fetchers for the live services: day-ahead prices as XML, and EUR/NOK rates as SDMX-JSON.

Spark builds the URLs, and the executors send the GET requests through a pluggable *transport*. A
custom transport can, for example, route through a gateway or replay recorded responses.
"""

import functools
import http.client
import math
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotgrid import schemas
from spotgrid.functions.clock import DAY_SECONDS, HOUR_SECONDS, local_midnight, utc_date
from spotgrid.functions.dates import delivery_period_start
from spotgrid.market import OSLO, Market
from spotgrid.operators.tuning import broadcast_if_few
from spotgrid.sources.documents import (
    ACKNOWLEDGEMENT,
    PUBLICATION,
    extract_price_points,
    parse_responses,
)
from spotgrid.sources.downloads import (
    NO_AREA_STATUS,
    STORED_ZONE_MONTHS_PER_BATCH,
    ZONE_MONTH_KEY,
    ZONE_MONTHS_PER_BATCH,
    PriceFetcher,
    RateFetcher,
)
from spotgrid.sources.sdmx import validate_payloads
from spotgrid.workspace import materialize, create_small_df

# Rows with a url -> the same rows with status and body, both null if no response was received.
Transport = Callable[[DataFrame], DataFrame]

# REST API of the ENTSO-E Transparency Platform.
PRICE_ENDPOINT = "https://web-api.tp.entsoe.eu/api"
# Norges Bank's series of daily EUR/NOK spot rates.
RATE_ENDPOINT = "https://data.norges-bank.no/api/data/EXR/B.EUR.NOK.SP"

# Energy Identification Codes (EIC) that identify the standard zones in the price service.
AREA_CODES = {
    "AT": "10YAT-APG------L",
    "BE": "10YBE----------2",
    "DE_LU": "10Y1001A1001A82H",
    "DK_1": "10YDK-1--------W",
    "DK_2": "10YDK-2--------M",
    "EE": "10Y1001A1001A39I",
    "FI": "10YFI-1--------U",
    "FR": "10YFR-RTE------C",
    "LT": "10YLT-1001A0008Q",
    "LV": "10YLV-1001A00074",
    "NL": "10YNL----------L",
    "NO_1": "10YNO-1--------2",
    "NO_2": "10YNO-2--------T",
    "NO_2_NSL": "50Y0JVU59B4JWQCU",
    "NO_3": "10YNO-3--------J",
    "NO_4": "10YNO-4--------9",
    "NO_5": "10Y1001A1001A48H",
    "PL": "10YPL-AREA-----S",
    "SE_1": "10Y1001A1001A44P",
    "SE_2": "10Y1001A1001A45N",
    "SE_3": "10Y1001A1001A46L",
    "SE_4": "10Y1001A1001A47J",
}

# Error message that the price service returns when it has no prices for a request.
NO_DATA_MESSAGE = "No matching data"

# The price service suspends a token that makes more than 400 requests in a minute.
PRICE_REQUESTS_PER_MINUTE = 360

RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
_UNAUTHORIZED = 401
# This many consecutive 401 responses indicate an invalid token rather than a transient error.
_MAX_AUTH_FAILURES = 3
_MAX_RETRY_AFTER_SECONDS = 600


@dataclass(frozen=True)
class HttpTransport:
    """GETs each row's ``url`` on the executors, retrying transient errors with exponential backoff.

    After several consecutive authentication failures, a connection stops sending requests and
    returns 401 for its remaining rows. An invalid token therefore costs a few requests per batch
    instead of one per row.

    Attributes:
        token_variable: The environment variable that holds the access token on the executors. Only
            its name is serialized with the job, so the token never appears in plans, logs or output.
        connections: The number of concurrent requests.
        attempts: The maximum number of attempts before a failure is returned as a row.
        pause_seconds: The delay before the first retry, doubled for each subsequent one. A longer
            ``Retry-After`` of up to ten minutes is honoured.
        timeout_seconds: How long to wait for a response.
        opener: Opens a URL, like ``urllib.request.urlopen``.
        requests_per_minute: The rate limit across all connections, including retries. Each
            connection enforces an equal share, so no coordination is needed.
    """

    token_variable: str | None = None
    connections: int = 4
    attempts: int = 4
    pause_seconds: float = 2.0
    timeout_seconds: float = 20.0
    opener: Callable = urllib.request.urlopen
    requests_per_minute: float = math.inf

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        schema = (
            StructType(list(requests_df.schema))
            .add("status", "integer")
            .add("body", "string")
        )
        return requests_df.repartition(self.connections, "url").mapInArrow(
            self._get_all, schema
        )

    def get(self, url: str) -> tuple[int | None, str | None]:
        """Fetch a single URL and return the response status and body."""
        return _RateLimitedClient(self).get(url)

    def _get_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _RateLimitedClient(self)
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                status, body = client.get(url) if url else (None, None)
                row = batch.slice(index, 1).append_column(
                    "status", pa.array([status], pa.int32())
                )
                yield row.append_column("body", pa.array([body], pa.string()))


class _RateLimitedClient:
    """A per-task HTTP client that tracks its rate limit and consecutive authentication failures."""

    def __init__(self, settings: HttpTransport) -> None:
        self._settings = settings
        self._token = (
            os.environ[settings.token_variable] if settings.token_variable else None
        )
        self._not_before = time.monotonic()
        self._refusals = 0

    def get(self, url: str) -> tuple[int | None, str | None]:
        if self._refusals >= _MAX_AUTH_FAILURES:
            return _UNAUTHORIZED, None
        if self._token:
            url = f"{url}&securityToken={urllib.parse.quote(self._token)}"
        status, body = self._get_once(url)
        for retry in range(self._settings.attempts - 1):
            if status not in RETRYABLE_STATUSES:
                break
            self._hold_off(self._settings.pause_seconds * 2**retry)
            status, body = self._get_once(url)
        self._refusals = (
            self._refusals + 1 if self._token and status == _UNAUTHORIZED else 0
        )
        if body and self._token:
            body = body.replace(urllib.parse.quote(self._token), "***").replace(
                self._token, "***"
            )
        return status, body

    def _hold_off(self, seconds: float) -> None:
        self._not_before = max(self._not_before, time.monotonic() + seconds)

    def _get_once(self, url: str) -> tuple[int | None, str | None]:
        time.sleep(max(self._not_before - time.monotonic(), 0))
        self._hold_off(
            60 * self._settings.connections / self._settings.requests_per_minute
        )
        # Discard exception messages: they may contain the URL, which would leak the token.
        try:
            with self._open(url) as response:
                return response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except (OSError, ValueError, http.client.HTTPException):
            return None, None

    def _open(self, url: str) -> http.client.HTTPResponse | urllib.error.HTTPError:
        try:
            return self._settings.opener(url, timeout=self._settings.timeout_seconds)
        except urllib.error.HTTPError as error:
            if (
                retry_after := (error.headers or {}).get("Retry-After", "")
            ).isdecimal():
                self._hold_off(min(float(retry_after), _MAX_RETRY_AFTER_SECONDS))
            return error


def make_rate_fetcher(
    transport: Transport, endpoint: str = RATE_ENDPOINT
) -> RateFetcher:
    """Create a fetcher for the rate service."""

    def fetch(ranges_df: DataFrame) -> DataFrame:
        url = F.format_string(
            "%s?format=sdmx-json&startPeriod=%s&endPeriod=%s",
            F.lit(endpoint),
            F.col("start_date").cast("string"),
            F.col("end_date").cast("string"),
        )
        return transport(ranges_df.withColumn("url", url)).drop("url")

    return fetch


def get_default_area_codes(spark: SparkSession) -> DataFrame:
    """Return ``(zone, area_code)`` for the standard zones."""
    return create_small_df(spark, schemas.ZONE_AREAS, AREA_CODES.items())


def make_price_fetcher(
    transport: Transport,
    endpoint: str = PRICE_ENDPOINT,
    area_codes: DataFrame | None = None,
    market: Market = OSLO,
) -> PriceFetcher:
    """Create a fetcher for the price service at ``endpoint``.

    ``area_codes`` is a ``(zone, area_code)`` lookup table that defaults to the standard zones. A
    zone without an area code is not requested and gets the status ``NO_AREA_STATUS``.
    """

    def fetch(zone_months_df: DataFrame) -> DataFrame:
        spark = zone_months_df.sparkSession
        area_code = F.col("area_code")
        area_codes_df = (
            get_default_area_codes(spark) if area_codes is None else area_codes
        )
        url = F.format_string(
            "%s?documentType=A44&contract_MarketAgreement.type=A01"
            "&in_Domain=%s&out_Domain=%s&periodStart=%s&periodEnd=%s",
            F.lit(endpoint),
            area_code,
            area_code,
            _format_period_timestamp(local_midnight("month_start", market)),
            _format_period_timestamp(
                local_midnight(F.add_months("month_start", 1), market)
            ),
        )
        requests_df = zone_months_df.join(area_codes_df, "zone", "left")
        url = F.when(area_code.isNotNull(), url).alias("url")
        return _decode_prices(
            transport(
                requests_df.select(*ZONE_MONTH_KEY, area_code.alias("area"), url)
            ),
            market,
        )

    return fetch


def make_recorded_price_transport(
    responses_df: DataFrame, market: Market = OSLO, skip_failures: bool = False
) -> Transport:
    """Create a transport that replays the latest recorded response, if any, per area and month.

    With ``skip_failures``, an earlier successful response takes precedence over a later failure.
    """
    if skip_failures:
        is_preferred = _effective_status().isin(200, 404)
        responses_df = parse_responses(responses_df, refusals=True)
    else:
        is_preferred = F.lit(True)
    period_start = _format_period_timestamp(local_midnight("month_start", market))
    return _make_replay_transport(
        responses_df,
        is_preferred,
        periodStart=period_start,
        in_Domain=F.col("area_code"),
    )


def make_recorded_rate_transport(
    responses_df: DataFrame, skip_failures: bool = False
) -> Transport:
    """Create a transport like :func:`make_recorded_price_transport` for full-year rate responses."""
    is_preferred = F.expr("accepted OR status = 404") if skip_failures else F.lit(True)
    year_start = F.format_string("%04d-01-01", "fetch_year")
    return _make_replay_transport(
        validate_payloads(responses_df), is_preferred, startPeriod=year_start
    )


@dataclass(frozen=True)
class Services:
    """The price and rate fetchers, and the price download batch size in zone-months."""

    prices: PriceFetcher
    rates: RateFetcher
    wave_size: int = ZONE_MONTHS_PER_BATCH

    @classmethod
    def live(
        cls,
        token_variable: str,
        area_codes: DataFrame | None = None,
        endpoint: str = PRICE_ENDPOINT,
        market: Market = OSLO,
    ) -> "Services":
        """Use the live services. Executors read the price API token from ``token_variable``."""
        transport = HttpTransport(
            token_variable, requests_per_minute=PRICE_REQUESTS_PER_MINUTE
        )
        price_fetcher = make_price_fetcher(transport, endpoint, area_codes, market)
        return cls(price_fetcher, make_rate_fetcher(HttpTransport()))

    @classmethod
    def recorded(
        cls,
        price_replies: DataFrame,
        rate_replies: DataFrame,
        area_codes: DataFrame | None = None,
        market: Market = OSLO,
    ) -> "Services":
        """Replay the latest successful recorded responses; all other requests fail."""
        transport = make_recorded_price_transport(
            price_replies, market, skip_failures=True
        )
        price_fetcher = make_price_fetcher(
            transport, area_codes=area_codes, market=market
        )
        rate_fetcher = make_rate_fetcher(
            make_recorded_rate_transport(rate_replies, skip_failures=True)
        )
        return cls(price_fetcher, rate_fetcher, STORED_ZONE_MONTHS_PER_BATCH)


def _make_replay_transport(
    attempts_df: DataFrame, is_preferred: Column, **query_params: Column
) -> Transport:
    """Create a transport that replays the latest attempt matching each URL's ``query_params``.

    Attempts that satisfy ``is_preferred`` take precedence. The attempts are deduplicated once, into
    a table partitioned by the first parameter (a month or year). Each call reads only the partitions
    that it needs and shuffles only the requested bodies.
    """
    join_keys = list(query_params)

    @functools.cache
    def load_latest_responses() -> DataFrame:
        sort_key = F.struct(is_preferred.eqNullSafe(True), "fetched_at", "reply_id")
        latest_response = F.max_by(F.struct("status", "body"), sort_key).alias("reply")
        return materialize(
            attempts_df.withColumns(query_params)
            .groupBy(join_keys)
            .agg(latest_response),
            join_keys[0],
        )

    def replay(requests_df: DataFrame) -> DataFrame:
        key_cols = {
            key: F.try_parse_url("url", F.lit("QUERY"), F.lit(key)) for key in join_keys
        }
        keyed_df = requests_df.withColumns(key_cols)
        count, periods = keyed_df.agg(F.count("*"), F.collect_set(join_keys[0])).first()
        responses_df = load_latest_responses().filter(F.col(join_keys[0]).isin(periods))
        responses_df = responses_df.join(
            broadcast_if_few(keyed_df.select(join_keys), count), join_keys, "left_semi"
        )
        return keyed_df.join(responses_df.hint("merge"), join_keys, "left").select(
            *requests_df.columns, "reply.*"
        )

    return replay


def _format_period_timestamp(ts: Column) -> Column:
    """Format a whole-hour timestamp as ``yyyyMMddHHmm`` in UTC."""
    hour = (F.pmod(F.unix_seconds(ts), DAY_SECONDS) / HOUR_SECONDS).cast("int")
    return F.format_string("%s%02d00", F.date_format(utc_date(ts), "yyyyMMdd"), hour)


def _effective_status() -> Column:
    """Map a parsed response to 200 for prices, 404 for no data, or else its error status or null.

    Only an acknowledgement document counts as "no data"; a bare 404 may just be a mistyped URL.
    """
    http_status = F.col("status")
    root = F.col("document.root")
    is_no_data = http_status.isin(200, 404) | F.col("document.notice").contains(
        NO_DATA_MESSAGE
    )
    return (
        F.when((root == PUBLICATION) & (http_status == 200), 200)
        .when((root == ACKNOWLEDGEMENT) & is_no_data, 404)
        .when(~http_status.isin(200, 404), http_status)
    )


def _decode_prices(responses_df: DataFrame, market: Market) -> DataFrame:
    """Return one row per point in the requested area and month, or a status-only row if none exist.

    A zone with several auctions numbers its series; only the first, the market coupling auction, is
    used. Duplicate timestamps are resolved by finest resolution, then by highest price.
    """
    status = F.when(F.isnull("area"), NO_AREA_STATUS).otherwise(_effective_status())
    is_requested = (
        (F.col("area_code") == F.col("area"))
        & (delivery_period_start("ts", "month", market) == F.col("month_start"))
        & (F.coalesce("auction", F.lit(1)) == 1)
    )
    sort_key = F.when(F.isnotnull("ts"), F.struct(-F.col("step_minutes"), "price"))
    # A download retried after an executor loss may return different data, so a response is never
    # split across tasks. Repartitioning also spreads the parsing beyond the few download tasks.
    parsed_df = parse_responses(
        responses_df.repartition(*ZONE_MONTH_KEY), refusals=True
    )
    return (
        extract_price_points(
            parsed_df.withColumn("status", status), *ZONE_MONTH_KEY, "area", "status"
        )
        .withColumn("ts", F.when(is_requested, F.col("ts")))
        .groupBy(*ZONE_MONTH_KEY, "status", "ts")
        .agg(F.max(sort_key)["price"].alias("price"))
        .withColumn("fetched_at", F.current_timestamp())
    )
