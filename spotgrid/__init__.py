"""Day-ahead electricity prices on Apache Spark."""

from spotgrid.api import (
    RequestError,
    chart_series_for_requests,
    download_prices,
    get_prices,
    get_rates,
    order_prices,
    prices_for_calls,
    prices_for_requests,
)
from spotgrid.market import OSLO, Market
from spotgrid.online import extract_from_services
from spotgrid.operators.reports import pivot_zones
from spotgrid.operators.zones import Catalog
from spotgrid.sinks.files import read_table
from spotgrid.sinks.wide_csv import (
    audit_exports,
    export_index,
    read_wide_csv,
    write_wide_csv,
)
from spotgrid.sources.services import Services
from spotgrid.sources.tables import Tables

__all__ = [
    "OSLO",
    "Catalog",
    "Market",
    "RequestError",
    "Services",
    "Tables",
    "audit_exports",
    "chart_series_for_requests",
    "download_prices",
    "export_index",
    "extract_from_services",
    "get_prices",
    "get_rates",
    "order_prices",
    "pivot_zones",
    "prices_for_calls",
    "prices_for_requests",
    "read_table",
    "read_wide_csv",
    "write_wide_csv",
]
