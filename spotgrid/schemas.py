"""DDL schemas of the input tables."""

PRICE_POINTS = (
    "zone string, ts timestamp, price double, fetch_id bigint, fetched_at timestamp"
)
PRICE_FETCHES = (
    "fetch_id bigint, zone string, start_date date, end_date date, fetched_at timestamp, "
    "status int, error_text string"
)
REQUESTS = (
    "request_id bigint, zones array<string>, start_ref string, end_ref string, resolution string, "
    "convert_to_nok boolean, as_of timestamp, save_csv boolean"
)
PRICE_CALLS = (
    "call_id bigint, zones array<string>, start_date date, end_date date, resolution string, "
    "convert_to_nok boolean, called_at timestamp"
)
FX_PAYLOADS = (
    "payload_id bigint, status int, body string, start_date date, end_date date, "
    "fetched_at timestamp"
)
FX_RATES = "rate_date date, rate double"
ZONE_GROUPS = "group_name string, zone string"
EXTRA_ZONES = "zone string, group_name string"
CSV_ARCHIVE = (
    "file_id bigint, file_name string, unit string, body string, saved_at timestamp"
)
ZONE_AREAS = "zone string, area_code string"
PRICE_REPLIES = (
    "reply_id bigint, area_code string, month_start date, status int, fetched_at timestamp, "
    "body string"
)
FX_YEAR_REPLIES = (
    "reply_id bigint, fetch_year int, status int, fetched_at timestamp, body string"
)

SCHEMAS_BY_TABLE = {
    "price_points": PRICE_POINTS,
    "price_fetches": PRICE_FETCHES,
    "requests": REQUESTS,
    "price_calls": PRICE_CALLS,
    "fx_payloads": FX_PAYLOADS,
    "fx_rates": FX_RATES,
    "zone_groups": ZONE_GROUPS,
    "extra_zones": EXTRA_ZONES,
    "csv_archive": CSV_ARCHIVE,
    "zone_areas": ZONE_AREAS,
    "price_replies": PRICE_REPLIES,
    "fx_year_replies": FX_YEAR_REPLIES,
}
