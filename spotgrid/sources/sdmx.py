"""Validate and decode the rate service's SDMX-JSON responses.

Responses are parsed one level at a time, with array elements kept as JSON strings or variants. A
malformed element is then dropped on its own, whereas a single nested schema would lose the whole
array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.dates import parse_absolute_date
from spotgrid.functions.numbers import parse_decimal
from spotgrid.operators.tuning import compute_once

SERIES_KEY = "0:0:0:0"

REPLY_SCHEMA = (
    "data struct<dataSets: array<string>, "
    "structure: struct<dimensions: struct<observation: array<string>>>>"
)
DATASET_SCHEMA = (
    f"series struct<`{SERIES_KEY}`: struct<observations: map<string, variant>>>"
)
DIMENSION_SCHEMA = "values array<variant>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INDEX_PATTERN = r"^(0|[1-9]\d*)\z"


def validate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add ``accepted`` and a rejection ``reason``: ``bad_status``, ``bad_json`` or ``no_data``."""
    datasets = _parse_strict_json(F.col("body"), REPLY_SCHEMA)["data"]["dataSets"]
    reason = (
        F.when(~_is_success_status(), "bad_status")
        .when(~_is_json_object(), "bad_json")
        .when(F.coalesce(F.array_size(datasets), F.lit(0)) == 0, "no_data")
    )
    return compute_once(payloads_df, reason=reason).withColumn(
        "accepted", F.isnull("reason")
    )


def rejected_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with all their columns and the rejection ``reason``."""
    return validate_payloads(payloads_df).filter("NOT accepted").drop("accepted")


def decode_rates(payloads_df: DataFrame) -> DataFrame:
    """Return ``obs_index``, ``rate_date`` and ``rate`` per valid observation of a valid response.

    An observation's key is the index of its date, so sparse or out-of-order keys do not misalign
    dates and rates. Input columns other than ``status`` and ``body`` are passed through.
    """
    passthrough_cols = [
        name for name in payloads_df.columns if name not in ("status", "body")
    ]
    dataset = _parse_strict_json(
        _first_object("data.dataSets", "series"), DATASET_SCHEMA
    )
    dimension = _first_object("data.structure.dimensions.observation", "values")
    keys = F.map_keys("observations")
    key = F.col("key")
    is_first_occurrence = ~F.col("keys_repeat") | (
        F.array_position(keys, key) == F.col("place") + 1
    )
    period = F.get("periods", key.try_cast("int"))
    rate_date = F.when(F.length("date_text") == 10, parse_absolute_date("date_text"))
    return (
        payloads_df.filter(_is_success_status() & _is_json_object())
        .select(
            *passthrough_cols,
            "body",
            _parse_strict_json(F.col("body"), REPLY_SCHEMA)["data"].alias("data"),
        )
        .transform(
            compute_once,
            observations=dataset["series"][SERIES_KEY]["observations"],
            periods=_parse_strict_json(dimension, DIMENSION_SCHEMA)["values"],
        )
        .withColumn("keys_repeat", F.size(F.array_distinct(keys)) < F.size(keys))
        .select("*", F.posexplode("observations").alias("place", "key", "entry"))
        .filter(key.rlike(_INDEX_PATTERN) & is_first_occurrence)
        .select(
            *passthrough_cols,
            key.try_cast("int").alias("obs_index"),
            F.try_variant_get(period, "$.name", "string").alias("date_text"),
            F.try_variant_get("entry", "$[0]", "string").alias("rate_text"),
        )
        .transform(compute_once, rate_date=rate_date, rate=parse_decimal("rate_text"))
        .filter("rate_date IS NOT NULL AND rate IS NOT NULL")
        .drop("date_text", "rate_text")
    )


def _parse_strict_json(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, _STRICT_JSON)


def _is_success_status() -> Column:
    return F.col("status").eqNullSafe(200)


def _first_object(path: str, field: str) -> Column:
    """Return an array's first element, or null if it is a string-encoded object with ``field``.

    An object and its string-encoded form parse to the same text. The encoded form requires escape
    characters, so only bodies containing a backslash are parsed again to tell them apart.
    """
    is_object = F.get_json_object("body", f"$.{path}[0].{field}").isNotNull()
    return F.when(~F.col("body").contains("\\") | is_object, F.get(path, 0))


def _is_json_object() -> Column:
    """Check that the body is a single JSON object with no trailing text.

    ``from_json`` ignores trailing text, so the body is wrapped in an array and followed by a
    sentinel element. The sentinel holds the body's own hash, which trailing text cannot forge.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped = F.concat(F.lit("["), "body", F.lit(',{"seal":'), sentinel, F.lit("}]"))
    parsed_sentinels = _parse_strict_json(wrapped, "array<struct<seal: string>>")[
        "seal"
    ]
    return F.get(parsed_sentinels, 1).eqNullSafe(sentinel) & F.col("body").rlike(
        r"^\s*\{"
    )
