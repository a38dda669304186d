"""Validate and decode the price service's XML responses.

A response is accepted only if it is entirely well-formed, regardless of namespace prefixes, and a
malformed one must not fail the job. Each response is therefore parsed strictly in a UDF, and Spark
expressions validate and cast the values.
"""

import sys
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spotgrid.functions.numbers import parse_decimal
from spotgrid.operators.tuning import compute_once

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Root tags of a price document and of an acknowledgement explaining why there are no prices.
PUBLICATION = "Publication_MarketDocument"
ACKNOWLEDGEMENT = "Acknowledgement_MarketDocument"

# Field names and their XML paths within a time series, a period and a point.
SERIES_PATHS = {
    "area_code": "in_Domain.mRID",
    "currency": "currency_Unit.name",
    "unit": "price_Measure_Unit.name",
    "auction": "classificationSequence_AttributeInstanceComponent.position",
}
PERIOD_PATHS = {
    "start": "timeInterval/start",
    "end": "timeInterval/end",
    "step": "resolution",
}
POINT_PATHS = {"position": "position", "price": "price.amount"}

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\dZ\z"
_BODY_BYTES_PER_BATCH = 1 << 19
_POINT_TYPE = pa.struct(dict.fromkeys(POINT_PATHS, pa.string()))
_PERIOD = pa.struct(
    dict.fromkeys(SERIES_PATHS | PERIOD_PATHS, pa.string())
    | {"points": pa.list_(_POINT_TYPE)}
)
_DOCUMENT = pa.struct(
    {"root": pa.string(), "notice": pa.string(), "periods": pa.list_(_PERIOD)}
)


def parse_responses(responses_df: DataFrame, refusals: bool = False) -> DataFrame:
    """Add the parsed ``document`` and a rejection ``reason``, which is null for valid responses.

    The reason is ``bad_status``, ``bad_xml`` or ``wrong_root``, whichever applies first. Only
    responses with status 200 are parsed, plus 4xx responses if ``refusals`` is set.
    """

    @F.arrow_udf(from_arrow_type(_DOCUMENT))
    def parse_xml_udf(bodies: pa.Array) -> pa.Array:
        return _parse_document_batch(bodies.cast(pa.large_binary()))

    reason = (
        F.when(~F.col("status").eqNullSafe(200), "bad_status")
        .when(F.isnull("document.root"), "bad_xml")
        .when(~F.col("document.root").isin(PUBLICATION, ACKNOWLEDGEMENT), "wrong_root")
    )
    should_parse = (F.col("status") == 200) | (
        F.lit(refusals) & F.col("status").between(400, 499)
    )
    document = parse_xml_udf(F.when(should_parse, F.col("body")))
    return compute_once(responses_df, document=document).withColumn("reason", reason)


def extract_price_points(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per valid EUR/MWh point, with the ``passthrough_cols`` of its response.

    Each point has ``area_code``, ``auction``, ``ts``, ``step_minutes`` and ``price``. Its timestamp
    is derived from its own position, so missing or out-of-order points do not shift the others.
    An invalid point, or a period or response without points, yields a row with a null ``ts``.
    """
    eur_periods = F.expr(
        "filter(document.periods, p -> p.currency = 'EUR' AND p.unit = 'MWH')"
    )
    step_minutes = F.regexp_extract("period.step", r"^PT(15|30|60)M\z", 1).try_cast(
        "int"
    )
    position = F.regexp_extract("point.position", r"^0*([1-9]\d*)\z", 1).try_cast("int")
    epoch_seconds = (
        F.col("start") + (position.cast("long") - 1) * F.col("step_minutes") * 60
    )
    is_valid = (F.col("second") < F.col("end")) & F.isnotnull("price")
    period_cols = {
        name: F.col("period")[name] for name in ("area_code", "auction", "points")
    }
    period_cols |= {
        "start": _to_epoch_seconds("start"),
        "end": _to_epoch_seconds("end"),
        "step_minutes": step_minutes,
    }
    return (
        parsed_df.select(
            *passthrough_cols,
            F.explode_outer(F.when(F.isnull("reason"), eur_periods)).alias("period"),
        )
        .transform(compute_once, **period_cols)
        .withColumn("point", F.explode_outer("points"))
        .transform(
            compute_once, second=epoch_seconds, price=parse_decimal("point.price")
        )
        .select(
            *passthrough_cols,
            "area_code",
            F.col("auction").try_cast("int").alias("auction"),
            F.when(is_valid, F.timestamp_seconds("second")).alias("ts"),
            "step_minutes",
            "price",
        )
    )


def _to_epoch_seconds(field_name: str) -> Column:
    text = F.col("period")[field_name]
    timestamp = F.concat(F.left(text, F.lit(16)), F.lit(":00Z")).try_cast("timestamp")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), F.unix_seconds(timestamp))


def _parse_document_batch(bodies: pa.Array) -> pa.Array:
    """Parse a batch of response bodies, converting the documents to Arrow in chunks.

    Chunking limits memory use. Python objects take several times the size of the source text, and
    one Arrow array per document takes even more, since every nested field has its own buffers.
    """
    chunks, buffered_docs, buffered_bytes = [], [], 0
    for body in bodies:
        xml_bytes = body.as_py() or b""
        buffered_docs.append(_parse_document(xml_bytes))
        buffered_bytes += len(xml_bytes)
        if buffered_bytes >= _BODY_BYTES_PER_BATCH:
            chunks.append(pa.array(buffered_docs, _DOCUMENT))
            buffered_docs, buffered_bytes = [], 0
    return pa.concat_arrays([*chunks, pa.array(buffered_docs, _DOCUMENT)])


def _parse_document(body: bytes) -> dict:
    """Extract the relevant text fields from an XML body, or return ``{}`` if it is malformed."""
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return {}
    root = builder.close()
    for element in root.iter():
        if ":" in element.tag:
            element.tag = element.tag.rpartition(":")[2]
    periods = [
        _extract_texts(series, SERIES_PATHS)
        | _extract_texts(period, PERIOD_PATHS)
        | {
            "points": [
                _extract_texts(point, POINT_PATHS) for point in period.findall("Point")
            ]
        }
        for series in root.findall("TimeSeries")
        for period in series.findall("Period")
    ]
    return {
        "root": root.tag,
        "notice": root.findtext("Reason/text"),
        "periods": periods,
    }


def _extract_texts(element: Element, paths: dict[str, str]) -> dict[str, str | None]:
    texts = ((name, element.findtext(path)) for name, path in paths.items())
    return {name: text and text.strip(" \t\r\n") for name, text in texts}
