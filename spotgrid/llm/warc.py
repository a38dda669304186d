"""Write pages to WARC archives, and read archives back into complete payloads.

A record that exceeds the segment size is split into a first segment and continuation records, which
may be stored in any files and in any order. The reader groups them by origin id, sorts them by
segment number, verifies the total length, and then decodes the HTTP response and its chunked
encoding. Unsegmented records are decoded map-side, so only segments are shuffled.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spotgrid.llm.arrays import to_record_batches, iter_rows
from spotgrid.llm.frames import broadcast_if_small, staged
from spotgrid.llm.warc_format import (
    FormatError,
    build_http_response,
    payload_digest,
    read_records,
    parse_http_response,
    serialize_record,
)
from spotgrid.operators.tuning import join_skewed
from spotgrid.sinks.files import rename_text_files

# A gzip member of less than 16 MiB ends in a zero byte. That byte serves as the line separator of
# Spark's text writer, whose commit protocol discards the output of failed and duplicate attempts.
_MEMBER_END = b"\0"
_MAX_SEGMENT_BYTES = 8 << 20
_UNKNOWN_URL = "about:invalid"
_PAGE_ID_FIELD = "X-Page-ID"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "status": pa.int32(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "archive": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Maximum file, segment and HTTP chunk sizes, and the minimum payload size to deduplicate."""

    file_bytes: int = 256 << 20
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 1000

    def __post_init__(self) -> None:
        if not (0 < self.segment_bytes <= _MAX_SEGMENT_BYTES and self.chunk_bytes > 0):
            raise ValueError(
                "Segments and chunks need at least a byte, and segments at most 8 MiB"
            )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``layout.min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisit records. Rows that tie for that id are all responses, a null
    id sorts lowest, and duplicate rows each produce a record. Whitespace and control characters in
    a URL are percent-encoded.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    originals_df = staged(
        payloads_df.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    originals_df = broadcast_if_small(originals_df, F.octet_length("original.url"))
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for page in iter_rows(batches)
            for member in _serialize_page(page, warc_date, layout)
        )
        lines = ({"line": member.removesuffix(_MEMBER_END)} for member in members)
        return to_record_batches(lines, pa.schema({"line": pa.binary()}))

    (
        payloads_df.join(originals_df, "digest", "left")
        .mapInArrow(serialize_batches, "line binary")
        .select(F.col("line").cast("string"))
        .write.option(
            "maxRecordsPerFile", math.ceil(layout.file_bytes / layout.segment_bytes)
        )
        .text(output_dir, compression="none", lineSep=_MEMBER_END.decode())
    )
    rename_text_files(pages.sparkSession, output_dir, "warc.gz")


def read_warc(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path into one row per logical record.

    The columns are ``archive``, ``record_id``, ``record_type``, all header ``fields`` keyed by
    lowercase name, the HTTP ``status``, ``payload``, ``error``, ``page_id``, ``url`` and
    ``refers_to`` (the record id that a revisit references). The payload is the body for an HTTP
    response, null for a revisit, and the raw block otherwise. Duplicate records are preserved.

    Corrupt records neither fail the job nor get dropped. They have a null payload and an ``error``:
    ``missing_segment``, ``conflicting_segments``, ``wrong_length``, ``bad_response`` or
    ``bad_chunking``. A corrupt file yields the records before the corruption, plus a row with the
    error ``cut_off``, ``bad_record`` or ``bad_compression``. A segment with no id is treated as a
    standalone record. Each file is loaded into task memory in full, in its stored form.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives_df = reader.load(path).select("path", "content")
    segments = F.collect_list(F.struct("archive", "fields", "block")).alias("segments")
    grouped_df = (
        _flat_map(archives_df, _read_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(segments)
    )
    reassembled_df = _flat_map(grouped_df, _reassemble_segments, _RECORD_SCHEMA)
    records_df = _flat_map(
        archives_df, _read_unsegmented_records, _RECORD_SCHEMA
    ).union(reassembled_df)
    fields = F.col("fields")
    return records_df.withColumns(
        {
            "page_id": fields[_PAGE_ID_FIELD.lower()].try_cast("long"),
            "url": F.nullif(fields["warc-target-uri"], F.lit(_UNKNOWN_URL)),
            "refers_to": fields["warc-refers-to"],
        }
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that each revisit refers to.

    It is null for other record types and when the original is missing from the archives.
    ``records`` is scanned twice, so prune and materialize it first.
    """
    responses_df = records.where("record_type = 'response'").withColumn(
        "target", F.col("record_id")
    )
    originals_df = responses_df.groupBy("target").agg(
        F.max(F.struct(*columns)).alias("original")
    )
    # Derive the join key of records with no reference from their own id to avoid null-key skew.
    keyed_df = records.withColumn(
        "target", F.expr("coalesce(refers_to, concat('-', record_id))")
    )
    return join_skewed(keyed_df, originals_df, "target", "left").drop("target")


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return (
        _UNKNOWN_URL
        if url is None
        else re.sub(r"[\s\0-\x1f]", lambda match: quote(match[0]), url)
    )


def _serialize_page(
    page: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Serialize a page as a revisit record, or as a response and any continuation records."""
    record_id = _make_record_id(page["page_id"], page["url"], page["digest"])
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
    }
    fields = common_fields | {
        "WARC-Record-ID": record_id,
        "WARC-Payload-Digest": payload_digest(page["payload"]),
        _PAGE_ID_FIELD: page["page_id"],
    }
    original = page["original"]
    if original and original["page_id"] != page["page_id"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
        yield serialize_record(revisit_fields | fields, b"")
        return
    fields |= {
        "WARC-Type": "response",
        "Content-Type": "application/http;msgtype=response",
    }
    block = build_http_response(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if offset:
            fields = common_fields | {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(record_id, segment_number),
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if offset == offsets[-1] else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield serialize_record(fields, block[offset : offset + layout.segment_bytes])


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and flatten the results."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (result for row in iter_rows(batches) for result in func(**row)), schema
        )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the first segment's id, an empty string if there is no id, or None if unsegmented."""
    if fields.get("warc-type") == "continuation":
        return fields.get("warc-segment-origin-id") or fields.get("warc-record-id", "")
    return fields.get("warc-record-id", "") if "warc-segment-number" in fields else None


def _read_unsegmented_records(path: str, content: bytes) -> Iterator[dict]:
    """Yield an archive's unsegmented records, and any segments that have no id to group by."""
    try:
        for fields, block in read_records(content):
            if (origin := _get_segment_origin_id(fields)) is None:
                yield _build_record_metadata(path, fields) | _decode_block(
                    fields, block
                )
            elif not origin:
                yield from _reassemble_segments(
                    None, [{"archive": path, "fields": fields, "block": block}]
                )
    except FormatError as error:
        yield {"archive": path, "error": str(error)}


def _read_segments(path: str, content: bytes) -> Iterator[dict]:
    """Yield segments up to the first format error, which :func:`_read_unsegmented_records` reports."""
    try:
        for fields, block in read_records(content):
            if origin := _get_segment_origin_id(fields):
                yield {
                    "origin": origin,
                    "archive": path,
                    "fields": fields,
                    "block": block,
                }
    except FormatError:
        return


def _reassemble_segments(origin: str | None, segments: list[dict]) -> Iterator[dict]:
    for segment in segments:
        segment["fields"] = dict(segment["fields"])
    first_segments = [
        seg for seg in segments if seg["fields"].get("warc-type") != "continuation"
    ]
    first = min(
        first_segments or segments,
        key=lambda seg: (seg["archive"], sorted(seg["fields"].items())),
    )
    try:
        result = _decode_block(first["fields"], _concat_segment_blocks(segments))
    except FormatError as error:
        result = {"error": str(error)}
    for seg in first_segments or [first]:
        yield _build_record_metadata(seg["archive"], seg["fields"]) | {
            "record_id": origin
        } | result


def _concat_segment_blocks(segments: list[dict]) -> bytes:
    segments_by_number = {}
    for segment in segments:
        number = segment["fields"].get("warc-segment-number", "").lstrip("0")
        if segments_by_number.setdefault(number, segment)["block"] != segment["block"]:
            raise FormatError("conflicting_segments")
    sorted_segments = [
        segments_by_number.get(str(number))
        for number in range(1, len(segments_by_number) + 1)
    ]
    total_length = all(sorted_segments) and sorted_segments[-1]["fields"].get(
        "warc-segment-total-length"
    )
    if not total_length:
        raise FormatError("missing_segment")
    block = b"".join(segment["block"] for segment in sorted_segments)
    if total_length != str(len(block)).zfill(len(total_length)):
        raise FormatError("wrong_length")
    return block


def _build_record_metadata(archive: str, fields: dict[str, str]) -> dict:
    return {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "fields": fields,
    }


def _decode_block(fields: dict[str, str], block: bytes) -> dict:
    if fields.get("warc-type") == "revisit":
        return {}
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    if fields.get("warc-type") != "response" or not is_http:
        return {"payload": block}
    try:
        status, payload = parse_http_response(block)
    except FormatError as error:
        return {"error": str(error)}
    return {"status": status, "payload": payload}
