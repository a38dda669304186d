"""Tests for parsing XML price responses. All are synthetic, and many are deliberately malformed."""

import re
from datetime import UTC, datetime
from spotgrid.sinks.files import read_table
from spotgrid.sources.documents import extract_price_points, parse_responses
from spotgrid.workspace import create_small_df
from tests.building import HOUR, make_price_document, make_price_series_xml, rows

START_TEXT = "2024-01-04T23:00Z"
START = datetime(2024, 1, 4, 23, tzinfo=UTC)
SERIES = make_price_series_xml(START_TEXT, "PT60M", {2: 7.5})
VALID_DOCUMENT = make_price_document(SERIES)


def decode_bodies(spark, *bodies: str) -> list[tuple]:
    response_rows = [(reply_id, 200, body) for reply_id, body in enumerate(bodies)]
    responses_df = create_small_df(
        spark, "reply_id bigint, status int, body string", response_rows
    )
    points_df = extract_price_points(parse_responses(responses_df), "reply_id")
    return rows(points_df.filter("ts IS NOT NULL").drop("auction"))


def test_xml_syntax_variants_parse_identically(spark):
    bodies = [
        "\ufeff" + VALID_DOCUMENT + "\n<!-- the end -->",
        re.sub(r"<(/?)(?=\w)", r"<\1p:", VALID_DOCUMENT).replace("xmlns", "xmlns:p"),
        VALID_DOCUMENT.replace("7.5", "\n <![CDATA[7]]>&#46;<!-- 9 -->5 "),
        VALID_DOCUMENT.replace(
            "<Point>", "<Extra><Point><position>1</position></Point></Extra><Point>"
        ),
    ]
    assert decode_bodies(spark, *bodies) == [
        (n, "AREA", START + HOUR, 60, 7.5) for n in range(4)
    ]


def test_skips_only_invalid_points_and_periods(spark):
    prices = {"048": "+.5e1", 1: -3, 4: "1,5", 5: "1e999"}
    prices |= dict.fromkeys([49, 0, "+2", "٣", "9" * 20], 9)
    corruptions = {
        "EUR": "eur",
        "MWH": "KWH",
        "PT60M": "PT1H",
        "01-04T": "02-30T",
        "05T23": "05T24",
    }
    series_without_area = SERIES.replace("in_Domain", "out_Domain")
    fragments = [SERIES.replace(*corruption) for corruption in corruptions.items()]
    fragments.append(make_price_series_xml(START_TEXT, "PT30M", prices))
    assert decode_bodies(
        spark,
        make_price_document(
            "".join([*fragments, series_without_area, series_without_area])
        ),
    ) == [
        (0, None, START + HOUR, 60, 7.5),
        (0, None, START + HOUR, 60, 7.5),
        (0, "AREA", START, 30, -3.0),
        (0, "AREA", START + 23.5 * HOUR, 30, 5.0),
    ]
