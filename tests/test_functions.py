"""Tests for string and datetime column expressions."""

from datetime import date, datetime

import pytest

from chartledger.functions.movement import movement_label, rank_points
from chartledger.functions.text import WHITE_SPACE, composite_key, trimmed
from chartledger.functions.times import (
    epoch_micros,
    feed_time,
    full_date,
    ingestion_date,
    ingestion_time,
    iso_text,
    local_date,
    local_week,
    names_zone,
)
from tests.builders import make_dataframe

# This time does not exist in the session time zone because it falls in the spring DST gap.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)

CASES = {
    trimmed: {
        f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
        "tight": "tight",
        "é♪\t": "é♪",
        "\x1f\u200bkept\u200b": "\x1f\u200bkept\u200b",
        " \u3000": "",
        "": "",
        None: None,
    },
    feed_time: {
        "Mon, 9 Mar 2026 05:10:00 +0000": datetime(2026, 3, 9, 5, 10),
        "Fri, 09 Mar 2026 05:10:00 -0830": datetime(2026, 3, 9, 13, 40),
        "Thu, 1 Jan 2026 00:00:59 +2300": datetime(2025, 12, 31, 1, 0, 59),
        "Sun, 8 Mar 2026 02:30:00 +0000": DST_GAP_TIME,
        "Sun, 29 Feb 2026 05:10:00 +0000": None,
        "Mon, 9 mar 2026 05:10:00 +0000": None,
        "Mon, 9 Mar 2026 24:00:00 +0000": None,
        "Mon, 9 Mar 2026 05:10:00 GMT": None,
        "Mon, 9 Mar 2026 05:10:00 +0000\n": None,
        "": None,
        None: None,
    },
    ingestion_time: {
        "2026-03-09T07:41:05.120034+00:00": datetime(2026, 3, 9, 7, 41, 5, 120034),
        "2026-03-09T07:41:05.5-05:30": datetime(2026, 3, 9, 13, 11, 5, 500000),
        "2026-03-09T07:41:05Z": datetime(2026, 3, 9, 7, 41, 5),
        "2026-03-08 02:30:00": DST_GAP_TIME,
        "2026-03-09T07:41:05.1234567Z": None,
        "2026-03-09T07:41:05+0000": None,
        "2026-02-30T07:41:05Z": None,
        " 2026-03-09T07:41:05Z": None,
        "2026-03-09": None,
    },
    names_zone: {
        "2026-03-09T07:41:05Z": True,
        "2026-03-09T07:41:05-06:00": True,
        "2026-03-09T07:41:05": False,
    },
    ingestion_date: {
        "2026-03-09T04:59:59.999999Z": date(2026, 3, 8),
        "2026-03-09T05:00:00": date(2026, 3, 9),
        "?": None,
    },
    full_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2026-02-29", "2026", "2026-3-1", "2026-03-01 "]),
    },
    local_date: {
        datetime(2025, 11, 2, 4, 59, 59): date(2025, 11, 1),
        datetime(2025, 11, 2, 5): date(2025, 11, 2),
        datetime(2025, 11, 3, 5, 59, 59): date(2025, 11, 2),
        datetime(2026, 3, 8, 6): date(2026, 3, 8),
        DST_GAP_TIME: date(2026, 3, 7),
        datetime(1969, 12, 31, 5): date(1969, 12, 30),
    },
    local_week: {
        datetime(2026, 3, 9, 4): date(2026, 3, 2),
        datetime(2026, 3, 9, 5): date(2026, 3, 9),
    },
    iso_text: {
        DST_GAP_TIME: "2026-03-08T02:30:00.000000+00:00",
        datetime(2026, 3, 9, 7, 41, 5, 1200): "2026-03-09T07:41:05.001200+00:00",
    },
    epoch_micros: {
        datetime(1970, 1, 2, 0, 0, 0, 7): 86_400_000_007,
        datetime(1969, 12, 31, 23, 59, 59): -1_000_000,
    },
    movement_label: {
        "re_entry": "Re-entry",
        "moved_up": "Rising",
        "sideways": "sideways",
        None: None,
    },
    rank_points: {1: 50, 50: 1, 51: 0, 400: 0},
}


@pytest.mark.parametrize("function", CASES)
def test_function_returns_expected_values(spark, function):
    cases = CASES[function]
    data_type = {str: "string", datetime: "timestamp_ntz", int: "bigint"}[
        type(next(iter(cases)))
    ]
    input_df = make_dataframe(
        spark, [{"given": value} for value in cases], {"given": data_type}
    )
    actual = (
        input_df.select("given", function("given").alias("result"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(actual["given"], actual["result"])) == cases


def test_composite_key_is_null_if_any_part_is_null(spark):
    rows = [{"name": "us", "time": DST_GAP_TIME}, {"name": None, "time": DST_GAP_TIME}]
    keys_df = make_dataframe(
        spark, rows, {"name": "string", "time": "timestamp_ntz"}
    ).select(composite_key("name", "time"))
    assert [key for (key,) in keys_df.collect()] == ["us|2026-03-08 02:30:00", None]
