"""Tests for date arithmetic, CSV parsing and settings."""

import csv
import io
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlift import ColumnNames, Settings
from basketlift.errors import InputError, TooManyGroupsError
from basketlift.functions import frames
from basketlift.functions.csv_text import MISSING_MARKERS, parse_cell, split_fields
from basketlift.functions.dates import elapsed_days, within_days
from basketlift.functions.frames import collect_small, create_literal_table
from basketlift.functions.time_layouts import ISO_TIME, TimeLayout
from basketlift.sources.schemas import FLAG, NUMBER, TEXT, TIME


def test_elapsed_days_floors_and_ignores_daylight_saving(table):
    start = datetime(2024, 3, 10, 2, 30)
    deltas = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-48, -24, -12, 0, 12, 24)
        for micros in (-1, 0, 1)
    ]
    intervals_df = table(
        "start timestamp_ntz, end timestamp_ntz",
        *((start, start + delta) for delta in deltas),
    )
    days = intervals_df.select(elapsed_days(F.col("start"), F.col("end"))).collect()
    assert [row[0] for row in days] == [delta.days for delta in deltas]


def test_seven_day_window_excludes_eight_day_boundary(table):
    cutoff = datetime(2024, 3, 16)
    boundary = cutoff - timedelta(days=8)
    times_df = table(
        "time timestamp_ntz", (boundary,), (boundary + timedelta(microseconds=1),)
    )
    assert [
        row[0]
        for row in times_df.select(within_days(F.col("time"), cutoff, 7)).collect()
    ] == [False, True]


# Synthetic cases: (data type, valid cells with their parsed values, malformed cells).
PARSING_CASES = [
    (
        NUMBER,
        {" -1.5e2 ": -150.0, "+.5": 0.5, "5.": 5.0, "007": 7.0},
        ["12,50", "3 pcs", "1d", "1e999", "inf", ".", " "],
    ),
    (
        TIME,
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            " 2024-02-29 ": datetime(2024, 2, 29),
        },
        [
            "2024-02-30",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "2024-01-01T10:00:00",
            "01.02.2024",
            "0000-01-01",
        ],
    ),
    (FLAG, {"1": 1, "0.0": 0, " 1 ": 1}, ["0.5", "yes", "99999999999"]),
    (TEXT, {" NA": " NA", "007": "007", "none": "none"}, []),
]


@pytest.mark.parametrize(("data_type", "readable", "unreadable"), PARSING_CASES)
def test_cells_are_parsed_strictly(table, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, *MISSING_MARKERS, None])
    cells_df = table("cell string", *((cell,) for cell in expected))
    assert (
        dict(cells_df.select("cell", parse_cell(F.col("cell"), data_type)).collect())
        == expected
    )


def test_iso_timestamps_preserve_fractional_seconds(table):
    cells_df = table("cell string", ("2024-01-01T10:00:00.000123",))
    assert cells_df.select(parse_cell(F.col("cell"), TIME, ISO_TIME)).first()[
        0
    ] == datetime(2024, 1, 1, 10, 0, 0, 123)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \\ж', max_size=6), min_size=2, max_size=5),
        min_size=5,
        max_size=30,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    records = [*records, ['"x",' * 50_000, "a long field needs no deep recursion"]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records)
    lines_df = create_literal_table(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(F.col("line"))).collect()
    ] == records * 2


def test_collect_small_raises_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_COLLECTED_ROWS", 3)
    assert len(collect_small(spark.range(3), "groups")) == 3
    with pytest.raises(TooManyGroupsError, match="more than 3 groups"):
        collect_small(spark.range(4), "groups")


def test_settings_are_read_from_toml():
    text = 'windows = [14]\ncutoff = 2024-03-01\n[columns]\nclient_id = "card_no"'
    expected = Settings(
        columns=ColumnNames(client_id="card_no"),
        windows=(14,),
        cutoff=datetime(2024, 3, 1),
    )
    assert Settings.from_toml(text) == expected
    assert Settings.from_toml("") == Settings()


@pytest.mark.parametrize(
    "text",
    [
        "window = [7]",
        "windows = [7, 7]",
        "windows = [-1]",
        "[columns]\nid = 'x'",
        "= 1",
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(InputError):
        Settings.from_toml(text)


def test_timezone_aware_cutoff_is_rejected():
    with pytest.raises(InputError, match="time zone"):
        Settings(cutoff=datetime(2024, 3, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            "dd.MM.yyyy[ H:mm]",
            {
                " 10.03.2024 2:30 ": datetime(2024, 3, 10, 2, 30),
                "29.02.2024": datetime(2024, 2, 29),
            }
            | dict.fromkeys(
                [
                    "30.02.2024",
                    "1.03.2024",
                    "10x03x2024",
                    "10.03.2024 24:00",
                    "10.03.2024 2:30:00",
                ]
            ),
        ),
        (
            "M/d/yyyy HH:mm:ss.S",
            {"3/4/2024 05:06:07.25": datetime(2024, 3, 4, 5, 6, 7, 250_000)},
        ),
        (
            "yyyy-MM-ddTHH:mm:ss[Z]",
            {"2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30)}
            | dict.fromkeys(
                [
                    "2024-03-10t02:30:00",
                    "2024-03-10T23:59:60",
                    "2024-03-10T02:30:00+01:00",
                ]
            ),
        ),
    ],
)
def test_time_layout_parses_only_valid_fully_matching_timestamps(
    table, pattern, expected
):
    cells_df = table("cell string", *((cell,) for cell in expected))
    assert (
        dict(
            cells_df.select(
                "cell", TimeLayout("own", pattern).parse(F.col("cell"))
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "pattern",
    ["", "HH:mm", "yy-MM-dd", "yyyy-MMM-dd", "yyyy-MM-dd[ HH", "yyyy-MM-dd hh"],
)
def test_invalid_time_layout_is_rejected(pattern):
    with pytest.raises(InputError, match="no time layout"):
        TimeLayout("own", pattern)
