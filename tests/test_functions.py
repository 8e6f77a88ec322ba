"""Tests for column expressions on edge-case strings. All names and payloads are synthetic."""

import json
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimflow.functions import dates, geo, paths, people
from claimflow.operators.cleaning import clean_policies, decode_messages
from claimflow.runtime import create_local_dataframe
from tests.comparison import to_tuples


def evaluate_expression(spark, expression, texts) -> list:
    df = create_local_dataframe(
        spark, [{"text": text} for text in texts], "text string"
    )
    return [row[0] for row in to_tuples(df.select(expression(F.col("text"))))]


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_filing_dates_are_parsed_leniently(spark):
    expected_date = date(2020, 3, 7)
    valid = [
        "2020-03-07",
        "2020-3-7",
        "\t2020-03-07\n",
        "2020-03-07T9",
        "2020-03-07 any\nthing",
    ]
    invalid = [
        "2020-02-30",
        "2020-03-07x",
        "2020-03-007",
        "20-03-07",
        "02020-03-07",
        "2020-",
    ]
    invalid += ["-2020-03-07", "2020-03T1", "0000-01-01", "٢٠٢٠-03-07", "", None]
    partial_dates = {"2020": date(2020, 1, 1), " 2020-3 ": date(2020, 3, 1)}
    cases = {
        **dict.fromkeys(valid, expected_date),
        **dict.fromkeys(invalid),
        **partial_dates,
    }
    assert_maps(spark, dates.parse_loose_date, cases)


def test_iso_and_day_first_dates_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        ["2020-3-7", "2020-03-07\n", " 2020-03-07", "7-3-2020", "31-02-2001", None]
    )
    assert_maps(
        spark, dates.parse_iso_date, {**invalid_cases, "2020-02-29": date(2020, 2, 29)}
    )
    assert_maps(
        spark,
        dates.parse_day_first_date,
        {**invalid_cases, "03-04-2001": date(2001, 4, 3)},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_times_are_parsed_strictly_as_utc(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    invalid_suffixes = [
        "T10:00:00",
        " 10:00:00Z",
        " 10:00:00.0",
        " 24:00:00",
        " 23:59:60",
        " 10:00:0 ",
        " 10:00",
    ]
    cases = {"2020-03-07 23:59:59": datetime(2020, 3, 7, 23, 59, 59)}
    assert_maps(
        spark,
        dates.parse_event_time,
        cases | {f"2020-03-07{suffix}": None for suffix in invalid_suffixes},
    )


def test_pre_epoch_timestamps_floor_to_correct_hour_and_day(spark):
    def floor_to_hour_and_day(text):
        event_time = dates.parse_event_time(text)
        return F.array(
            F.unix_seconds(dates.floor_time(event_time, 3600)),
            F.unix_date(dates.utc_date(event_time)),
        )

    assert_maps(spark, floor_to_hour_and_day, {"1969-12-31 23:59:59": [-3600, -1]})


def test_names_are_normalized_and_split(spark):
    cases = {
        " DOE ,  jane ": ["Jane", "Doe"],
        "doe, mary ann": ["Mary", "Ann"],
        "lee van dyke": ["Lee", "Van"],
        "doe, jo, jr": ["Doe,", "Jo,"],
        "jo  doe": ["Jo", ""],
        "o'hara, mary-ann": ["Mary-ann", "O'hara"],
        "ŁUV\xa0ÉLAN иван": ["Łuv\xa0élan", "Иван"],
        "doe,": ["", "Doe"],
        "robin": ["Robin", None],
        "": ["", None],
        None: [None, None],
    }
    assert_maps(
        spark,
        lambda name: F.array(*people.split_name(people.normalize_name(name))),
        cases,
    )


def test_label_is_parsed_from_filename_only(spark):
    unlabelled = [
        "/d/3-ok(2).png",
        "/d/ok.png",
        "/d/3-ok.PNG",
        "/d/x3-ok.png",
        "/1-ok.png/a",
    ]
    cases = {
        "/d/12-major.png": "major",
        "/d/3-Ok (2).png": "Ok",
        **dict.fromkeys(unlabelled, ""),
    }
    assert_maps(spark, paths.label_from_path, cases)


def test_image_name_ends_at_first_jpg_match(spark):
    cases = {
        "/d/a.jpg": "a.jpg",
        "/d/a.jpg.bak.jpg": "a.jpg",
        "/d/a_jpg": "a_jpg",
        "/d/5% a+b.jpg": "5% a+b.jpg",
        "/d/jpg": "d/jpg",
        "/old.jpg/a.png": "old.jpg",
        "/d/a.jpeg": "",
        "/d/a.JPG": "",
    }
    assert_maps(spark, paths.image_name_from_path, cases)


def test_haversine_distance(spark):
    def make_point(latitude, longitude):
        return F.expr(
            f"struct(double({latitude}) AS latitude, double({longitude}) AS longitude)"
        )

    destinations = [(10, 20), (-10, -160), (11, 20), ("NULL", 20)]
    distances_df = spark.range(1).select(
        *(
            geo.haversine_distance_km(make_point(10, 20), make_point(*p))
            for p in destinations
        )
    )
    assert tuple(distances_df.first()) == pytest.approx(
        (0, math.pi * 6371, math.pi * 6371 / 180, None)
    )


def test_cleaning_casts_known_columns_and_preserves_others(spark):
    raw_df = create_local_dataframe(
        spark,
        [
            {
                "PREMIUM": "-12.5",
                "sum_insured": "n/a",
                "pol_eff_date": "2020-01-02",
                "agent": " x ",
            }
        ],
        "PREMIUM string, sum_insured string, pol_eff_date string, agent string",
    )
    assert to_tuples(clean_policies(raw_df)) == [(12.5, None, date(2020, 1, 2), " x ")]


def decode(spark, payloads) -> list[tuple]:
    messages_df = create_local_dataframe(
        spark, [{"value": payload} for payload in payloads], "value binary"
    )
    return to_tuples(
        decode_messages(messages_df).select("malformed", "chassis_no", "speed")
    )


def test_payload_must_be_single_valid_json_object(spark):
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"x"',
        b"[]",
        b"[{}]",
        b"{",
        b"{}{}",
        b"{},{}",
    ]
    malformed += [
        b"{} x",
        b"{}]",
        b'{},{"_mark":1}]',
        b"{'speed':1}",
        b'{"speed":NaN}',
        b"{,}",
    ]
    malformed += [b'{"speed":01}', b'{"speed":1,"x":[1,}', b'{"speed":1,"x":"\xff"}']
    assert decode(spark, malformed) == [(True, None, None)] * len(malformed)


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        b" {}\n": (None, None),
        b'{"chassis_no":" v ","speed":"12.5"}': (" v ", 12.5),
        b'{"chassis_no":12,"speed":1e2}': (None, 100.0),
        b'{"chassis_no":["v"],"speed":true}': (None, None),
        b'{"chassis_no":"","speed":"NaN"}': ("", None),
        b'{"chassis_no":"v","speed":"12d"}': ("v", None),
        b'{"Speed":3,"unit":{"speed":4},"_mark":"x"}': (None, None),
    }
    assert decode(spark, cases) == [(False, *values) for values in cases.values()]


_JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**12), 10**12),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
    st.lists(st.integers(0, 9), max_size=2),
)
_READINGS = st.dictionaries(
    st.sampled_from(["chassis_no", "speed", "other"]), _JSON_VALUES
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(_READINGS, min_size=20, max_size=40))
def test_decoding_round_trips_and_flags_truncated_payloads(spark, readings):
    def to_expected_row(reading: dict) -> tuple:
        chassis = reading.get("chassis_no")
        speed = reading.get("speed")
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(speed), re.ASCII
        )
        return (
            False,
            chassis if isinstance(chassis, str) else None,
            is_number and float(speed),
        )

    payloads = [
        json.dumps(reading, ensure_ascii=False).encode() for reading in readings
    ]
    truncated = [payloads[0][:length] for length in range(len(payloads[0]))]
    assert decode(spark, payloads + truncated) == [
        *map(to_expected_row, readings),
        *[(True, None, None)] * len(truncated),
    ]
