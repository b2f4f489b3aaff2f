"""Test timestamp arithmetic, strict text parsers and settings validation."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from airtally.functions import clock, parsing
from airtally.plans.staging import create_local_df
from airtally.schemas import INT, TEXT, TIME, schema
from airtally.settings import Settings
from tests.support import at, rows


def evaluate(spark, expression, values, data_type=TEXT):
    df = create_local_df(spark, enumerate(values), schema(number=INT, value=data_type))
    return [result for _, result in rows(df.select("number", expression(col("value"))))]


def test_periods_align_to_utc_boundaries_including_before_epoch(spark):
    times = [at("23:59:59.999999"), at("00:00", 15), clock.EPOCH - clock.MICROSECOND]
    hours = evaluate(spark, lambda ts: clock.floor_time(ts, clock.HOUR), times, TIME)
    assert hours == [
        at("23:00"),
        at("00:00", 15),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    days = evaluate(spark, clock.utc_day, times, TIME)
    assert days == [date(2025, 3, 14), date(2025, 3, 15), date(1969, 12, 31)]
    assert evaluate(spark, clock.utc_hour, times, TIME) == [23, 0, 23]
    assert evaluate(spark, clock.utc_minute, times, TIME) == [59, 0, 59]


def test_shift_time_and_utc_label_are_unaffected_by_dst(spark):
    shifted = evaluate(
        spark, lambda ts: clock.shift_time(ts, clock.DAY), [at("12:00", 8)], TIME
    )
    assert shifted == [at("12:00", 9)]
    labels = evaluate(spark, clock.utc_label, [at("02:30", 9), at("22:57:02.25")], TIME)
    assert labels == ["20250309T023000", "20250314T225702.25"]


def test_parses_only_plain_decimal_integers(spark):
    valid = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    invalid = [str(2**63), "7.0", "1e3", " 7", "7\n", "", "٧", None]
    results = evaluate(spark, parsing.decimal_integer, [*valid, *invalid])
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_parses_only_valid_timestamps_with_utc_offset(spark):
    valid = {
        "2025-03-13 18:04:05.25-05": at("23:04:05.25", 13),
        "2025-03-14 05:30:00.000001+05:30": at("00:00:00.000001"),
    }
    invalid = [
        "2025-02-29 10:00:00+00",
        "2025-03-13 10:00:60+00",
        "2025-03-13 10:00:00+05:60",
        "2025-03-13 10:00:00.1234567+00",
        "2025-03-13T10:00:00+00",
        "2025-03-13 10:00:00Z",
        "0000-01-01 00:00:00+00",
    ]
    results = evaluate(spark, parsing.offset_timestamp, [*valid, *invalid])
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_csv_fields_are_unquoted_but_not_trimmed(spark):
    cases = {
        "a, b": ["a", " b"],
        '"a,""b""",': ['a,"b"', ""],
        '"","x\ny"': ["", "x\ny"],
        f'"{'y""' * 50_000}",z': ['y"' * 50_000, "z"],
        "a": None,
        "a,b,c": None,
        'a"a,b': None,
        '"a" ,b': None,
        '"a,b': None,
    }
    assert evaluate(
        spark, lambda line: parsing.parse_csv_fields(line, 2), cases
    ) == list(cases.values())


def test_json_must_be_exactly_one_object(spark):
    invalid = [
        '{"n":1} x',
        '{"n":1}{}',
        '{"n":1},{}',
        '{"n":1}]',
        '{"n":1}],"x":[',
        '{"n":1}],"x":[{}',
        '{"n":1},{}]} x',
        '{"n":1,"x":[{}',
        '[{"n":1}]',
        "{'n':1}",
        '{"n":1',
        "",
    ]
    texts = [' {"n":1}\n', *invalid]
    results = evaluate(
        spark, lambda text: parsing.parse_json_object(text, "n: INT")["n"], texts
    )
    assert results == [1, *[None] * len(invalid)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"sources": ("dash",)},
        {"sources": ()},
        {"hls_method": "live"},
        {"ttl": -clock.MINUTE},
        {"retention": clock.SECOND},
        {"search_every": 0},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
