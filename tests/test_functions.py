from datetime import date

import pytest
from pyspark.sql import functions as F

from chartledger.functions import numbers, text
from chartledger.functions.dates import RunCalendar, week_start
from chartledger.functions.rows import first_by, descending_key
from tests.support import day, make_df


def evaluate(spark, function, values, sql_type="STRING"):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    "function, expected",
    [
        (text.lookup_key, {"A & B": "A++B", "A  B": "A++B", "a+b%": "a+b%", "&": ""}),
        (
            text.encoded_key,
            {
                "A & B": "A+%26+B",
                "a+b": "a%2Bb",
                ".-*_~": ".-*_%7E",
                "\U0001d11e": "%F0%9D%84%9E",
            },
        ),
        (
            text.tag_label,
            {"nu+metal": "Nu Metal", "POST-ROCK": "Post-rock", "80s++pop": "80s  Pop"},
        ),
        (
            text.short_title,
            {
                "\U0001d11e" * 80: "\U0001d11e" * 80,
                "é" * 81: "é" * 80 + "...",
                None: None,
            },
        ),
        (
            text.song_of,
            {
                " A  B (Live) - 1": "a b",
                "A-B [x]": "a-b",
                "É(x)": "É(x)",
                "A - \n(b": "a",
                " (x)": "",
            },
        ),
        (
            numbers.parse_counter,
            {
                "007": 7,
                "9" * 18: 10**18 - 1,
                "9" * 19: None,
                "7\n": None,
                "+7": None,
                "٣": None,
            },
        ),
        (
            numbers.parse_rank,
            {"0": 0, "9" * 9: 10**9 - 1, "1" * 10: None, "1.0": None, "": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_functions(spark, function, expected):
    assert evaluate(spark, function, expected) == list(expected.values())


def test_composite_key_avoids_concatenation_collisions(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ('a","b', "c"),
        ("a", 'b","c'),
        ("abc", ""),
        ("abc", None),
    ]
    keys = (
        make_df(spark, "x STRING, y STRING", pairs)
        .select(text.composite_key("x", "y"))
        .collect()
    )
    assert len(set(keys)) == len(pairs)


def test_floor_divide_is_exact_beyond_double_precision(spark):
    values = [7, -7, 6, -6, 0, 10**18 - 2, 2 - 10**18]
    quotients = evaluate(
        spark, lambda value: numbers.floor_divide(value, F.lit(3)), values, "BIGINT"
    )
    assert quotients == [value // 3 for value in values]


def test_first_by_returns_values_from_one_row_with_extreme_sort_keys(spark):
    df = make_df(
        spark,
        "rank INT, plays BIGINT, label STRING",
        [(2, 9, "a"), (1, -(2**63), "b"), (1, 5, "c")],
    )
    assert df.agg(
        first_by(["rank", descending_key("plays")], "plays", "label")
    ).first()[0] == (5, "c")


def test_run_calendar_skips_dates_without_runs(spark):
    calendar = RunCalendar.of(
        make_df(spark, "stats_date DATE", [(day(5),), (day(1),), (day(2),), (day(1),)])
    )
    assert evaluate(spark, calendar.after, [None, day(1), day(2), day(5)], "DATE") == [
        day(1),
        day(2),
        day(5),
        None,
    ]
    assert evaluate(spark, calendar.number, [day(1), day(5)], "DATE") == [1, 3]
    assert evaluate(spark, RunCalendar(()).after, [None], "DATE") == [None]


def test_weeks_start_on_monday(spark):
    sunday = date(2025, 1, 5)
    monday = date(2025, 1, 6)
    assert evaluate(spark, week_start, [sunday, monday], "DATE") == [
        date(2024, 12, 30),
        monday,
    ]
