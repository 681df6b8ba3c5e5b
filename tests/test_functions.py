"""Example-based and property-based tests for column expressions."""

import csv
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.functions import dates, games
from formbook.functions.csv_fields import has_open_quote, split_fields
from formbook.functions.values import is_blank, rounded_ratio
from formbook.sources.literal import literal_table


def apply(spark, expression, values, data_type="string"):
    """Evaluate the expression and return a mapping from each input value to its result."""
    df = literal_table(
        spark, [(value,) for value in values], StructType.fromDDL(f"value {data_type}")
    )
    return dict(df.select("value", expression(F.col("value"))).collect())


def assert_expression_results(spark, expression, expected, data_type="string"):
    assert apply(spark, expression, expected, data_type) == expected


def test_parses_supported_date_formats_as_utc(spark):
    expected = {
        "2026-03-11": datetime(2026, 3, 11),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "03/11/2026 00:00:00": datetime(2026, 3, 11),
        "2026-03-11T19:30:00": datetime(2026, 3, 11, 19, 30),
        "2026-03-11T19:30:00Z": datetime(2026, 3, 11, 19, 30),
        "2026-03-11T22:00:00-05:00": datetime(2026, 3, 12, 3),
        "2026-03-11T23:45:00-00:30": datetime(2026, 3, 12, 0, 15),
        "2026-03-11T08:30:00+09:00": datetime(2026, 3, 10, 23, 30),
        # This time falls in a DST gap in the session time zone.
        "2025-09-28 02:30:00": datetime(2025, 9, 28, 2, 30),
        "0225-01-01": datetime(225, 1, 1),
    }
    assert_expression_results(spark, dates.parse_dates, expected)


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    unparseable = [
        *(
            None,
            "",
            "bad",
            "2026",
            "2026-3-11",
            " 2026-03-11",
            "2026-03-11\n",
            "2026-03-11T",
        ),
        *(
            "2025-02-29",
            "0000-01-01",
            "2026-03-11 24:00:00",
            "2026-03-11 10:00:60",
            "03/11/2026",
        ),
        *(
            "13/01/2026 00:00:00",
            "2026-03-11 10:00:00Z",
            "2026-03-11T10:00:00+0500",
            "２０２６-03-11",
        ),
        *(
            "2026-03-11T10:00:00.5",
            "2026-03-11T10:00:00+25:00",
            "2026-02-30T10:00:00+01:00",
        ),
    ]
    assert_expression_results(spark, dates.parse_dates, dict.fromkeys(unparseable))


def test_parses_additional_date_formats(spark):
    expected = {
        "Mar 11, 2026": datetime(2026, 3, 11),
        "2026-03-12": datetime(2026, 3, 12),
        "Mar": None,
    }
    assert_expression_results(
        spark, lambda text: dates.parse_dates(text, ["MMM dd, yyyy"]), expected
    )


def test_season_starts_on_august_first(spark):
    expected = {
        date(2025, 7, 31): "2024-25",
        date(2025, 8, 1): "2025-26",
        date(1999, 12, 1): "1999-00",
        None: None,
    }
    assert_expression_results(spark, dates.season_label, expected, "date")


def test_seasons_in_window_includes_intermediate_seasons():
    assert dates.seasons_in_window(date(2025, 8, 1), date(2025, 12, 1)) == ["2025-26"]
    seasons = dates.seasons_in_window(date(1999, 7, 31), date(2000, 8, 1))
    assert seasons == ["1998-99", "1999-00", "2000-01"]


def test_formats_dates_and_truncates_to_week_start(spark):
    assert_expression_results(
        spark, dates.request_date, {date(2025, 6, 2): "06/02/2025", None: None}, "date"
    )
    monday = date(2025, 12, 1)
    assert_expression_results(
        spark, dates.week_start, {monday: monday, date(2025, 12, 7): monday}, "date"
    )


def test_home_away_and_win_flags(spark):
    expected_sides = {
        "A vs. B": "home",
        "A VS. B": "home",
        "A @ B": "away",
        "A vs B": "away",
        None: None,
    }
    assert_expression_results(spark, games.home_away_flag, expected_sides)
    assert_expression_results(spark, games.team_win, {"W": 1, "w": 0, "L": 0, None: 0})


def test_score_value_parses_only_decimal_numbers(spark):
    valid_scores = {"101": 101, " 99.0 ": 99, "+1e2": 100, "-.5": -0.5, "7.": 7}
    invalid_scores = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "9O",
        "1d",
        "0x10",
        "1e",
        "\t9",
        "9\n",
        "٩",
    ]
    assert_expression_results(
        spark, games.score_value, valid_scores | dict.fromkeys(invalid_scores)
    )
    assert_expression_results(spark, games.score_value, {101: 101.0}, "bigint")


def test_rounds_half_to_even(spark):
    probabilities = [step / 400 for step in range(401)]
    assert_expression_results(
        spark, games.percentage, {p: round(p * 100, 1) for p in probabilities}, "double"
    )
    expected_ratios = {1: 0.0, 3: 0.0002, 12_345: 0.6172, 12_347: 0.6174}
    assert_expression_results(
        spark,
        lambda numerator: rounded_ratio(numerator, F.lit(20_000)),
        expected_ratios,
        "bigint",
    )


def test_only_ascii_whitespace_is_blank(spark):
    assert_expression_results(
        spark,
        is_blank,
        {None: True, "": True, " \t\r\n": True, "\N{NBSP}": False, " a": False},
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('a,"\\ é', min_size=1, max_size=12), min_size=50, max_size=100))
def test_csv_parsing_matches_stdlib_reader(spark, lines):
    assert_expression_results(
        spark, split_fields, {line: next(csv.reader([line])) for line in lines}
    )
    expected_open_quotes = {
        line: len(list(csv.reader([line, "next"]))) == 1 for line in lines
    }
    assert_expression_results(spark, has_open_quote, expected_open_quotes)


def test_split_fields_handles_very_long_quoted_field(spark):
    assert_expression_results(
        spark, split_fields, {'a,"' + 'x,""' * 50_000 + '"': ["a", 'x,"' * 50_000]}
    )


def test_formatting_preserves_date_skipped_by_session_time_zone(spark, settings):
    skipped_date = date(2011, 12, 30)
    with settings({"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert apply(spark, dates.request_date, [skipped_date, None], "date") == {
            skipped_date: "12/30/2011",
            None: None,
        }
        assert apply(
            spark, lambda d: dates.format_dates(d, "dd.MM."), [skipped_date], "date"
        ) == {skipped_date: "30.12."}
