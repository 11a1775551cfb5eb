"""Tests for column expressions: CSV cells, batch ids, dates, money and formatting. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import cells, display
from tillroll.functions.batch_ids import (
    extract_batch_from_path,
    is_batch_id,
    parse_batch_id,
)
from tillroll.functions.dates import parse_date, iso_week
from tillroll.functions.numbers import growth_pct, money_sum, rounded_ratio
from tillroll.settings import SettingError, RuleThresholds
from tillroll.sources.scratch import create_small_df

BLANKS = "".join(map(chr, range(0x21)))
CELL_TEXTS = st.text(' \t\x00\x1f\u00a0"\\#,!5aé🌿', max_size=8)


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_small_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def parse_first_three_cells(line):
    return F.array(
        *(cells.csv_cell(cells.split_csv_line(line), position) for position in range(3))
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(CELL_TEXTS, min_size=3, max_size=5), min_size=30), st.booleans()
)
def test_csv_records_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="\n",
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    ).writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    assert evaluate_expression(spark, parse_first_three_cells, lines) == [
        [cell or None for cell in record[:3]] for record in records
    ]


def test_csv_parsing_tolerates_malformed_lines(spark):
    long_name = 'x"' * 200_000
    cases = {
        "": [None, None, None],
        "a": ["a", None, None],
        'a,"cut, short': ["a", "cut, short", None],
        'a,"cut at a pair""': ["a", 'cut at a pair"', None],
        'a,"': ["a", None, None],
        'a,12" pan,c': ["a", '12" pan', "c"],
        'a,b""c,d': ["a", 'b""c', "d"],
        " a ,\\,#": [" a ", "\\", "#"],
        "a" + "," * 50_000: ["a", None, None],
        'a,"' + long_name.replace('"', '""') + '",c': ["a", long_name, "c"],
    }
    assert_expression_results(spark, parse_first_three_cells, cases)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | CELL_TEXTS, min_size=100))
def test_cleaning_strips_whitespace_and_outer_quotes(spark, texts):
    trimmed = [(text or "").strip(BLANKS) for text in texts]
    assert evaluate_expression(spark, cells.clean_text, texts) == trimmed
    assert evaluate_expression(spark, cells.clean_numeric_text, texts) == [
        text.strip('"').strip(BLANKS) for text in trimmed
    ]


def test_numeric_parsing_accepts_only_plain_unsigned_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["", "-1", "+5", "1e3", "5.", ".5", "1,000", "٢", "5\n", "NaN", "5d"]
    )
    assert_expression_results(
        spark,
        cells.parse_int,
        {"007": 7, "2147483647": 2**31 - 1, "2147483648": None, **invalid_cases},
    )
    assert_expression_results(
        spark, cells.parse_double, {"4": 4.0, "04.50": 4.5, **invalid_cases}
    )


def test_batch_id_is_extracted_from_path_only_when_valid_and_unambiguous(spark):
    cases = {
        "/raw/2026-W05/t.csv": ("2026-W05", "found"),
        "/raw/2026_w5.csv": ("2026-W05", "found"),
        "/raw/2026W5/2026-W05.csv": ("2026-W05", "found"),
        "/raw/2026-W100/t.csv": (None, "malformed"),
        "/raw/old_2026-W01/2026-W01.csv": (None, "malformed"),
        "/raw/2026-W01.csv.bak": (None, "malformed"),
        "/raw/2026-W01\n": (None, "malformed"),
        "/raw/2026-W01/2026-W02.csv": (None, "ambiguous"),
        "/raw/2026-01/t.csv": (None, "absent"),
        "": (None, "absent"),
    }
    assert_expression_results(spark, extract_batch_from_path, cases)
    assert_expression_results(
        spark,
        is_batch_id,
        {"2026-W05": True, "2026-w05": False, "2026-W5": False, "2026-W05\n": False},
    )


def test_parse_batch_id_normalises_user_input():
    assert {parse_batch_id(text) for text in ("2026-W05", " 2026_w5 ", "2026W5")} == {
        "2026-W05"
    }


@pytest.mark.parametrize(
    "typed", ["", "2026-W100", "../../2026-W01", "2026 W01", "2026-W01' OR '1'='1"]
)
def test_parse_batch_id_rejects_invalid_input(typed):
    with pytest.raises(ValueError, match="not a batch id"):
        parse_batch_id(typed)


@pytest.mark.parametrize(
    "thresholds", [(0, 0.1), (1, -0.1), (1, 10), (1, float("nan"))]
)
def test_invalid_thresholds_are_rejected(thresholds):
    with pytest.raises(SettingError):
        RuleThresholds(*thresholds)


def test_weeks_follow_the_iso_calendar(spark):
    days = [date(2019, 12, 20) + timedelta(offset) for offset in range(3000)]
    expected_weeks = {
        str(day): "{:04}-W{:02}".format(*day.isocalendar()) for day in days
    }
    invalid_cases = dict.fromkeys(
        ["2026-02-30", "2100-02-29", "0000-01-01", "2026-1-05", "2026-01-05 10:00"]
    )
    assert_expression_results(
        spark, lambda text: iso_week(parse_date(text)), expected_weeks | invalid_cases
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_matches_decimal_arithmetic(spark, partitions):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randrange(10**9)) / 200 for _ in range(size)]
        for size in range(1, 100)
    ]
    amounts = [
        (group_id, float(amount))
        for group_id, group in enumerate(groups)
        for amount in group
    ]
    df = create_small_df(spark, amounts, "id int, total_amount double").repartition(
        partitions
    )
    sums = [row[1] for row in df.groupBy("id").agg(money_sum()).sort("id").collect()]
    assert sums == [
        float(sum(group).quantize(Decimal("0.01"), ROUND_HALF_UP)) for group in groups
    ]


def test_money_sum_rounds_only_after_aggregation(spark):
    rng = random.Random(2)
    groups = [
        [("1.0049996", 1)],
        [("3.3333333333", 300_000)],
        [("100.0024996", 1), ("7.0025004", 1)],
        [("0.000000001", 5_000_000)],
        [("1.00499999999999", 1)],
        *(
            [(f"{rng.uniform(0, 999):.9f}", rng.randint(1, 9999)) for _ in range(5)]
            for _ in range(30)
        ),
    ]
    amounts = [
        (group_id, float(amount), times)
        for group_id, group in enumerate(groups)
        for amount, times in group
    ]
    df = create_small_df(spark, amounts, "id int, total_amount double, times int")
    sums_df = (
        df.select("*", F.explode(F.sequence(F.lit(1), "times")))
        .groupBy("id")
        .agg(money_sum())
        .sort("id")
    )
    exact_sums = (
        sum(Decimal(amount) * times for amount, times in group) for group in groups
    )
    expected = [
        float(total.quantize(Decimal("0.01"), ROUND_HALF_UP)) for total in exact_sums
    ]
    assert [row[1] for row in sums_df.collect()] == expected


def test_money_sum_does_not_overflow_on_extreme_amounts(spark):
    df = create_small_df(spark, [(1e60,), (0.5,)], "total_amount double")
    assert df.agg(money_sum()).first()[0] == pytest.approx(1e60)


def test_ratios_round_half_up_and_require_positive_denominator(spark):
    assert_expression_results(
        spark,
        lambda denominator: rounded_ratio(F.lit(1), denominator, 4),
        {32: 0.0313, 3: 0.3333, 0: None},
        "long",
    )
    assert_expression_results(
        spark,
        lambda previous: growth_pct(F.lit(9), previous),
        {8: 12.5, 0: None, None: None},
        "long",
    )


def test_numbers_are_formatted_without_exponent_or_thousands_separator(spark):
    assert_expression_results(
        spark, display.format_decimal, {1e10: "10000000000.00", 0.5: "0.50"}, "double"
    )
    percent_cases = {
        12.25: "+12.2%",
        0.0: "+0.0%",
        -0.04: "-0.0%",
        -50.0: "-50.0%",
        None: "N/A",
    }
    assert_expression_results(
        spark, display.format_signed_percent, percent_cases, "double"
    )


def test_padding_and_truncation_count_code_points(spark):
    assert_expression_results(
        spark,
        lambda text: display.pad_right(text, 3),
        {"🌿": "🌿  ", "abcd": "abcd", None: "   "},
    )
    assert_expression_results(
        spark,
        lambda text: display.pad_or_truncate(text, 3),
        {"🌿🌿🌿🌿": "🌿🌿🌿", "a": "a  ", None: "   "},
    )
