"""Tests for column expressions on edge-case values. The malformed strings are synthetic."""

import pytest
from pyspark.sql import functions as F

from candlemill.functions import documents, metrics, numbers, times
from candlemill.operators.frames import create_literal_df
from tests.rows import day, moment

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        df = create_literal_df(
            spark, {"given": data_type}, [{"given": value} for value in cases]
        ).repartition(1)
        results = [row[0] for row in df.select(expression(F.col("given"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_bar_times_are_converted_to_utc(check):
    cases = {
        "2026-03-20": moment("2026-03-20 00:00"),
        "2026-03-20T09:15:00Z": moment("2026-03-20 09:15"),
        "2026-03-20 01:15:00+05:30": moment("2026-03-19 19:45"),
        "2026-03-20 23:45:00-00:30": moment("2026-03-21 00:15"),
        "2026-03-08 02:30:00": moment("2026-03-08 02:30"),
    }
    check(times.parse_bar_time, cases)


@pytest.mark.parametrize("parse", [times.parse_bar_time, times.parse_written_day])
def test_malformed_bar_times_parse_to_null(check, parse):
    texts = [
        None,
        "",
        "NaT",
        "0000-00-00",
        "2026-02-30",
        "2026-3-1",
        " 2026-03-20",
        "2026-03-20\n",
        "2026-03-20Z",
    ]
    texts += [
        "2026-03-20 24:00:00",
        "2026-03-20 10:00",
        "2026-03-20 10:00:00.5",
        "2026-03-20 10:00:00+0530",
    ]
    check(parse, dict.fromkeys(texts))


def test_trading_day_ignores_utc_offset(check):
    check(
        times.parse_written_day,
        {
            "2026-03-20 00:00:00+11:00": day("2026-03-20"),
            "2024-02-29": day("2024-02-29"),
        },
    )


def test_parse_iso_time_preserves_microseconds(check):
    cases = {
        "2026-03-01T09:00:00.250001": moment("2026-03-01 09:00:00.250001"),
        "2026-03-01T09:00:00.5+01:00": moment("2026-03-01 08:00:00.500000"),
        "unknown": None,
    }
    check(times.parse_iso_time, cases)


def test_parse_number_accepts_only_finite_decimals(check):
    invalid_cases = dict.fromkeys(
        ["", "-", "NaN", "null", "inf", "1e999", "1d", "0x1p3", "1 2"]
    )
    check(
        numbers.parse_number,
        {" 1.5 ": 1.5, "-.5": -0.5, "2.": 2.0, "+1E-3": 0.001} | invalid_cases,
    )


def test_volumes_are_truncated_toward_zero(check):
    cases = {2.9: 2, -2.9: -2, -(2.0**63): -(2**63)} | dict.fromkeys(
        [2.0**63, NAN, INFINITY, -INFINITY, None]
    )
    check(numbers.whole, cases, "double")


def test_ratios_are_never_infinite(check):
    check(
        lambda divisor: numbers.ratio(F.lit(1e300), divisor),
        {0.0: None, 1e-300: None, 1e300: 1.0},
        "double",
    )


def test_performance_scores_and_levels(check):
    check(
        metrics.performance_score,
        {-1.5: 0.0, 0.35: 67.5, 1.0: 100.0, None: None},
        "double",
    )
    check(
        metrics.performance_level,
        {0.0: "poor", 0.3: "good", 0.31: "excellent", None: None},
        "double",
    )


def test_malformed_json_and_non_numeric_values_parse_to_null(check):
    def extract_number(text):
        return documents.json_number(
            documents.parse_document(text, "struct<v: variant>")["v"]
        )

    malformed = [
        '{"v": 1',
        '{"v": 1} x',
        '{"v": 1}{"v": 2}',
        '{"v": 1},{"v": 2}',
        '{"v": 1}]',
        '{"v": 1}]}',
        "{'v': 1}",
    ]
    malformed += ['{"v": 1}],"closed":true} junk', '{"v": 1}],"seal":""} junk']
    non_numeric = [
        '[{"v": 1}]',
        '{"v": "1"}',
        '{"v": true}',
        '{"v": NaN}',
        '{"v": 1e999}',
        '{"v": [1]}',
        "",
        None,
    ]
    check(
        extract_number,
        {'\n{"v": 0.1}\n': 0.1, '{"v": -3}': -3.0}
        | dict.fromkeys(malformed + non_numeric),
    )


def test_r2_is_null_for_constant_actuals_across_partitions(spark):
    df = spark.range(1001, numPartitions=7).selectExpr(
        "double(id) AS pred", "0.1D AS actual"
    )
    assert df.agg(metrics.r2()).first()[0] is None


def test_error_metrics_skip_rows_with_null_pred_or_actual(spark):
    pairs = [
        {"pred": 1.0, "actual": 2.0},
        {"pred": 7.0, "actual": 4.0},
        {"actual": 100.0},
        {"pred": 5.0},
    ]
    df = create_literal_df(spark, {"pred": "double", "actual": "double"}, pairs)
    assert tuple(df.agg(*metrics.error_metrics()).first()) == pytest.approx(
        (2.0, 5**0.5, -4.0)
    )
