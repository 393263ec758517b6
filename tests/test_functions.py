"""Tests for the column functions that parse, normalise, round and score values."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tallyward.functions import scoring
from tallyward.functions.clock import time_bucket
from tallyward.functions.numeric import round_half_up
from tallyward.functions.parsing import (
    parse_amount,
    parse_label,
    parse_ledger_time,
    parse_time,
)
from tallyward.functions.text import category
from tallyward.functions.windows import trailing_days_window
from tallyward.operators.monitoring.risk import SCORE_COLUMNS, with_scores
from tallyward.sources.datasets import create_arrow_dataframe
from tests.compare import collect_rows


def assert_maps(spark, column_func, input_type: str, expected: dict) -> None:
    df = create_arrow_dataframe(
        spark, [(value,) for value in expected], f"value {input_type}"
    )
    assert dict(collect_rows(df.select("value", column_func(col("value"))))) == expected


def test_parse_amount_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "1e999",
            "12d",
            "0x1p3",
            "1,250.00",
            "1.2.3",
            "5\n",
            "",
            None,
        ]
    )
    assert_maps(
        spark,
        parse_amount,
        "string",
        {"-1.50": -1.5, ".5": 0.5, "1e-06": 1e-6, "007": 7.0} | invalid_cases,
    )


def test_parse_label_accepts_only_integers(spark):
    assert_maps(
        spark,
        parse_label,
        "string",
        {"1": 1, "-2": -2, "1.0": None, "x": None, "9" * 20: None},
    )


def test_parse_ledger_time_requires_exact_format_and_valid_timestamp(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023/02/29 10:00",
            "2024/01/01 24:00",
            "2024/1/5 3:04",
            "2024-01-05",
            " ",
            None,
        ]
    )
    assert_maps(
        spark,
        parse_ledger_time,
        "string",
        {"2024/02/29 23:59": datetime(2024, 2, 29, 23, 59)} | invalid_cases,
    )


def test_parse_time_falls_back_to_iso_format(spark):
    expected = {
        "2024-01-05": datetime(2024, 1, 5),
        "2024-01-05T03:04:05": datetime(2024, 1, 5, 3, 4, 5),
        "2024-01-05 03:04:05+02:00": datetime(2024, 1, 5, 1, 4, 5),
    }
    assert_maps(
        spark,
        parse_time,
        "string",
        expected | dict.fromkeys(["2024", "2024-02-30", "03:04", "0000-01-01"]),
    )


def test_category_trims_unicode_whitespace_and_preserves_case(spark):
    expected = {
        " wire\t": "wire",
        "　Big Card\xa0": "Big Card",
        " \xa0": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert_maps(spark, category, "string", expected)


def test_round_half_up_rounds_up_within_tolerance_of_midpoint(spark):
    expected = {
        1.005: 1.01,
        0.125 - 5e-10: 0.13,
        0.125 - 5e-9: 0.12,
        1e300: 1e300,
        None: None,
    }
    assert_maps(spark, lambda value: round_half_up(value, 2), "double", expected)


def test_time_buckets_have_uniform_width_before_unix_epoch(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59): -1,
        datetime(1970, 1, 1, 0, 59): 0,
        datetime(1970, 1, 1, 1): 1,
    }
    assert_maps(
        spark,
        lambda timestamp: time_bucket(timestamp, timedelta(hours=1)),
        "timestamp",
        expected,
    )


def test_trailing_window_requires_at_least_one_day():
    with pytest.raises(ValueError, match="at least one day"):
        trailing_days_window(0)


def test_alert_level_thresholds_are_inclusive(spark):
    expected = {
        85.0: "Critical",
        84.9: "High",
        70.0: "High",
        69.9: "Elevated",
        55.0: "Elevated",
        54.9: "Monitor",
    }
    assert_maps(spark, scoring.alert_level, "double", expected)


def test_with_scores_adds_score_alert_level_and_signal(spark):
    expected = {
        (30.0, 1.0, 9.0, 0.0, 1, 1): (
            100.0,
            "Critical",
            "Velocity spike and cross-currency activity",
        ),
        (5 - 1e-12, 0.25, 1.0, 1.0, 1, 1): (
            33.8,
            "Monitor",
            "Velocity spike and cross-currency activity",
        ),
        (5.0, 0.2, 4.0, 0.1, 1, 1): (
            53.5,
            "Monitor",
            "Large transaction versus baseline",
        ),
        (1.0, 0.0, 1.0, 0.15, 1, 180): (
            23.3,
            "Monitor",
            "Concentrated counterparty behaviour",
        ),
        (None, None, None, None, None, 5): (
            0.0,
            "Monitor",
            "Monitoring threshold exceeded",
        ),
        (1.0, 1.0, 1.0, 1.0, 0, 0): (None, "Monitor", "Monitoring threshold exceeded"),
    }
    features_df = create_arrow_dataframe(
        spark,
        list(expected),
        "velocity_spike_ratio_7d double, cross_currency_ratio_30d double, amount_max_to_avg_ratio_7d double,"
        " counterparty_concentration_30d double, tx_count_7d bigint, tx_count_90d bigint",
    )
    assert collect_rows(with_scores(features_df).select(*SCORE_COLUMNS)) == list(
        expected.values()
    )
