"""Tests for facts, rolling features and point-in-time joins, using small hand-checkable datasets."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql.functions import col

from tallyward.operators.asof import with_prior_features
from tallyward.operators.facts import get_rejected_rows
from tallyward.operators.features import (
    INTERMEDIATE_COLUMNS,
    recompute_affected_features,
    compute_features,
    compute_features_since,
)
from tallyward.operators.monitoring.risk import get_behaviour_history
from tallyward.operators.numbering import add_row_numbers
from tallyward.operators.quality.checks import (
    TableConstraints,
    DataQualityError,
    assert_checks_pass,
    run_checks,
)
from tallyward.operators.rolling import RollingSpec, compute_rolling_features
from tallyward.operators.serving import LabelLeakageError, build_serving_rows
from tallyward.schemas import FEATURE_KEY
from tallyward.sources.datasets import create_arrow_dataframe
from tests.builders import (
    at,
    make_facts_df,
    on,
    payment,
    generate_random_payments,
    make_silver_df,
)
from tests.compare import assert_same_rows, collect_rows


def test_deduplication_keeps_latest_version_and_breaks_ties_by_greatest_values(spark):
    versions = [
        payment(
            "A", "B", 5, at(0), ingested_at=at(1), is_laundering=1, payment_format="Zed"
        ),
        payment(
            "A",
            "B",
            5,
            at(0),
            ingested_at=at(2),
            is_laundering=None,
            payment_format="Zed",
        ),
        payment("A", "B", 5, at(0), ingested_at=at(2), payment_format="Cash"),
        payment("A", "B", 5, at(0), ingested_at=at(2), payment_format=" Wire"),
    ]
    assert collect_rows(
        make_facts_df(spark, versions).select("is_laundering", "payment_format")
    ) == [(0, "Wire")]
    assert_same_rows(
        get_rejected_rows(make_silver_df(spark, versions)).drop("reason"),
        make_silver_df(spark, versions[:3]),
    )


def test_transaction_key_distinguishes_near_identical_amounts_and_timestamps(spark):
    payments = [
        payment("A", "B", amount, at(0, microseconds=offset))
        for amount in (0.3, 0.1 + 0.2, 1e-9, 2e-9)
        for offset in (0, 1)
    ]
    assert make_facts_df(spark, payments).select(
        "transaction_key"
    ).distinct().count() == len(payments)


@pytest.mark.parametrize("block_size", [1, 3, 100])
def test_duplicates_get_consecutive_row_numbers_across_blocks(spark, block_size):
    df = create_arrow_dataframe(
        spark,
        [("x", 2)] * 7 + [("x", 1)] * 3 + [(None, 1)] * 2,
        "name string, version int",
    )
    numbered_df = add_row_numbers(
        df, ["name"], ["version"], skip=1, block_size=block_size
    )
    assert_same_rows(
        numbered_df,
        [("x", 2 if row_number < 8 else 1, row_number) for row_number in range(2, 11)]
        + [(None, 1, 2)],
    )


def test_windows_span_calendar_days_and_include_current_day(spark):
    facts_df = make_facts_df(
        spark,
        [
            payment("A", "B", 1, at(90 - days_ago))
            for days_ago in (0, 6, 7, 29, 30, 89, 90)
        ],
    )
    counts_df = compute_features(facts_df).select(
        "feature_date", "tx_count_7d", "tx_count_30d", "tx_count_90d"
    )
    assert collect_rows(counts_df.filter(col("feature_date") == on(90))) == [
        (on(90), 2, 4, 6)
    ]


def test_rolling_features_average_daily_means_and_sum_daily_distinct_counts(spark):
    first_day_payments = [payment("A", "B", amount, at(0)) for amount in (10, 20, 30)]
    features_df = compute_features(
        make_facts_df(
            spark,
            [
                *first_day_payments,
                payment("A", "B", 100, at(2), payment_currency="crown"),
            ],
        )
    )
    first, second = features_df.orderBy("feature_date").collect()
    assert (first.days_since_last_tx, second.days_since_last_tx) == (None, 2)
    assert (second.tx_amount_avg_7d, second.unique_counterparties_7d) == (60, 2)
    assert (second.cross_currency_ratio_30d, second.counterparty_concentration_30d) == (
        0.25,
        0.5,
    )
    assert (second.amount_max_to_avg_ratio_7d, second.velocity_spike_ratio_7d) == (
        100 / 60,
        30,
    )
    assert (
        build_serving_rows(features_df)
        .orderBy("feature_date")
        .first()
        .days_since_last_tx
        == -1
    )


def test_serving_rows_reject_label_column(spark):
    with pytest.raises(LabelLeakageError):
        build_serving_rows(make_facts_df(spark, []), ["amount", "IS_LAUNDERING"])


def test_incremental_features_handle_gaps_longer_than_largest_window(spark):
    facts_df = make_facts_df(
        spark,
        [
            payment("A", "B", 1, at(0)),
            payment("A", "B", 1, at(200)),
            payment("C", "B", 1, at(200)),
        ],
    )
    assert_same_rows(
        compute_features_since(facts_df, on(200)),
        compute_features(facts_df).filter(col("feature_date") == on(200)),
    )


@pytest.mark.parametrize("seed", range(3))
def test_upserting_affected_features_matches_full_recompute(spark, seed):
    rng = random.Random(seed)
    existing_rows = generate_random_payments(seed, 90, "ABCDEFGHIJKL", range(0, 700, 3))
    updated_rows = [
        row | {"payment_currency": "Ducat", "ingested_at": at(800)}
        for row in rng.sample(existing_rows, 3)
    ]
    batch_rows = updated_rows + generate_random_payments(
        seed + 100, 10, "ABCDEFXY", range(700)
    )
    existing_features_df = compute_features(
        make_facts_df(spark, existing_rows), INTERMEDIATE_COLUMNS
    )
    all_facts_df = make_facts_df(spark, existing_rows + batch_rows)

    affected_rows = collect_rows(
        recompute_affected_features(
            all_facts_df, make_facts_df(spark, batch_rows), existing_features_df
        )
    )
    merged_by_key = {
        row[:2]: row for row in collect_rows(existing_features_df) + affected_rows
    }
    assert_same_rows(
        list(merged_by_key.values()),
        compute_features(all_facts_df, INTERMEDIATE_COLUMNS),
    )
    assert len(affected_rows) < len(merged_by_key) / 2


def test_rolling_specs_support_custom_entity_and_preserve_precision(spark):
    sizes = [1e9 + 0.25, 1e9 + 0.5, 1e9 + 1]
    visits = [
        ("x", on(0), sizes[0]),
        ("x", on(0), sizes[1]),
        ("x", on(1), None),
        ("x", on(2), sizes[2]),
    ]
    visits += [("y", on(0), 0.1)] * 3 + [("y", on(1), 0.1), ("z", on(0), None)]
    specs = [
        RollingSpec("spread", "std", "size", 3),
        RollingSpec("sizes", "distinct", "size", 2),
    ]
    features_df = compute_rolling_features(
        create_arrow_dataframe(spark, visits, "shop string, day date, size double"),
        specs,
        "shop",
        "day",
    )
    assert_same_rows(
        features_df,
        [
            ("x", on(0), statistics.stdev(sizes[:2]), 2),
            ("x", on(1), statistics.stdev(sizes[:2]), 2),
            ("x", on(2), statistics.stdev(sizes), 1),
            ("y", on(0), 0.0, 1),
            ("y", on(1), 0.0, 1),
            ("z", on(0), None, 0),
        ],
    )


def test_rolling_aggregates_support_timestamp_and_string_columns(spark):
    specs = [
        RollingSpec("latest", "max", "event_time", 7),
        RollingSpec("times", "count", "event_time", 7),
        RollingSpec("first", "min", "counterparty_id", 7),
    ]
    features_df = compute_rolling_features(
        make_facts_df(
            spark, [payment("A", "B", 1, at(0.5)), payment("A", "C", 1, at(6.5))]
        ),
        specs,
    )
    assert_same_rows(
        features_df, [("A", on(0), at(0.5), 1, "B"), ("A", on(6), at(6.5), 2, "B")]
    )


def test_rolling_spec_rejects_unknown_aggregate():
    with pytest.raises(ValueError, match="median"):
        RollingSpec("middle", "median", "amount", 7)


def test_point_in_time_join_uses_only_prior_days(spark):
    store_df = create_arrow_dataframe(
        spark,
        [("A", on(1), 10), ("A", on(5), 50)],
        "customer_id string, feature_date date, n int",
    )
    expected = [
        ("A", on(1), None),
        ("A", on(5), 10),
        ("A", on(5), 10),
        ("A", on(900), 50),
        ("a", on(9), None),
    ]
    expected += [(None, on(9), None), ("A", None, None)]
    requests_df = create_arrow_dataframe(
        spark, [row[:2] for row in expected], "who string, day date"
    )
    result_df = with_prior_features(
        requests_df, store_df, col("who"), col("day"), ["n"]
    )
    assert_same_rows(result_df.select("who", "day", "prior.n"), expected)


def test_customer_id_filter_is_safe_from_sql_injection(spark):
    malicious_id = "x' OR '1'='1"
    store_df = build_serving_rows(
        compute_features(
            make_facts_df(
                spark,
                [payment(sender, "B", 5, at(0)) for sender in ("x", malicious_id)],
            )
        )
    )
    assert collect_rows(
        get_behaviour_history(store_df, malicious_id).select(*FEATURE_KEY)
    ) == [(malicious_id, on(0))]


def test_all_quality_checks_are_reported_even_if_some_fail(spark):
    df = create_arrow_dataframe(
        spark,
        [("a", 1), ("a", None), ("a", 3), (None, 4), (None, 5)],
        "id string, size int",
    )
    layers = {"demo": df}
    constraints = {
        "demo": TableConstraints(["id"], not_null=["size"], absent=["size", "other"])
    }
    assert_same_rows(
        run_checks(layers, constraints).drop("layer"),
        [
            ("not_null", "id", 2, False),
            ("not_null", "size", 1, False),
            ("unique", "key", 1, False),
            ("absent", "size", 1, False),
            ("absent", "other", 0, True),
        ],
    )
    with pytest.raises(DataQualityError, match=r"unique\(key\)"):
        assert_checks_pass(layers, constraints)
