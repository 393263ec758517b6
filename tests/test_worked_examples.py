"""Test reports against hand-calculated results on synthetic payments, covering both sides of each threshold."""

from __future__ import annotations

import math
import statistics

from pyspark.sql.functions import median

from tallyward.operators import currencies
from tallyward.operators.graph.exposure import propagate_risk
from tallyward.operators.graph.neighbourhoods import compute_neighbourhood_metrics
from tallyward.operators.monitoring import case_files, patterns, register, risk
from tallyward.operators.quality import audits, feature_quality, runs, score_quality
from tallyward.operators.quality.hindsight import replay_lookups
from tallyward.operators.rolling import compute_new_counterparty_features
from tallyward.queries.risk import alert_restatements
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.scratch import ScratchSpace
from tests.awkward import write_extracts
from tests.builders import at, make_facts_df, on, payment, make_silver_df
from tests.compare import assert_same_rows

SIGNALS_SCHEMA = """customer_id string, feature_date date, velocity_spike_ratio_7d double, cross_currency_ratio_30d double,
    amount_max_to_avg_ratio_7d double, counterparty_concentration_30d double, tx_count_7d long, tx_count_90d long"""
SCORES_SCHEMA = (
    "customer_id string, feature_date date, risk_score double, primary_signal string"
)
ACCOUNTS_SCHEMA = "account_id string, entity_id long"

# Signal values that produce risk scores of 70 (30 + 25 + 5 + 0 + 10), 69.9 and 0, respectively.
AT_70 = (12.0, 1.0, 2.0, 1.0, 1, 90)
UNDER_70 = (10.0, 0.996, 2.0, 1.0, 1, 1)
CALM = (0.0, 0.0, 0.0, 1.0, 0, 5)


def test_explain_alerts_breaks_down_scores_at_or_above_70(spark):
    features_df = create_arrow_dataframe(
        spark,
        [
            ("A", on(0), *AT_70),
            ("B", on(0), *UNDER_70),
            ("C", on(0), 5.0, 0.8, 9.0, 0.0, 1, 180),
        ],
        SIGNALS_SCHEMA,
    )
    expected = [
        ("A", on(0), 70.0, 30.0, 25.0, 5.0, 0.0, 10.0),
        ("C", on(0), 75.0, 15.0, 20.0, 20.0, 15.0, 5.0),
    ]
    assert_same_rows(risk.explain_alerts(features_df), expected)


def test_signal_is_saturated_at_or_above_cap_and_inactive_only_at_zero(spark):
    features_df = create_arrow_dataframe(
        spark,
        [
            ("A", on(day), *signals)
            for day, signals in enumerate([AT_70, UNDER_70, CALM, CALM])
        ],
        SIGNALS_SCHEMA,
    )
    expected = [
        ("velocity", 0.5, 0.5, 0.5),
        ("cross_currency", 0.499, 0.5, 0.25),
        ("outlier", 0.125, 0.5, 0.0),
    ]
    expected += [("concentration", 0.0, 1.0, 0.0), ("recent_share", 0.5, 0.5, 0.5)]
    assert_same_rows(score_quality.signal_saturation(features_df), expected)


def test_backtest_uses_inclusive_threshold_and_skips_unlabelled_days(spark):
    labelled_signals = [(AT_70, 1), (AT_70, 0), (UNDER_70, 1), (CALM, 0), (AT_70, None)]
    actual_df = score_quality.backtest(
        create_arrow_dataframe(
            spark,
            [("A", on(0), *s, label) for s, label in labelled_signals],
            f"{SIGNALS_SCHEMA}, is_laundering long",
        )
    )
    expected = [
        (0, 2, 2, 0, 0.5, 1.0),
        *((threshold, 2, 1, 0, 2 / 3, 1.0) for threshold in range(5, 70, 5)),
        (70, 1, 1, 1, 0.5, 0.5),
    ]
    assert_same_rows(
        actual_df,
        [
            *expected,
            *((threshold, 0, 0, 2, None, 0.0) for threshold in range(75, 101, 5)),
        ],
    )


def test_holder_risk_uses_latest_score_per_account(spark):
    daily_signals = [
        ("B", 0, AT_70),
        ("A", 0, CALM),
        ("A", 1, AT_70),
        ("C", 0, AT_70),
        ("C", 1, UNDER_70),
        ("unlisted", 0, AT_70),
    ]
    features_df = create_arrow_dataframe(
        spark,
        [(account, on(day), *signals) for account, day, signals in daily_signals],
        SIGNALS_SCHEMA,
    )
    account_rows = [
        ("A", 1),
        ("A", 1),
        ("B", 1),
        ("C", 1),
        ("idle", 1),
        ("C", 2),
        ("idle", 3),
        ("A", None),
        (None, 4),
    ]
    expected = [
        (1, 4, 3, 2, 70.0, "A"),
        (2, 1, 1, 0, 69.9, "C"),
        (3, 1, 0, 0, None, None),
    ]
    assert_same_rows(
        risk.aggregate_holder_risk(
            features_df, create_arrow_dataframe(spark, account_rows, ACCOUNTS_SCHEMA)
        ),
        expected,
    )


def test_episodes_split_on_gap_over_seven_days_or_score_below_threshold(spark):
    daily_scores = [(0, 70.0), (7, 90.0), (8, 90.0), (16, 71.0), (17, 69.9), (18, 72.0)]
    actual_df = risk.find_episodes(
        create_arrow_dataframe(
            spark,
            [("A", on(day), score, f"day {day}") for day, score in daily_scores],
            SCORES_SCHEMA,
        )
    )
    expected = [(0, 8, 3, 90.0, 7), (16, 16, 1, 71.0, 16), (18, 18, 1, 72.0, 18)]
    assert_same_rows(
        actual_df,
        [
            ("A", on(start), on(end), count, peak, on(day), f"day {day}")
            for start, end, count, peak, day in expected
        ],
    )


def test_level_transitions_are_per_customer_and_ignore_date_gaps(spark):
    levels = [
        ("A", 0, "High"),
        ("A", 1, "High"),
        ("A", 400, "Monitor"),
        ("B", 2, "High"),
        ("B", 3, "Monitor"),
        ("C", 4, "Critical"),
    ]
    scores_df = create_arrow_dataframe(
        spark,
        [(customer_id, on(day), level) for customer_id, day, level in levels],
        "customer_id string, feature_date date, alert_level string",
    )
    assert_same_rows(
        score_quality.level_transitions(scores_df),
        [("High", "High", 1, 1 / 3), ("High", "Monitor", 2, 2 / 3)],
    )


def test_only_late_and_corrected_payments_restate_alerts(spark, sample_data, tmp_path):
    def make_payment_pair(
        sender: str, day: int, ingestion_day: int, currency: str
    ) -> list[dict]:
        """Build two payments that together score 30 + 2.73 + 7.5 + 10 points, plus 25 if cross-currency."""
        return [
            payment(
                sender,
                "B",
                amount,
                at(day),
                payment_currency=currency,
                ingested_at=at(ingestion_day, hours=2),
            )
            for amount in (5, 6)
        ]

    rows = (
        make_payment_pair("steady", 8, 9, "Mark")
        + make_payment_pair("on time", 9, 10, "Mark")
        + make_payment_pair("late", 8, 10, "Mark")
    )
    rows += make_payment_pair("corrected", 7, 8, "Mark") + make_payment_pair(
        "corrected", 7, 11, "Crown"
    )
    actual_df = alert_restatements(
        spark,
        write_extracts(tmp_path, sample_data, {"silver_transactions": rows}),
        since=at(10),
    )
    assert_same_rows(
        actual_df,
        [
            ("late", on(8), None, 75.2, "raised"),
            ("corrected", on(7), 75.2, 50.2, "withdrawn"),
        ],
    )


def test_volume_check_flags_missing_last_day_as_low_and_leaves_first_week_unclassified(
    spark,
):
    counts = [6] * 7 + [4, 3, 9, 10, 0, 6]
    facts_df = make_facts_df(
        spark,
        [
            payment("A", "B", 1 + n, at(day))
            for day, count in enumerate(counts)
            for n in range(count)
        ],
    )
    counts_and_statuses = zip(
        [*counts[7:], 0], ["normal", "low", "normal", "high", "low", "normal", "low"]
    )
    expected = [(on(day), 6, None, None) for day in range(7)]
    expected += [
        (on(7 + day), count, 6.0, status)
        for day, (count, status) in enumerate(counts_and_statuses)
    ]
    assert_same_rows(
        audits.compare_volume_to_baseline(facts_df, expected_until=on(13)), expected
    )


def test_information_value_is_zero_unless_bin_edge_separates_labels(spark):
    rows = [(1.0, 1.0, 1)] * 2 + [(0.999, 1.999, 0)] * 2 + [(50.0, 50.0, None)]
    labelled_df = create_arrow_dataframe(
        spark, rows, "parted double, together double, is_laundering long"
    )
    expected = [("parted", 2, 2 * (5 / 6 - 1 / 6) * math.log(5)), ("together", 1, 0.0)]
    assert_same_rows(
        feature_quality.information_value(labelled_df, ["parted", "together"]), expected
    )


def test_monthly_drift_requires_previous_month_and_bin_change(spark):
    features_df = create_arrow_dataframe(
        spark,
        [(on(30), 2.0), (on(31), 3.99), (on(60), 4.0), (on(121), 9.0)],
        "feature_date date, x double",
    )
    assert_same_rows(
        feature_quality.compute_monthly_drift(features_df, ["x"]),
        [("x", on(31), 1, 0.0), ("x", on(60), 1, 2 / 16.5 * math.log(3))],
    )


def test_freshness_counts_distinct_runs_per_day(spark):
    rows = [
        (on(0), at(1)),
        (on(0), at(1)),
        (on(0), at(1, microseconds=1)),
        (on(1), at(5)),
    ]
    actual_df = runs.freshness(
        create_arrow_dataframe(
            spark, rows, "feature_date date, feature_created_at timestamp"
        )
    )
    assert_same_rows(
        actual_df,
        [(on(0), 3, 2, at(1), at(1, microseconds=1)), (on(1), 1, 1, at(5), at(5))],
    )


def test_standing_order_requires_four_dates_and_is_regular_within_three_day_tolerance(
    spark,
):
    days_by_amount = {
        10: [0, 28, 59, 89, 89.5],
        20: [0, 28, 60, 90],
        30: [0, 30, 60, 60.5],
        30.01: [90],
    }
    facts_df = make_facts_df(
        spark,
        [
            payment("A", "B", amount, at(day))
            for amount, days in days_by_amount.items()
            for day in days
        ],
    )
    expected = [
        ("A", "B", 10.0, 4, on(0), on(89), 28, 31, True),
        ("A", "B", 20.0, 4, on(0), on(90), 28, 32, False),
    ]
    assert_same_rows(patterns.find_standing_orders(facts_df), expected)


def test_finds_own_account_transfers_and_unknown_holders(spark):
    accounts_df = create_arrow_dataframe(
        spark,
        [
            ("A", 1),
            ("A", 1),
            ("B", 1),
            ("B", 2),
            ("C", 2),
            ("C", None),
            ("orphan", None),
        ],
        ACCOUNTS_SCHEMA,
    )
    payments = [
        payment(sender, receiver, amount, at(0))
        for amount, (sender, receiver) in enumerate(
            ("AB", "BA", "AA", "AC", "BC"), start=1
        )
    ]
    payments += [
        payment("A", "B", 6, at(6), is_laundering=1),
        payment("orphan", "orphan", 7, at(7), is_laundering=None),
    ]
    facts_df = make_facts_df(
        spark, [*payments, payment("A", "stranger", 8, at(8), is_laundering=1)]
    )
    assert_same_rows(
        register.find_own_account_transfers(facts_df, accounts_df),
        [(1, 2, 3, 9.0, 1), (2, 1, 1, 5.0, 0)],
    )
    expected_unknown = [
        ("orphan", 1, 1, at(7), False, "no_holder"),
        ("stranger", 0, 1, at(8), True, "not_registered"),
    ]
    assert_same_rows(
        register.find_unknown_holders(facts_df, accounts_df), expected_unknown
    )


def test_counterparty_is_new_on_first_day_and_counted_in_30_day_window(spark):
    transfers = [("B", 10, 0), ("B", 30, 0.5), ("B", 40, 29), ("C", 10, 30)]
    actual_df = compute_new_counterparty_features(
        make_facts_df(
            spark,
            [
                payment("A", receiver, amount, at(day))
                for receiver, amount, day in transfers
            ],
        )
    )
    assert_same_rows(
        actual_df,
        [("A", on(0), 1, 1, 1.0), ("A", on(29), 0, 1, 0.5), ("A", on(30), 1, 1, 0.2)],
    )


def test_canonical_id_is_most_frequent_variant_with_lexicographic_tiebreak(spark):
    pairs = [("ab", "AB"), ("ab", "ab\t"), ("X", "x"), ("a b", "Y")]
    actual_df = audits.id_variants(
        make_facts_df(
            spark, [payment(sender, receiver, 1, at(0)) for sender, receiver in pairs]
        )
    )
    assert_same_rows(
        actual_df, [("AB", 1, "ab", 2), ("ab\t", 1, "ab", 2), ("x", 1, "X", 1)]
    )


def test_fan_in_fan_out_requires_eight_counterparties_between_monday_and_sunday(spark):
    payments = [payment("A", f"r{n}", 1, at(7)) for n in range(7)] + [
        payment("A", "r7", 1, at(14, microseconds=-1))
    ]
    payments += [
        payment("A", "r0", 2, at(8)),
        payment("A", "r0", 5, at(7, microseconds=-1)),
        payment("r1", "A", 5, at(0)),
    ]
    payments += [payment(f"s{n}", "Z", 1, at(7)) for n in range(7)] + [
        payment("Z", "Z", 1, at(7)),
        payment("s7", "Z", 1, at(14)),
    ]
    assert_same_rows(
        patterns.find_fan_in_fan_out(make_facts_df(spark, payments)),
        [("A", on(7), "out", 8, 7, 9, 10.0)],
    )


def test_structuring_requires_three_payments_just_below_threshold_within_seven_days(
    spark,
):
    transfers = [
        ("B", 9_000, 0),
        ("B", 9_999.5, 3),
        ("C", 8_999.99, 4),
        ("C", 10_000, 5),
        ("A", 9_500, 6),
        ("D", 9_500, 10),
    ]
    actual_df = patterns.find_structuring(
        make_facts_df(
            spark,
            [
                payment("A", receiver, amount, at(day))
                for receiver, amount, day in transfers
            ],
        )
    )
    assert_same_rows(actual_df, [("A", on(6), 3, 28_499.5, 2)])


def test_unusual_day_requires_five_varying_baseline_days_within_90_and_z_score_above_three(
    spark,
):
    baseline_amounts = [8, 8, 10, 12, 12]
    assert statistics.stdev(baseline_amounts) == 2
    cases = {
        "flagged": (baseline_amounts, 16.5, 90),
        "at three": (baseline_amounts, 15.99, 90),
        "four days": (baseline_amounts, 99, 91),
        "flat": ([10] * 4 + [10.02], 99, 90),
    }
    payments = [
        payment(sender, "B", amount, at(day))
        for sender, (baseline, *_) in cases.items()
        for day, amount in enumerate(baseline)
    ]
    payments += [
        payment(sender, "B", amount, at(day))
        for sender, (_, amount, day) in cases.items()
    ]
    assert_same_rows(
        patterns.find_unusual_days(make_facts_df(spark, payments)),
        [("flagged", on(90), 16.5, 5, 10.0, 2.0, 3.25)],
    )


def test_reactivation_requires_90_day_gap_in_outgoing_payments(spark):
    payments = [
        payment("A", "B", amount, at(day))
        for amount, day in [(1, 0), (2, 90), (4, 96), (8, 97), (16, 186)]
    ]
    actual_df = patterns.find_reactivations(
        make_facts_df(spark, [*payments, payment("B", "A", 1, at(45))])
    )
    assert_same_rows(actual_df, [("A", on(90), 90, 2, 6.0)])


def test_risk_propagates_by_payment_count_and_returns_to_seeds_from_dangling_nodes(
    spark,
):
    payments = [
        payment("S", "A", amount, at(0), is_laundering=int(amount == 1))
        for amount in (1, 2, 3)
    ]
    payments += [
        payment(sender, receiver, 1, at(0))
        for sender, receiver in ("SB", "SS", "AC", "XS")
    ]
    # Scores after the first iteration: S = 0.15, A = 0.6375, B = 0.2125.
    expected = [
        ("S", True, 0.15 * 0.7875 + 0.2125),
        ("A", False, 0.095625),
        ("B", False, 0.031875),
        ("C", False, 0.541875),
    ]
    assert_same_rows(
        propagate_risk(make_facts_df(spark, payments), steps=2),
        [*expected, ("X", False, 0.0)],
    )


def test_triangles_are_counted_per_month_ignoring_edge_direction(spark):
    payments = [
        payment(sender, receiver, 1, at(30))
        for sender, receiver in ("AB", "BA", "BC", "AC", "DA", "AA")
    ] + [payment("D", "B", 1, at(31))]
    expected = [
        ("A", on(0), 2, 2, 3, 1, 1, 1 / 3),
        ("B", on(0), 2, 1, 2, 1, 1, 1.0),
        ("C", on(0), 0, 2, 2, 0, 1, 1.0),
    ]
    expected += [
        ("D", on(0), 1, 0, 1, 0, 0, None),
        ("D", on(31), 1, 0, 1, 0, 0, None),
        ("B", on(31), 0, 1, 1, 0, 0, None),
    ]
    assert_same_rows(
        compute_neighbourhood_metrics(make_facts_df(spark, payments)), expected
    )


def test_case_file_covers_90_day_window_up_to_episode_end(spark):
    daily_scores = [
        ("A", 100, 80.0),
        ("B", 11, 70.0),
        ("C", 10, 99.0),
        ("C", 101, 99.0),
        ("D", 50, 69.9),
    ]
    scores_df = create_arrow_dataframe(
        spark,
        [(customer_id, on(day), score, "") for customer_id, day, score in daily_scores],
        SCORES_SCHEMA,
    )
    episodes_df = risk.find_episodes(scores_df).filter("customer_id = 'A'")
    transfers = [
        ("A", "C", 1, 11),
        ("A", "B", 2, 100),
        ("A", "A", 4, 50),
        ("D", "A", 8, 50),
        ("A", "C", 16, 10),
        ("C", "A", 32, 101),
    ]
    evidence_df = case_files.gather_evidence(
        episodes_df,
        make_facts_df(
            spark,
            [
                payment(sender, receiver, amount, at(day))
                for sender, receiver, amount, day in transfers
            ],
        ),
    )
    assert_same_rows(evidence_df.select("amount"), [(1.0,), (2.0,), (4.0,), (8.0,)])
    expected = [("A", on(100), on(100), 80.0, 3, 7.0, 2, 12.0, "B", "D", 3, 1)]
    assert_same_rows(
        case_files.summarise_evidence(episodes_df, evidence_df, scores_df), expected
    )


def test_daily_rate_is_median_of_non_conflicting_quotes_and_is_forward_filled(spark):
    def make_mark_payment(amount: float, day: int, **overrides) -> dict:
        return payment(
            "A", "B", amount, at(day), receiving_currency="Mark", **overrides
        )

    rows = [
        make_mark_payment(1, 1, amount_paid=2.0),
        payment("A", "B", 8, at(1), payment_currency="Mark", amount_paid=2.0),
    ]
    rows += [
        make_mark_payment(5, 1, amount_paid=500.0),
        make_mark_payment(5, 1, amount_paid=None),
        make_mark_payment(6, 0, amount_paid=0.0),
        make_mark_payment(7, 300, payment_currency="Mark"),
    ]
    rates_df = currencies.daily_rates(make_silver_df(spark, rows), "Crown")
    assert_same_rows(rates_df, [("Mark", on(1), 3.0)])
    converted_df = currencies.in_base_currency(
        make_facts_df(spark, rows), rates_df, "Crown"
    ).select("amount", "rate_date", "base_amount")
    assert_same_rows(
        converted_df,
        [
            (1.0, on(1), 3.0),
            (8.0, on(1), 8.0),
            (5.0, on(1), 15.0),
            (6.0, None, None),
            (7.0, on(1), 21.0),
        ],
    )


def test_medians_are_exact_when_input_far_exceeds_sketch_size(spark):
    values_df = spark.range(50_001).selectExpr(
        "id % 4 AS kind", "double(pmod(xxhash64(id), IF(id % 4 = 3, 3, 1e9))) AS value"
    )
    with ScratchSpace(spark, "medians") as scratch:
        assert_same_rows(
            currencies.exact_medians(values_df, ["kind"], scratch, accuracy=50),
            values_df.groupBy("kind").agg(median("value")),
        )


def test_replay_lookups_uses_versions_ingested_at_or_before_request_time(spark):
    original_payment = payment("A", "B", 5, at(0), ingested_at=at(1, hours=2))
    rows = [
        original_payment,
        original_payment | {"payment_currency": "Mark", "ingested_at": at(3)},
        payment("A", "B", 6, at(0), ingested_at=at(5), payment_currency="Mark"),
    ]
    request_times = [
        at(0, hours=23),
        at(1, hours=2, microseconds=-1),
        at(1, hours=2),
        at(3),
        at(400),
        None,
    ]
    requests_df = create_arrow_dataframe(
        spark,
        [(n, "A", requested_at) for n, requested_at in enumerate(request_times)],
        "request_id long, customer_id string, requested_at timestamp",
    )
    null_result = (None,) * 4
    final_result = (on(0), 2, 11.0, 75.2)
    served_results = [
        null_result,
        null_result,
        (on(0), 1, 5.0, 42.5),
        (on(0), 1, 5.0, 67.5),
        final_result,
        null_result,
    ]
    rebuilt_results = [
        null_result,
        final_result,
        final_result,
        final_result,
        final_result,
        null_result,
    ]
    expected = [
        (n, *served, *rebuilt, served != rebuilt)
        for n, (served, rebuilt) in enumerate(zip(served_results, rebuilt_results))
    ]
    assert_same_rows(replay_lookups(requests_df, make_silver_df(spark, rows)), expected)
