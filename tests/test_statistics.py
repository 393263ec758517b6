"""Validate correlations, models and approximate aggregates against NumPy and exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, to_date

from tallyward.operators.features import with_day_labels
from tallyward.operators.models import behaviour, classifier
from tallyward.operators.quality import sketches
from tallyward.operators.quality.correlation import compute_correlation_matrix
from tallyward.operators.quality.feature_quality import (
    CORRELATED_FEATURES,
    evaluate_features,
)
from tallyward.operators.quality.profiling import sample_by_key_hash
from tallyward.operators.rolling import RollingSpec, compute_rolling_features
from tallyward.queries import estimates, features, quality, statistics
from tallyward.queries.common import load_facts, load_silver, load_store, served
from tallyward.schemas import FEATURE_KEY
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.scratch import materialize
from tests.builders import at, make_facts_df, on, payment
from tests.compare import assert_same_rows, collect_rows

CUTOFF = statistics.TRAINING_CUTOFF


@pytest.fixture(scope="module", params=["sample_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def store(spark, data) -> pd.DataFrame:
    return load_store(spark, data).orderBy(*FEATURE_KEY).toPandas()


def test_correlation_matrix_merges_partitions_and_handles_nulls_and_constants(spark):
    noise = np.random.default_rng(0).normal(size=(3, 500))
    pdf = pd.DataFrame(
        {"huge": 1e12 + 1e4 * noise[0], "gappy": noise[0] + noise[1], "flat": 0.1}
    )
    pdf.loc[noise[2] > 0, "gappy"] = None
    pdf["flat_where_present"] = np.where(pdf.gappy.isna(), noise[1], 0.3)
    result = compute_correlation_matrix(
        spark.createDataFrame(pdf).repartition(7), list(pdf)
    ).toPandas()
    matrix = result.pivot(
        index="feature_a", columns="feature_b", values="correlation"
    ).loc[list(pdf), list(pdf)]
    np.testing.assert_allclose(
        matrix, pdf.assign(huge=pdf.huge - 1e12).corr(), atol=1e-9
    )


def test_evaluate_features_applies_each_selection_rule(spark):
    rows = [
        ("A", on(n), n % 2, 7, n, 2 * n + 1, None if n % 3 else n % 4)
        for n in range(24)
    ]
    schema = "customer_id string, feature_date date, a int, b int, c int, d int, e int"
    facts = make_facts_df(
        spark, [payment("A", "B", 1, at(n), is_laundering=n % 2) for n in range(24)]
    )
    labelled = with_day_labels(create_arrow_dataframe(spark, rows, schema), facts)
    report = evaluate_features(labelled, list("abcde")).orderBy("feature")
    expected = ["drop_leakage", "drop_constant", "keep", "drop_redundant", "coalesce"]
    assert [row.decision for row in report.collect()] == expected


def test_principal_components_are_the_leading_eigenvectors(spark, data, store):
    result = statistics.feature_principal_components(spark, data).toPandas()
    loadings = result.pivot(index="feature", columns="component", values="loading")
    variances = result.groupby("component").explained_share.first().to_numpy() * len(
        CORRELATED_FEATURES
    )
    matrix = store[loadings.index].corr().to_numpy()
    np.testing.assert_allclose(
        variances, np.linalg.svd(matrix, compute_uv=False)[:5], atol=1e-8
    )
    np.testing.assert_allclose(
        matrix @ loadings.to_numpy(), loadings * variances, atol=1e-8
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(5), atol=1e-8)
    assert (loadings.sum() >= 0).all()


def mahalanobis(store: pd.DataFrame) -> np.ndarray:
    points = np.log1p(store[list(behaviour.BEHAVIOUR_FEATURES)].to_numpy(float))
    train_mask = (store.feature_date < CUTOFF).to_numpy()
    centred = points[~train_mask] - points[train_mask].mean(axis=0)
    return np.einsum(
        "ij,jk,ik->i",
        centred,
        np.linalg.pinv(np.cov(points[train_mask].T), 1e-12),
        centred,
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data, store):
    result = (
        statistics.customer_day_anomalies(spark, data).orderBy(*FEATURE_KEY).toPandas()
    )
    np.testing.assert_allclose(result.anomaly_score, mahalanobis(store), rtol=1e-8)
    assert (result.is_anomaly == (result.anomaly_score > 22.46)).all()


def test_anomaly_scores_handle_singular_covariance(spark, store):
    singular = store.assign(
        cross_currency_ratio_30d=0.3, velocity_spike_ratio_7d=store.tx_count_30d
    )
    result = (
        behaviour.score_anomalies(spark.createDataFrame(singular), CUTOFF)
        .orderBy(*FEATURE_KEY)
        .toPandas()
    )
    np.testing.assert_allclose(result.anomaly_score, mahalanobis(singular), rtol=1e-8)


def test_customers_are_assigned_to_nearest_centroid(spark, data, store):
    result = (
        statistics.behaviour_segments(spark, data).orderBy("customer_id").toPandas()
    )
    latest = store.groupby("customer_id").tail(1)
    points = np.log1p(latest[list(behaviour.BEHAVIOUR_FEATURES)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = pd.DataFrame(points).groupby(result.segment).mean()

    assert list(result.feature_date) == list(latest.feature_date)
    assert set(result.segment) <= set(range(8))
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(points - centroids.loc[result.segment], axis=1),
        atol=1e-9,
    )
    min_distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert np.mean(result.distance <= min_distances + 1e-9) >= 0.95
    assert (result.distance**2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 900]])
def test_segmentation_is_exact_with_fewer_distinct_points_than_clusters(spark, amounts):
    facts = make_facts_df(
        spark,
        [payment(f"c{n}", "B", amount, at(0)) for n, amount in enumerate(amounts)],
    )
    result = behaviour.segment_customers(served(facts)).toPandas()
    assert (len(result), result.segment.nunique()) == (len(amounts), len(set(amounts)))
    np.testing.assert_allclose(result.distance, 0, atol=1e-9)


def test_classifier_meets_auc_threshold_on_holdout_set(spark, large_data, tmp_path):
    facts = load_facts(spark, large_data)
    result = classifier.train_and_score(
        facts, served(facts), CUTOFF, str(tmp_path / "model")
    )
    scored = result.payments.toPandas()
    assert len(scored) == facts.where(col("feature_date") >= CUTOFF).count()
    assert scored.probability.between(0, 1).all()
    assert Path(tmp_path / "model/metadata").exists()

    labelled = scored[scored.is_laundering.isin([0, 1])]
    positive_ranks = labelled.probability.rank()[labelled.is_laundering == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    )
    assert auc >= 0.8
    assert result.area_under_roc == pytest.approx(auc, abs=0.005)


def test_model_encodes_hundredth_most_frequent_currency(spark, tmp_path):
    currencies = [f"currency {i}" for i in range(100) for _ in range(200 - i)]
    rows = [
        payment(
            f"c{n}",
            "B",
            1,
            at(0),
            payment_currency=currency,
            is_laundering=int(currency == "currency 99"),
        )
        for n, currency in enumerate(currencies)
    ]
    facts = materialize(make_facts_df(spark, rows), "facts")
    inputs = materialize(classifier.build_model_inputs(facts, served(facts)), "inputs")
    classifier.train_model(inputs, str(tmp_path / "model"))
    assert (
        classifier.compute_roc_auc(
            classifier.score_payments(inputs, str(tmp_path / "model"))
        )
        > 0.99
    )


def test_model_selection_validates_on_month_before_cutoff(spark, tmp_path):
    def get_scores(holdout_label: int) -> list[tuple]:
        rows = [
            payment(
                f"c{n}", "B", n % 100 + 1, at(n % 61), is_laundering=int(n % 100 > 80)
            )
            for n in range(1500)
        ]
        facts = make_facts_df(
            spark,
            [
                *rows,
                *(
                    payment("late", "B", amount, at(70), is_laundering=holdout_label)
                    for amount in (5, 95)
                ),
            ],
        )
        configs = [
            classifier.ForestConfig(trees=10, depth=0),
            classifier.ForestConfig(trees=10, depth=2),
        ]
        result = classifier.train_and_score(
            facts,
            served(facts),
            on(62),
            str(tmp_path / f"model {holdout_label}"),
            configs,
        )
        return sorted(collect_rows(result.payments.select("amount", "probability")))

    (_, low_amount_score), (_, high_amount_score) = baseline = get_scores(0)
    assert low_amount_score < high_amount_score and get_scores(1) == baseline


def test_model_inputs_do_not_leak_future_payments(spark, awkward_data):
    facts = load_facts(spark, awkward_data)
    before_cutoff = col("event_time") < lit(at(175, hours=12).isoformat()).cast(
        "timestamp"
    )
    past_facts = facts.where(before_cutoff)
    full_history_inputs = classifier.build_model_inputs(facts, served(facts)).where(
        before_cutoff
    )
    assert_same_rows(
        full_history_inputs,
        classifier.build_model_inputs(past_facts, served(past_facts)),
    )


@pytest.mark.parametrize(
    ("past_label", "probability"), [(1, 1.0), (0, 0.0), (None, 0.0)]
)
def test_classifier_predicts_base_rate_for_single_class_training_data(
    spark, tmp_path, past_label, probability
):
    facts = make_facts_df(
        spark,
        [
            payment("A", "B", 1, at(0), is_laundering=past_label),
            payment("C", "D", 1, at(9)),
        ],
    )
    result = classifier.train_and_score(
        facts, served(facts), on(5), str(tmp_path / "model")
    )
    assert collect_rows(result.payments.select("customer_id", "probability")) == [
        ("C", probability)
    ]
    assert result.area_under_roc is None


def test_sample_is_deterministic_subset_near_expected_size(spark, data, store):
    sample = quality.feature_sample(spark, data, rate=0.2, seed=1)
    keys = sample.select(*FEATURE_KEY).toPandas()
    assert_same_rows(
        sample, [tuple(row) for row in store.merge(keys).astype(object).to_numpy()]
    )
    assert abs(len(keys) - 0.2 * len(store)) <= 4 * (0.16 * len(store)) ** 0.5

    shuffled = spark.createDataFrame(
        store[list(FEATURE_KEY)].sample(frac=1, random_state=0)
    )
    seed1_keys, seed2_keys = (
        set(collect_rows(sample_by_key_hash(shuffled, FEATURE_KEY, 0.2, seed)))
        for seed in (1, 2)
    )
    assert seed1_keys == set(keys.itertuples(index=False)) != seed2_keys


def test_rolling_distinct_estimates_are_exact_at_low_cardinality(spark, data):
    exact = features.rolling_distinct_exact(spark, data)
    assert_same_rows(
        estimates.rolling_distinct_approx(spark, data), exact.select(exact.columns[:5])
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    payments = spark.range(150_000).selectExpr(
        "'busy' AS customer_id",
        "string(id % 100003) AS counterparty_id",
        "timestamp_seconds(id * 6) AS event_time",
    )
    payments_with_date = payments.withColumn("feature_date", to_date("event_time"))
    exact = compute_rolling_features(
        payments_with_date, [RollingSpec("exact", "distinct", "counterparty_id", 7)]
    )
    joined = (
        sketches.estimate_rolling_counterparties(payments)
        .join(exact, list(FEATURE_KEY))
        .toPandas()
    )
    np.testing.assert_allclose(joined.approx_counterparties_7d, joined.exact, rtol=0.03)
    overall = (
        sketches.estimate_active_accounts(payments).where("period = 'ALL'").first()
    )
    assert (overall.approx_customers, overall.approx_pairs) == (
        1,
        pytest.approx(100_003, rel=0.03),
    )

    duplicated = payments.union(payments).repartition(5)
    for estimate in (
        sketches.estimate_rolling_counterparties,
        sketches.estimate_active_accounts,
    ):
        assert_same_rows(estimate(duplicated), estimate(payments))


def test_active_accounts_are_counted_once_per_period(spark, data):
    pairs_by_period = defaultdict(set)
    for day, *pair in collect_rows(
        load_facts(spark, data).select("feature_date", "customer_id", "counterparty_id")
    ):
        for period in f"{day}", f"{day:%Y-%m}", "ALL":
            pairs_by_period[period].add(tuple(pair))
    expected = [
        (period, *(len(set(ids)) for ids in zip(*pairs)), len(pairs))
        for period, pairs in pairs_by_period.items()
    ]
    assert_same_rows(estimates.distinct_accounts_approx(spark, data), expected)


def test_approx_percentiles_are_within_rank_error_bound(spark, data):
    amounts = load_facts(spark, data).toPandas().groupby("receiving_currency").amount
    result = collect_rows(estimates.amount_quantiles_approx(spark, data))
    assert len(result) == 6 * amounts.ngroups
    for currency, percentile, count, amount in result:
        ranks = 1 + np.flatnonzero(np.sort(amounts.get_group(currency)) == amount)
        assert count == len(amounts.get_group(currency))
        assert np.abs(ranks - percentile * count / 100).min() <= 0.001 * count + 1


def test_heavy_hitters_respect_frequency_threshold_and_error_bound(spark, data):
    result = collect_rows(estimates.heavy_accounts_approx(spark, data))
    for side, column in ("sender", "account2"), ("receiver", "account4"):
        exact = Counter(
            account
            for (account,) in collect_rows(
                load_silver(spark, data).select(column).dropna()
            )
        )
        estimated = {
            account: count
            for result_side, account, count in result
            if result_side == side
        }
        assert {
            account
            for account, count in exact.items()
            if count >= 0.005 * exact.total()
        } <= set(estimated)
        for account, count in estimated.items():
            assert exact[account] >= 0.004 * exact.total()
            assert abs(count - exact[account]) <= 0.001 * exact.total()


def test_percentile_rank_error_is_bounded_when_input_exceeds_sketch_resolution(spark):
    count = 500_009
    facts = spark.range(count, numPartitions=7).selectExpr(
        "'Crown' AS receiving_currency", f"double(id * 7919 % {count} + 1) AS amount"
    )
    for _, percentile, size, amount in collect_rows(
        sketches.estimate_amount_percentiles(facts)
    ):
        assert (
            size == count
            and abs(amount - percentile * count / 100) <= 0.001 * count + 1
        )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = """CASE WHEN id % 200 = 0 THEN 'at the share' WHEN id % 256 = 1 THEN 'below the slack'
        WHEN id % 10 = 2 THEN 'tenth' ELSE string(id) END"""
    silver = spark.range(400_000, numPartitions=7).selectExpr(
        f"{sender_expr} AS account2", "string(id) AS account4"
    )
    result = {
        (side, account): count
        for side, account, count in collect_rows(
            sketches.estimate_heavy_hitters(silver)
        )
    }
    assert result == pytest.approx(
        {("sender", "at the share"): 2000, ("sender", "tenth"): 40_000}, abs=400
    )
