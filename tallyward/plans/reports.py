"""Registry of named reports over the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from tallyward.functions.clock import yesterday
from tallyward.operators import facts
from tallyward.operators.features import compute_features, with_day_labels
from tallyward.operators.graph import (
    cases,
    communities,
    components,
    exposure,
    neighbourhoods,
)
from tallyward.operators.models import behaviour
from tallyward.operators.monitoring import case_files, cycles, flows, patterns, risk
from tallyward.operators.quality import (
    audits,
    correlation,
    feature_quality,
    profiling,
    runs,
    score_quality,
    sketches,
)
from tallyward.operators.quality.checks import run_checks
from tallyward.operators.serving import filter_latest_day
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.warehouse import MODEL_LAYERS, Warehouse
from tallyward.schemas import FACT_BUSINESS_COLUMNS, FEATURE_KEY

Report = Callable[[Warehouse], DataFrame]


def _suspicious_customer_history(warehouse: Warehouse) -> DataFrame:
    store = warehouse.store.read()
    return risk.get_behaviour_history(
        store, risk.get_top_suspicious_ids(filter_latest_day(store))
    )


def _labelled_features(warehouse: Warehouse) -> DataFrame:
    return with_day_labels(warehouse.features.read(), warehouse.fact.read())


def _episodes(warehouse: Warehouse) -> DataFrame:
    return risk.find_episodes(risk.score_days(warehouse.store.read()))


def _case_evidence(warehouse: Warehouse) -> DataFrame:
    return case_files.gather_evidence(_episodes(warehouse), warehouse.fact.read())


def _case_files(warehouse: Warehouse) -> DataFrame:
    scores = risk.score_days(warehouse.store.read())
    return case_files.summarise_evidence(
        _episodes(warehouse), _case_evidence(warehouse), scores
    )


# Reports that analysts review after every run. All of them return small results.
DASHBOARD: dict[str, Report] = {
    "top-accounts": lambda w: risk.get_top_suspicious_customers(
        filter_latest_day(w.store.read())
    ),
    "top-account-history": _suspicious_customer_history,
    "alert-summary": lambda w: risk.summarise_alerts(filter_latest_day(w.store.read())),
    "alert-messages": lambda w: risk.format_alert_messages(
        filter_latest_day(w.store.read())
    ),
    "recent-runs": lambda w: runs.summarise_runs(w.store.read()),
    "run-comparison": lambda w: runs.compare_runs(w.store.read()),
    "run-footprint": lambda w: runs.summarise_runs_by_day(w.store.read()),
    "run-delta": lambda w: runs.compare_runs_by_day(w.store.read()),
    "run-top-changes": lambda w: runs.find_largest_changes(w.store.read()),
    "fact-stats": lambda w: profiling.describe_facts(w.fact.read()),
    "store-stats": lambda w: profiling.describe_store(w.store.read()),
    "funnel": lambda w: profiling.funnel(w.read_layers("fact", "features", "store")),
    "columns": lambda w: profiling.list_columns(w.read_layers(*w.layers)),
    "null-rates": lambda w: profiling.null_rates(w.fact.read(), FACT_BUSINESS_COLUMNS),
    "correlation": lambda w: correlation.compute_correlation_matrix(
        w.store.read(), feature_quality.CORRELATED_FEATURES
    ),
}

# Reports on load completeness and consistency across layers.
DATA_QUALITY: dict[str, Report] = {
    "tests": lambda w: run_checks(w.read_layers("silver", *MODEL_LAYERS)),
    "control-totals": lambda w: audits.control_totals(w.read_layers(*w.layers)),
    "quarantine": lambda w: w.bronze_quarantine.read(),
    "bronze-text": lambda w: profiling.profile_text(w.bronze.read()),
    "bronze-times": lambda w: profiling.profile_times(w.bronze.read()),
    "silver-times": lambda w: profiling.profile_times(w.silver.read()),
    "reconciliation": lambda w: audits.reconcile(w.bronze.read(), w.silver.read()),
    "late-arrivals": lambda w: audits.summarise_late_arrivals(w.silver.read()),
    "rejects": lambda w: facts.get_rejected_rows(w.silver.read()),
    "deliveries": lambda w: facts.rank_payment_versions(w.silver.read()),
    "resend-conflicts": lambda w: facts.find_conflicting_versions(w.silver.read()),
    "daily-volume": lambda w: audits.compare_volume_to_baseline(
        w.fact.read(), yesterday()
    ),
    "id-variants": lambda w: audits.id_variants(w.fact.read()),
    "active-accounts": lambda w: sketches.estimate_active_accounts(w.fact.read()),
    "heavy-accounts": lambda w: sketches.estimate_heavy_hitters(w.silver.read()),
    "amount-percentiles": lambda w: sketches.estimate_amount_percentiles(w.fact.read()),
}

# Reports on the reliability of the features and the risk score.
MODEL_QUALITY: dict[str, Report] = {
    "lookback-errors": lambda w: audits.compare_with_rebuild(
        w.features.read(), compute_features(w.fact.read())
    ),
    "freshness": lambda w: runs.freshness(w.store.read()),
    "sample": lambda w: profiling.sample_by_key_hash(w.store.read(), FEATURE_KEY),
    "drift": lambda w: feature_quality.compute_monthly_drift(w.store.read()),
    "feature-selection": lambda w: feature_quality.evaluate_features(
        _labelled_features(w)
    ),
    "information-value": lambda w: feature_quality.information_value(
        _labelled_features(w)
    ),
    "backtest": lambda w: score_quality.backtest(_labelled_features(w)),
    "signal-saturation": lambda w: score_quality.signal_saturation(w.store.read()),
    "level-transitions": lambda w: score_quality.level_transitions(
        risk.score_days(w.store.read())
    ),
}

# Reports that provide leads for investigators.
INVESTIGATIONS: dict[str, Report] = {
    "scores": lambda w: risk.score_days(w.store.read()),
    "alert-breakdown": lambda w: risk.explain_alerts(filter_latest_day(w.store.read())),
    "alert-episodes": _episodes,
    "case-evidence": _case_evidence,
    "case-files": _case_files,
    "segments": lambda w: behaviour.segment_customers(w.store.read()),
    "unusual-days": lambda w: patterns.find_unusual_days(w.fact.read()),
    "structuring": lambda w: patterns.find_structuring(w.fact.read()),
    "reactivations": lambda w: patterns.find_reactivations(w.fact.read()),
    "fans": lambda w: patterns.find_fan_in_fan_out(w.fact.read()),
    "corridors": lambda w: patterns.summarise_corridors(w.fact.read()),
    "standing-orders": lambda w: patterns.find_standing_orders(w.fact.read()),
    "pass-through": lambda w: flows.find_pass_through(w.fact.read()),
    "scatter-gather": lambda w: flows.find_scatter_gather(w.fact.read()),
    "round-trips": lambda w: cycles.find_round_trips(w.fact.read()),
    "networks": lambda w: components.find_networks(w.pairs.read()),
    "communities": lambda w: communities.find_communities(w.fact.read()),
    "neighbourhoods": lambda w: neighbourhoods.compute_neighbourhood_metrics(
        w.fact.read()
    ),
    "exposure": lambda w: exposure.propagate_risk(w.fact.read()),
    "funds-trace": lambda w: exposure.trace_funds(w.fact.read()),
    "cases": lambda w: cases.assemble_cases(
        cases.find_suspicious_payments(w.fact.read())
    ),
}

REPORTS = DASHBOARD | DATA_QUALITY | MODEL_QUALITY | INVESTIGATIONS


def export(
    warehouse: Warehouse, output_dir: str, report_names: Iterable[str] = DASHBOARD
) -> None:
    """Write each report as Parquet to a new ``<output_dir>/<name>`` directory for dashboards and notebooks."""

    def write_report(name: str) -> None:
        REPORTS[name](warehouse).write.parquet(f"{output_dir}/{name}")

    run_concurrently(
        warehouse.spark, *(partial(write_report, name) for name in report_names)
    )
