"""Feature selection metrics and drift monitoring for served features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnull,
    lag,
    least,
    length,
    lit,
    sequence,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
)

from tallyward.functions.numeric import TOLERANCE
from tallyward.operators.features import COMPUTED_FEATURES
from tallyward.operators.quality.correlation import compute_pairwise_moments
from tallyward.operators.serving import SERVED_FEATURES
from tallyward.schemas import LABEL

# Served features checked for redundancy: all except the currency and format counts.
CORRELATED_FEATURES = tuple(
    name
    for name in SERVED_FEATURES
    if not name.startswith(("cross_currency_tx_count", "unique_payment"))
)

DRIFT_FEATURES = (
    "tx_count_7d",
    "unique_counterparties_30d",
    "tx_amount_max_7d",
    "days_since_last_tx",
)

_DRIFT_BINS = 31

# Information value also bins ratio features, so its bins start far below 1.
_EVIDENCE_BINS = 41
_MIN_BIN_WIDTH = 2**-10

# Additive smoothing for bin counts, so that no bin has a share of 0.
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class SelectionThresholds:
    """Thresholds for flagging a feature as leaking the label, constant, redundant or needing a default value."""

    label_correlation: float = 0.95
    deviation: float = 1e-9
    feature_correlation: float = 0.95
    null_rate: float = 0.3


def evaluate_features(
    labelled: DataFrame,
    columns: Sequence[str] = COMPUTED_FEATURES,
    thresholds: SelectionThresholds = SelectionThresholds(),
) -> DataFrame:
    """Return one row per feature with a selection decision and its supporting statistics.

    Of two redundant features, the one whose name sorts last is marked to be dropped.
    ``labelled`` holds the features and each day's label. Unlabelled days are treated as clean.
    """
    moments = compute_pairwise_moments(labelled.fillna({LABEL: 0}), [*columns, LABEL])
    # The label has no nulls after fillna, so the largest pairwise count is the total row count.
    moments = moments.selectExpr("*", "max(n) OVER () AS total")
    feature_stats = (
        moments.filter(col("feature_a") != LABEL)
        .groupBy(col("feature_a").alias("feature"))
        .agg(
            expr(
                "max(try_divide(total - n, total)) FILTER (WHERE feature_b = feature_a) AS null_rate"
            ),
            expr(
                "max(sqrt(covariance)) FILTER (WHERE feature_b = feature_a) AS std_dev"
            ),
            expr(
                f"max(abs(correlation)) FILTER (WHERE nullif(feature_b, '{LABEL}') < feature_a) AS max_abs_corr"
            ),
            expr(
                f"max(correlation) FILTER (WHERE feature_b = '{LABEL}') AS label_corr"
            ),
        )
    )
    decision = (
        when(F.abs("label_corr") >= thresholds.label_correlation, "drop_leakage")
        .when(
            isnull("std_dev") | (col("std_dev") < thresholds.deviation), "drop_constant"
        )
        .when(col("max_abs_corr") >= thresholds.feature_correlation, "drop_redundant")
        .when(col("null_rate") > thresholds.null_rate, "coalesce")
        .otherwise("keep")
    )
    return feature_stats.withColumn("decision", decision)


def _log2_bin(value: Column, num_bins: int) -> Column:
    """Return the log2 bin index. Bin 0 holds values below 1, bin edges then double, and the last bin is unbounded.

    Uses the bit length because, unlike a floating-point logarithm, it is exact at bin edges.
    """
    return (
        when(value < 1, 0)
        .otherwise(least(length(F.bin(floor(value))), lit(num_bins - 1)))
        .alias("bin")
    )


def information_value(
    labelled: DataFrame, columns: Sequence[str] = COMPUTED_FEATURES
) -> DataFrame:
    """Compute each feature's information value (IV) for separating laundering days from clean days.

    As a rule of thumb, an IV below 0.02 is not predictive and one above 0.3 is strong. Null features count as 0.
    """
    values = (
        labelled.filter(col(LABEL).isNotNull())
        .fillna(0)
        .unpivot(LABEL, list(columns), "feature", "value")
    )
    # Many ratios are mathematically exactly 1, a bin edge. The tolerance stops rounding error from changing their bin.
    bins = values.groupBy(
        "feature",
        _log2_bin((col("value") + TOLERANCE) / _MIN_BIN_WIDTH, _EVIDENCE_BINS),
    ).agg(
        (F.sum(LABEL) + _PSEUDO_COUNT).alias("laundering"),
        (F.sum(1 - col(LABEL)) + _PSEUDO_COUNT).alias("clean"),
    )
    window = Window.partitionBy("feature")
    shares = bins.withColumns(
        {
            label: col(label) / F.sum(label).over(window)
            for label in ("laundering", "clean")
        }
    )
    return shares.groupBy("feature").agg(
        count("*").alias("bins"),
        expr("sum((laundering - clean) * ln(laundering / clean)) AS information_value"),
    )


def compute_monthly_drift(
    store: DataFrame, columns: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) for each feature."""
    values = store.select(
        trunc("feature_date", "month").alias("month_start"), *columns
    ).unpivot("month_start", list(columns), "feature", "value")
    monthly_histograms = (
        values.filter("value IS NOT NULL")
        .groupBy("feature", "month_start", _log2_bin(col("value"), _DRIFT_BINS))
        .count()
        .groupBy("feature", "month_start")
        .agg(
            F.sum("count").alias("row_count"),
            expr("map_from_entries(collect_list((bin, count))) AS histogram"),
        )
    )
    shares = transform(
        sequence(lit(0), lit(_DRIFT_BINS - 1)),
        lambda bin_index: (
            coalesce(try_element_at("histogram", bin_index), lit(0)) + _PSEUDO_COUNT
        )
        / (col("row_count") + _PSEUDO_COUNT * _DRIFT_BINS),
    )
    previous = lag(struct("month_start", "shares")).over(
        Window.partitionBy("feature").orderBy("month_start")
    )
    terms = "zip_with(shares, previous.shares, (p, q) -> (p - q) * ln(p / q))"
    return (
        monthly_histograms.withColumn("shares", shares)
        .withColumn("previous", previous)
        .filter("add_months(previous.month_start, 1) = month_start")
        .selectExpr(
            "feature",
            "month_start",
            "row_count",
            f"aggregate({terms}, 0D, (psi, term) -> psi + term) AS psi",
        )
    )
