"""Rule-based risk score, alert level and primary alert reason for customer-day rows in the feature store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit, try_divide, when

from tallyward.functions.numeric import at_least, at_most, round_half_up, total

# Maximum points per signal; the weights sum to 100.
SIGNAL_WEIGHTS = {
    "velocity": 30,
    "cross_currency": 25,
    "outlier": 20,
    "concentration": 15,
    "recent_share": 10,
}

# Ratios at which the velocity and outlier signals saturate.
VELOCITY_CAP = 10.0
OUTLIER_CAP = 8.0

# Ratio thresholds for the monitoring rules that determine an alert's primary reason.
VELOCITY_SPIKE_THRESHOLD = 5
CROSS_CURRENCY_SPIKE_THRESHOLD = 0.25
LARGE_OUTLIER_THRESHOLD = 4
CONCENTRATION_THRESHOLD = 0.15

# Minimum score for each alert level.
CRITICAL_SCORE = 85
HIGH_SCORE = 70
ELEVATED_SCORE = 55


def _cap_strength(strength: Column, missing: float = 0.0) -> Column:
    return least(coalesce(strength, lit(missing)), lit(1.0))


def signal_strengths() -> dict[str, Column]:
    """Return the strength of each signal, from 0 to 1. A null ratio gives 0."""
    return {
        "velocity": _cap_strength(col("velocity_spike_ratio_7d") / VELOCITY_CAP),
        "cross_currency": _cap_strength(col("cross_currency_ratio_30d")),
        "outlier": _cap_strength(col("amount_max_to_avg_ratio_7d") / OUTLIER_CAP),
        "concentration": 1.0
        - _cap_strength(col("counterparty_concentration_30d"), missing=1.0),
        "recent_share": _cap_strength(
            try_divide(col("tx_count_7d") * 90.0, "tx_count_90d")
        ),
    }


def risk_points() -> dict[str, Column]:
    """Return each signal's weighted, unrounded contribution to the risk score."""
    return {
        signal: strength * SIGNAL_WEIGHTS[signal]
        for signal, strength in signal_strengths().items()
    }


def risk_score() -> Column:
    """Return the 0-100 risk score rounded to one decimal, or null if the 90-day window has no payments."""
    return when(
        col("tx_count_90d") != 0, round_half_up(total(risk_points().values()), 1)
    )


def alert_level(score: Column) -> Column:
    """Map a risk score to the severity level shown to analysts."""
    return (
        when(score >= CRITICAL_SCORE, "Critical")
        .when(score >= HIGH_SCORE, "High")
        .when(score >= ELEVATED_SCORE, "Elevated")
        .otherwise("Monitor")
    )


def primary_signal() -> Column:
    """Return the alert reason for the first monitoring rule that the row matches."""
    is_velocity_spike = at_least(
        col("velocity_spike_ratio_7d"), VELOCITY_SPIKE_THRESHOLD
    )
    is_cross_currency_spike = at_least(
        col("cross_currency_ratio_30d"), CROSS_CURRENCY_SPIKE_THRESHOLD
    )
    is_large_outlier = at_least(
        col("amount_max_to_avg_ratio_7d"), LARGE_OUTLIER_THRESHOLD
    )
    is_concentrated = at_most(
        col("counterparty_concentration_30d"), CONCENTRATION_THRESHOLD
    )
    return (
        when(
            is_velocity_spike & is_cross_currency_spike,
            "Velocity spike and cross-currency activity",
        )
        .when(is_large_outlier, "Large transaction versus baseline")
        .when(is_concentrated, "Concentrated counterparty behaviour")
        .otherwise("Monitoring threshold exceeded")
    )
