"""Risk score evaluation: precision and recall, signal saturation and stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, lead, when

from tallyward.functions import scoring
from tallyward.functions.numeric import at_least, at_most
from tallyward.functions.windows import entity_day_window
from tallyward.schemas import FEATURE_KEY, LABEL


def backtest(labelled: DataFrame, step: int = 5) -> DataFrame:
    """Compute alert precision and recall at each threshold from 0 to 100, using only labelled feature rows."""
    histogram = (
        labelled.filter(col(LABEL).isNotNull())
        .groupBy(floor(scoring.risk_score()).alias("points"))
        .agg(F.sum(LABEL).alias("positives"), F.sum(1 - col(LABEL)).alias("negatives"))
    )
    # A zero-count bin ensures every threshold appears even if no rows are labelled.
    empty_bin = labelled.sparkSession.range(1).selectExpr(
        "id AS points", "id AS positives", "id AS negatives"
    )
    return (
        histogram.unionByName(empty_bin)
        .selectExpr("*", f"explode(sequence(0, 100, {step:d})) AS threshold")
        .groupBy("threshold")
        .agg(
            expr("sum(IF(points >= threshold, positives, 0)) AS true_alerts"),
            expr("sum(IF(points >= threshold, negatives, 0)) AS false_alerts"),
            expr("sum(IF(points >= threshold, 0, positives)) AS missed"),
        )
        .selectExpr(
            "*",
            "try_divide(true_alerts, true_alerts + false_alerts) AS alert_precision",
            "try_divide(true_alerts, true_alerts + missed) AS alert_recall",
        )
    )


def signal_saturation(store: DataFrame) -> DataFrame:
    """Compute each signal's mean strength and the fractions of customer-days on which it is zero or at its cap.

    A signal that is almost always zero or capped shifts all scores equally and does not distinguish customers.
    """
    strengths = [
        strength.alias(signal)
        for signal, strength in scoring.signal_strengths().items()
    ]
    strength = col("strength")
    return (
        store.unpivot([], strengths, "signal", "strength")
        .groupBy("signal")
        .agg(
            avg(strength).alias("mean_strength"),
            avg(at_most(strength, 0).cast("int")).alias("silent_share"),
            avg(at_least(strength, 1).cast("int")).alias("capped_share"),
        )
    )


def level_transitions(scores: DataFrame) -> DataFrame:
    """Compute alert level transition counts and rates between each customer's consecutive active days."""
    next_level = lead("alert_level").over(entity_day_window())
    return (
        scores.select(
            col("alert_level").alias("from_level"), next_level.alias("to_level")
        )
        .filter("to_level IS NOT NULL")
        .groupBy("from_level", "to_level")
        .agg(count("*").alias("transitions"))
        .withColumn(
            "share",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_level")),
        )
    )


def find_restated_alerts(
    earlier: DataFrame, current: DataFrame, threshold: float = scoring.HIGH_SCORE
) -> DataFrame:
    """Return the customer-days that alert in only one of two scoring runs over the same dates, with both scores."""
    before = earlier.select(*FEATURE_KEY, col("risk_score").alias("earlier_score"))
    after = current.select(*FEATURE_KEY, col("risk_score").alias("current_score"))
    was_alert, is_alert = (
        (col(name) >= threshold).eqNullSafe(True)
        for name in ("earlier_score", "current_score")
    )
    return (
        before.join(after, list(FEATURE_KEY), "full")
        .filter(was_alert != is_alert)
        .withColumn("change", when(is_alert, "raised").otherwise("withdrawn"))
    )
