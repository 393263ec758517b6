"""Train a laundering classifier on historical labelled payments and score later payments."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, when

from tallyward.operators.asof import with_prior_features, with_sender_features
from tallyward.schemas import CATEGORY_COLUMNS, FEATURE_KEY, LABEL, PAYMENT_KEY
from tallyward.sources.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)

# Sender and receiver features, as of each account's last active day before the payment.
ACCOUNT_FEATURES = (
    "days_since_last_tx",
    "tx_count_7d",
    "tx_count_90d",
    "tx_amount_avg_30d",
    "tx_amount_avg_90d",
    "cross_currency_ratio_90d",
    "counterparty_concentration_30d",
    "amount_max_to_avg_ratio_7d",
    "velocity_spike_ratio_7d",
)

# Number of hash buckets for formats and currencies. Hashing bounds the model size without dropping any value.
_CATEGORY_CODES = 2**16
# Target encoding smoothing: the pseudo-count that shrinks each code's laundering rate towards the global rate.
_PRIOR_PAYMENTS = 50.0

# Sentinel below every real value, so a tree can split off accounts with no history.
_NO_HISTORY = -2

# At this many payments per task, the overhead of building and shuffling per-node histograms is small.
_PAYMENTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. ``sample_share`` is each tree's bootstrap fraction of the labelled payments."""

    trees: int = 24
    depth: int = 8
    sample_share: float = 1.0


# Candidate configs, validated on the month before the cutoff. The first is the fallback if that is inconclusive.
FOREST_CONFIGS = (ForestConfig(depth=8), ForestConfig(depth=6))


@dataclass(frozen=True)
class ScoringResult:
    """Scored payments and the ROC AUC over the labelled ones (``None`` if undefined)."""

    payments: DataFrame
    area_under_roc: float | None


def build_model_inputs(facts: DataFrame, feature_store: DataFrame) -> DataFrame:
    """Build hashed ``code_*`` and numeric ``input_*`` columns per payment, using history from strictly earlier days."""
    enriched = with_sender_features(facts, feature_store, ACCOUNT_FEATURES, "sender")
    receiver = col("counterparty_id")
    day = col("feature_date")
    enriched = with_prior_features(
        enriched, feature_store, receiver, day, ACCOUNT_FEATURES, "receiver"
    )
    input_exprs = {
        "amount": "amount",
        "cross_currency": "int(payment_currency != receiving_currency)",
    }
    for side in ("sender", "receiver"):
        input_exprs.update(
            {f"{side}_{name}": f"{side}.{name}" for name in ACCOUNT_FEATURES}
        )
        input_exprs[f"{side}_idle_days"] = (
            f"datediff(feature_date, {side}.features_as_of)"
        )
        input_exprs[f"{side}_amount_ratio"] = (
            f"try_divide(amount, {side}.tx_amount_avg_90d)"
        )
    return enriched.select(
        *PAYMENT_KEY,
        "feature_date",
        LABEL,
        *(
            expr(f"double(pmod(xxhash64({name}), {_CATEGORY_CODES})) AS code_{name}")
            for name in CATEGORY_COLUMNS
        ),
        *(
            expr(f"double(coalesce({sql}, {_NO_HISTORY})) AS input_{name}")
            for name, sql in input_exprs.items()
        ),
    )


def train_model(
    inputs: DataFrame,
    model_path: str,
    config: ForestConfig = ForestConfig(),
    seed: int = 0,
) -> None:
    """Fit a random forest on labelled ``build_model_inputs`` rows and save it to ``model_path``, which must not exist.

    Formats and currencies are target-encoded as their historical laundering rates.
    """
    numeric_cols = [name for name in inputs.columns if name.startswith("input_")]
    code_cols, rate_cols = (
        [f"{prefix}_{name}" for name in CATEGORY_COLUMNS] for prefix in ("code", "rate")
    )
    # The encoder marks its output as categorical, and trees limit cardinality. Adding 0 strips that metadata.
    numeric_rates_sql = ", ".join(f"{name} + 0 AS input_{name}" for name in rate_cols)
    stages = [
        TargetEncoder(
            inputCols=code_cols,
            outputCols=rate_cols,
            labelCol=LABEL,
            handleInvalid="keep",
            smoothing=_PRIOR_PAYMENTS,
        ),
        SQLTransformer(statement=f"SELECT *, {numeric_rates_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[*numeric_cols, *(f"input_{name}" for name in rate_cols)],
            outputCol="features",
        ),
        # Classification trees prune leaves with the same majority class, which is nearly all of them for a rare label.
        # Regression trees keep those leaves, and a leaf's mean label is the same probability.
        RandomForestRegressor(
            labelCol=LABEL,
            numTrees=config.trees,
            maxDepth=config.depth,
            subsamplingRate=config.sample_share,
            minInstancesPerNode=20,
            featureSubsetStrategy="0.3",
            maxBins=128,
            seed=seed,
        ),
    ]
    Pipeline(stages=stages).fit(_coalesce_partitions(inputs)).save(model_path)


def _coalesce_partitions(inputs: DataFrame) -> DataFrame:
    """Coalesce small partitions, since each shuffles histograms for the whole forest regardless of its row count."""
    num_partitions = inputs.rdd.getNumPartitions()
    min_partitions = 2 * inputs.sparkSession.sparkContext.defaultParallelism
    return (
        inputs
        if num_partitions <= min_partitions
        else inputs.coalesce(max(min_partitions, inputs.count() // _PAYMENTS_PER_TASK))
    )


def select_forest_config(
    train_df: DataFrame,
    cutoff: date,
    configs: Sequence[ForestConfig],
    validation_days: int = 31,
) -> ForestConfig:
    """Return the config with the best ROC AUC on the ``validation_days`` before ``cutoff``, training on earlier days."""
    is_validation = col("feature_date") >= cutoff - timedelta(days=validation_days)
    if (
        len(configs) == 1
        or train_df.select(is_validation, LABEL).distinct().count() < 4
    ):
        return configs[0]
    auc_by_config = {}
    for config in configs:
        with ScratchSpace(train_df.sparkSession, "trial-model") as scratch:
            train_model(train_df.filter(~is_validation), scratch.path, config)
            auc_by_config[config] = compute_roc_auc(
                score_payments(train_df.filter(is_validation), scratch.path)
            )
    log.info(
        "Area under the ROC curve on the %d days before %s: %s",
        validation_days,
        cutoff,
        auc_by_config,
    )
    return max(configs, key=auc_by_config.get)


def score_payments(inputs: DataFrame, model_path: str) -> DataFrame:
    """Predict the laundering probability of each ``build_model_inputs`` row using a saved model."""
    scored = PipelineModel.load(model_path).transform(inputs)
    return scored.select(*PAYMENT_KEY, LABEL, col("prediction").alias("probability"))


def train_and_score(
    facts: DataFrame,
    feature_store: DataFrame,
    cutoff: date,
    model_path: str,
    configs: Sequence[ForestConfig] = FOREST_CONFIGS,
) -> ScoringResult:
    """Train on labelled payments before ``cutoff`` and score all payments from then on with the saved model.

    If the training data lacks either class, skip training and predict its laundering rate (0 if it is empty).
    """
    is_before_cutoff = col("feature_date") < cutoff
    is_labelled = col(LABEL).isin(0, 1)
    with ScratchSpace(facts.sparkSession, "classifier") as scratch:
        history = scratch.save(feature_store.select(*FEATURE_KEY, *ACCOUNT_FEATURES))
        train_label = when(is_before_cutoff & is_labelled, col(LABEL))
        inputs, base_rate = scratch.save_measured(
            build_model_inputs(facts, history), avg(train_label)
        )
        if base_rate in (None, 0, 1):
            scored = inputs.filter(~is_before_cutoff).select(
                *PAYMENT_KEY, LABEL, lit(base_rate or 0.0).alias("probability")
            )
        else:
            train_df = inputs.filter(is_before_cutoff & is_labelled)
            train_model(
                train_df, model_path, select_forest_config(train_df, cutoff, configs)
            )
            scored = score_payments(inputs.filter(~is_before_cutoff), model_path)
        scored = materialize(scored, "scored-payments")
    auc = compute_roc_auc(scored)
    log.info("Area under the ROC curve from %s on: %s", cutoff, auc)
    return ScoringResult(scored, auc)


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC over the labelled payments, or ``None`` if either class is missing."""
    labelled = scored.filter(col(LABEL).isin(0, 1))
    if labelled.select(LABEL).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL
    ).evaluate(labelled)
