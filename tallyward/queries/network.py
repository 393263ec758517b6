"""Graph analytics on the network of payments between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.graph import (
    cases,
    communities,
    components,
    exposure,
    neighbourhoods,
)
from tallyward.queries.common import load_facts


def account_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to its connected component in the payment graph."""
    return components.find_networks(load_facts(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each connected account to a community of accounts that mostly pay each other."""
    return communities.find_communities(load_facts(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's exposure to known launderers by propagating risk through the payment graph."""
    return exposure.propagate_risk(load_facts(spark, data_dir))


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that funds from laundering payments could have reached within six hops."""
    return exposure.trace_funds(load_facts(spark, data_dir))


def layering_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suspicious payments into cases, classifying each case's topology and each account's role."""
    return cases.assemble_cases(
        cases.find_suspicious_payments(load_facts(spark, data_dir))
    )


def account_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree, reciprocity and triangle counts per account in each month's payment graph."""
    return neighbourhoods.compute_neighbourhood_metrics(load_facts(spark, data_dir))
