"""Detection queries for known money laundering patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.monitoring import cycles, flows, patterns
from tallyward.queries.common import load_facts


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a customer's total amount is far above their own 90-day baseline."""
    return patterns.find_unusual_days(load_facts(spark, data_dir))


def structuring_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with several payments just below the reporting threshold within a week."""
    return patterns.find_structuring(load_facts(spark, data_dir))


def dormant_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who resume payments after a gap of at least 90 days, with their first-week totals."""
    return patterns.find_reactivations(load_facts(spark, data_dir))


def fan_in_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with many distinct inbound or outbound counterparties within a week."""
    return patterns.find_fan_in_fan_out(load_facts(spark, data_dir))


def standing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixed amounts paid from one account to another on four or more days, and measure their regularity."""
    return patterns.find_standing_orders(load_facts(spark, data_dir))


def currency_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-currency payments by currency pair and month, counting those labelled as laundering."""
    return patterns.summarise_corridors(load_facts(spark, data_dir))


def rapid_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that forward nearly all of an amount the sender has just received."""
    return flows.find_pass_through(load_facts(spark, data_dir))


def scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds routed from one source account to one target account through several intermediaries."""
    return flows.find_scatter_gather(load_facts(spark, data_dir))


def round_trip_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose funds return to the sender through a rapid chain of similar-sized payments."""
    return cycles.find_round_trips(load_facts(spark, data_dir))
