"""Tallyward: payment ingestion, behavioural features and money-laundering monitoring on Spark."""

__version__ = "0.2.0"
