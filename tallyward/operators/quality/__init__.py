"""Data quality checks, audits and statistics for validating the tables, features and risk score."""
