"""Risk scoring, alerting and detection of known laundering patterns."""
