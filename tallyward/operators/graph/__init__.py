"""Graph algorithms on the payment network. Each step is a join and an aggregation, materialized to shared storage."""
