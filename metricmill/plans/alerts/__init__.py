"""Anomaly alerts on event counts, and the tools to replay and tune them."""
