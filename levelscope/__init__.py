"""Game telemetry reports on Spark: per-level gameplay, day-7 churn and item balances."""

__version__ = "0.1.0"
