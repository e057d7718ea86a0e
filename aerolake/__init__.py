"""Spark-native air-quality analytics: landing, staging, incremental mart loads,
data-quality checks and report datasets over polled monitoring-station snapshots."""
