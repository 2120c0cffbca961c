"""Spark-native fund valuation and client reporting."""
