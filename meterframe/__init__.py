"""Metric time-series analytics on Spark DataFrames."""
