"""Retail invoice-line analytics on Spark.

Cleans raw invoice lines, ranks each country's top products, computes customer
recency / frequency / monetary (RFM) metrics, stages them for a warehouse, checks
data quality, builds country marts and keeps type-2 customer history. Every job is
a function from DataFrames to a DataFrame, planned and run by Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
