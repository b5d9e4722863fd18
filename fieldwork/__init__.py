"""fieldwork: Spark jobs for inspection logs, venue records, advertising and
flower measurements, and match pass networks.

Every job is a lazy DataFrame plan built from ``pyspark.sql`` and
``pyspark.ml``; heavy work runs on the executors, and only model-sized
statistics (coefficients, vocabularies, a handful of test statistics) ever
reach the Spark driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
