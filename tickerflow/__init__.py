"""tickerflow: stock screening, indicators, quote streams and alerts on Spark.

Every job is a function from DataFrames to a DataFrame (or a stream), so
Catalyst sees one plan per job and can push filters and prune columns down
to the Parquet scan.
"""

__version__ = "0.1.0"
