"""txnlens: Spark-native profiling, feature engineering and risk scoring for transaction tables.

Every operator is a function from DataFrames to a DataFrame, written with the DataFrame API and
built-in SQL functions so Catalyst can push filters and projections into the Parquet scan and the
work is partitioned across the cluster.
"""

__version__ = "0.1.0"
