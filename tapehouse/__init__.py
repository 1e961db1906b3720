"""Tapehouse: a stock-trading data warehouse built on PySpark.

A *job* is a function that takes ``(spark, data_dir)``, reads the raw tables in ``data_dir`` and
returns a DataFrame. Jobs that write output also take an ``out_dir``. The underlying transformations
take and return DataFrames, so they can be reused with any data source.
"""

__version__ = "0.1.0"
