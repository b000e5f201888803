"""Customer and purchase analytics on Spark, from raw CSV files to published KPI documents."""

__version__ = "0.1.0"
