"""tillroll: a Spark library for a daily point-of-sale ETL.

Point-of-sale terminals deliver fixed-width sales files and a customer
register arrives as CSV files.  The library decodes both into typed
DataFrames, enriches sales with customer names, builds the daily
customer summary and product balance reports (plus monthly, lifetime,
ranking, quality and streaming variants), and writes them as
date-partitioned CSV or Parquet.  Every step is a DataFrame
transformation, so Catalyst and adaptive execution plan the work.
"""

__version__ = "0.1.0"

UNIDENTIFIED = "Não Identificado"
"""Label given to sales whose customer has no registered name."""
