"""Spark-native engine for daily macroeconomic time series.

Observations of many series (exchange rates, money, interest rates, bank
credit) for many reporting entities live in one long, append-only table.
The package loads landed API responses into that table, derives indicator
tables ("marts") from it, and checks the quality of both, all as Spark
DataFrame plans:

- ``sources``: read landed responses and decode their JSON bodies.
- ``functions``: column expressions (rounding, growth, shares, date windows).
- ``operators``: DataFrame-to-DataFrame building blocks (store, marts, checks,
  profiles).
- ``plans``: runnable jobs that read a data folder and compose the operators.
- ``streaming``: Structured Streaming versions of ingestion and monitors.
"""

__version__ = "0.1.0"
