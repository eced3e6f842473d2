"""Reporting marts built on the current tables.

Each report has two functions. The entry point takes ``(spark, data_dir)``, reads a lake or a directory of extracts,
and documents the output rows and columns. The transformation defined above it takes DataFrames and documents how the
computation is distributed. Amounts in different currencies are never summed together or converted.

*Demand lines*, *receipts* and *stock counts* are defined in ``operators/trade.py``.
"""
