"""Spark jobs for one-minute OHLCV bars of exchange-listed stocks and ETFs.

The package turns saved terminal answers into raw bar parts, merges parts
into a deduplicated public snapshot, builds instrument universes, answers
history requests, validates export runs and reports which instruments are
missing which trading days.  Every job is a lazy DataFrame-to-DataFrame
function; the ``plans`` package wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
