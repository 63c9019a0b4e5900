"""treeline: hierarchical directory tables (countries, airports, runways) on Spark.

Load CSV exports against declared schemas, type and audit the rows, search parents
by part of a name or code and return their descendants as nested rows, move
between flat, nested and JSON forms, and report rankings, histograms and value
frequencies; in batch or as restartable streams.
"""

__version__ = "0.1.0"
