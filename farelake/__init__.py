"""Plan, normalise, store and analyse daily air-fare snapshots on Apache Spark."""

__version__ = "0.1.0"
