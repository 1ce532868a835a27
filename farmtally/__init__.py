"""Load, consolidate and analyse farm production reports on Apache Spark."""

__version__ = "0.1.0"
