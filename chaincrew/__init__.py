"""American-football play-by-play analytics on Apache Spark."""

__version__ = "0.1.0"
