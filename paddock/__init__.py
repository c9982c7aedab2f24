"""Racing-results analytics on Spark: ingest dated drops, keep tables current, rank drivers and teams."""

__version__ = "0.1.0"
