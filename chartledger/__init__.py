"""Load daily ranked snapshots of artists, tracks and albums into an SCD Type 2 star schema on Spark."""

__version__ = "0.1.0"
