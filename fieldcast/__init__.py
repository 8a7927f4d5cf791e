"""Planting and irrigation advice from daily point weather data, built on Apache Spark."""

__version__ = "0.1.0"
