"""Spark jobs and operators that load, validate, geolocate, classify and publish water-monitoring data."""

__version__ = "0.1.0"
