"""Groundwater levels."""
