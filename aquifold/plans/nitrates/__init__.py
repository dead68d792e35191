"""Nitrates in groundwater."""
