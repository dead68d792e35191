"""Fishing operations, their catches and the river fish score."""
