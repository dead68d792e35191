"""Recurring loads implemented as restartable streaming queries."""
