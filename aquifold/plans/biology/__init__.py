"""The biological status of rivers."""
