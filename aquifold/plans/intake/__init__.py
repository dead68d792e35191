"""Validation of provider deliveries before loading."""
