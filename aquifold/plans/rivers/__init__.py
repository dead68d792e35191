"""Combined views of river chemistry, biology and fish data."""
