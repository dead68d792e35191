"""Cyanobacteria and their toxins in bathing water."""
