"""The river invertebrate index and the pressures inferred from it."""
