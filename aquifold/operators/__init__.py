"""Provider-agnostic DataFrame-to-DataFrame operators."""
