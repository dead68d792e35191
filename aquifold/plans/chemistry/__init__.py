"""River chemistry: laboratory analyses, annual indicators and trends."""
