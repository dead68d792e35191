"""Green algae stranded on beaches and mudflats."""
