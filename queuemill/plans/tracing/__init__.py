"""Jobs that analyze distributed traces."""
