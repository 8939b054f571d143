"""Single-purpose streaming jobs."""
