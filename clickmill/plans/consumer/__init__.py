"""Activity consumer queries: initial start, restart and resume."""
