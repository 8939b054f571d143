"""Consumer diagnostics based on the offset log."""
