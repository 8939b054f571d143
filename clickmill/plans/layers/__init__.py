"""The batch and speed layers and their serving tables."""
