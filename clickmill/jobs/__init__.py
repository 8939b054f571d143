"""Batch jobs that read sources, apply operators and maintain stored tables."""
