"""Fault-tolerant sinks that stay consistent when a job is retried, replayed or interrupted."""
