"""Structured Streaming jobs.

A job takes a streaming DataFrame and returns a ``DataStreamWriter`` that is ready to start, so
the same code can run indefinitely (``runner.start``), process the currently available data
(``runner.run_available_now``) or replay an archive in arrival order (``replay.Replay``).
"""
