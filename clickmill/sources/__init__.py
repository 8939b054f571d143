"""Readers for stored tables, landing files and message topics."""
