"""Sketches and fitted models."""
