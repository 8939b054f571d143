"""Pricing rules, audits and promotion effectiveness."""
