"""Shopper journeys, product affinity and referrer attribution."""
