"""Reusable, domain-agnostic DataFrame transformations for event data."""
