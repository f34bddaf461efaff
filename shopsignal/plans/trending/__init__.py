"""Trending item rankings."""
