"""Shopper behavior analytics, models and recommendations."""
