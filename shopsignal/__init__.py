"""Event analytics for an online shop, as batch and streaming Spark jobs."""

__version__ = "0.1.0"
