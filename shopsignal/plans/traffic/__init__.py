"""Page views and visitors over time."""
