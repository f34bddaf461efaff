"""Cross-domain metrics and alerts."""
