"""Access log analytics: top pages, late events, request floods and navigation."""
