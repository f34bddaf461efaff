"""Order payment timeouts and payment-to-receipt reconciliation."""
