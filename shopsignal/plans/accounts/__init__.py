"""Detection of account attacks and abusive accounts."""
