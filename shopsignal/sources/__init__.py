"""Event sources: tables, text files and message topics."""
