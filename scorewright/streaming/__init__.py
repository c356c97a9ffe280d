"""Structured Streaming jobs over ledger rows and feature rows."""
