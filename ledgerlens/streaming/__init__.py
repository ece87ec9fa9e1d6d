"""Structured Streaming jobs that keep the ledger tables current as the feed arrives."""
