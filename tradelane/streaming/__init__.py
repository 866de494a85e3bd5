"""Structured Streaming versions of the ledger and contract loads."""
