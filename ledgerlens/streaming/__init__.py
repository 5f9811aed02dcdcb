"""Streaming upkeep of ledger tables as transactions arrive."""
