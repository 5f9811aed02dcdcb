"""Ledger analytics on Spark DataFrames.

Finance reports, joins, aggregations, window computations, hierarchy walks,
JSON metadata queries, table-layout jobs and streaming upkeep over a
small-business ledger (companies, users, accounts, customers, categories,
invoices, payments and transactions), expressed as DataFrame plans that
Catalyst optimises and executors run in parallel.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
