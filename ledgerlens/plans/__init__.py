"""Query plans: finance reports and the ledger analyses built from the operators."""
