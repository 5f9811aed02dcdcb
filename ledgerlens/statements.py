"""SQL statements of what the queries return, kept beside each query's code.

Each ``<query>.sql`` file in ``plans``, ``operators`` and ``streaming`` is
one statement over the ledger tables (as views under their own names),
written for DuckDB; the tests compare each query with its statement.
"""

from __future__ import annotations

from importlib import resources

from ledgerlens.plans.reports import REPORTS

PACKAGES = ("ledgerlens.plans", "ledgerlens.operators", "ledgerlens.streaming")


def report_run_sql(statements: dict[str, str]) -> str:
    """Row count of every finance report, from the reports' own statements."""
    parts = [f"SELECT '{name}' AS report, COUNT(*) AS rows FROM ({statements[name]}) AS q" for name in REPORTS]
    return "\nUNION ALL\n".join(parts)


def query_statements() -> dict[str, str]:
    """Map of query name to its SQL text."""
    out = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8").strip()
    out["report_run"] = report_run_sql(out)
    return dict(sorted(out.items()))
