"""SQL statements (DuckDB dialect) of what each query returns.

``models.sql`` defines the model layer as a WITH chain over the raw tables
(registered as views named order_ledger, invoice_events, consultations and
fx_rates); ``<query>.sql`` is the SELECT that follows it. The tests run these
against DuckDB to cross-check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def query_sql(name: str) -> str:
    """The full statement for one query: the model WITH chain plus its SELECT."""
    return _read("models") + "\n" + _read(name)
