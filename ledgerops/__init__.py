"""ledgerops: revenue reconciliation and operations KPIs as Spark DataFrame jobs.

The package turns three operational extracts -- the order system, the invoicing
system and the consultation (support case) tool -- plus a currency table into
model tables, a reconciliation mart, an operations mart and the KPIs and
controls built on them.

Layout:

* ``sources``    typed reads of the extracts, current-state views, table sinks
* ``functions``  business rules as Spark ``Column`` expressions
* ``operators``  generic relational building blocks (latest version, rates,
                 percentiles, skew-safe ledger matching, interval histories)
* ``plans``      the models, marts, KPIs, reports and controls
* ``streaming``  Structured Streaming versions of the live monitors
* ``jobs``       one entry point per query, taking (spark, tables_dir)

``python -m ledgerops <job> <tables_dir> <output_dir>`` runs one job and
writes its result as Parquet.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
