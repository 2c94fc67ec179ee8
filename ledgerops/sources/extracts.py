"""Reading the extracts and reducing them to the rows the models use.

The extracts are dirty by design of the source systems: orders and
consultations arrive as several exported versions of the same entity, some rows
are redelivered verbatim, and late exports are out of time order. The models
always work on

* the *current* order / consultation: the version with the greatest
  ``exported_at`` (versions tied there are identical copies), and
* the *distinct* invoice events: a verbatim redelivery counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerops.operators.versions import distinct_rows, latest_version
from ledgerops.sources.schemas import SCHEMAS, VERSION_COLUMN


def read_extract(spark: SparkSession, path: str, entity: str, fmt: str = "parquet",
                 **options: str) -> DataFrame:
    """Read one extract with its explicit schema (no inference).

    ``fmt`` is any Spark file format; CSV extracts are read with a header.
    """
    schema = SCHEMAS[entity]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path).select(*schema.fieldNames())


@dataclass(frozen=True)
class Extracts:
    """The four raw inputs of every model."""

    order_ledger: DataFrame
    invoice_events: DataFrame
    consultations: DataFrame
    fx_rates: DataFrame


def table_path(tables_dir: str, name: str) -> str:
    """Location of one extract inside a folder holding ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_extracts(spark: SparkSession, tables_dir: str) -> Extracts:
    """Read all four extracts from a folder of ``<name>.parquet`` tables."""
    return Extracts(**{name: read_extract(spark, table_path(tables_dir, name), name)
                       for name in SCHEMAS})


def current_orders(order_ledger: DataFrame) -> DataFrame:
    """One row per order_id: its most recently exported version."""
    return latest_version(order_ledger, "order_id", VERSION_COLUMN)


def current_consultations(consultations: DataFrame) -> DataFrame:
    """One row per consultation_id: its most recently exported version."""
    return latest_version(consultations, "consultation_id", VERSION_COLUMN)


def invoice_event_rows(invoice_events: DataFrame) -> DataFrame:
    """Invoice events with verbatim redeliveries counted once."""
    return distinct_rows(invoice_events)


def fx_rate_map(fx_rates: DataFrame) -> dict[str, object]:
    """Currency code -> EUR rate, for use in expressions; the table has one row per currency."""
    rows = fx_rates.select("currency", "rate_to_eur").distinct().collect()
    rates: dict[str, object] = {}
    for row in rows:
        if row.currency is None or row.rate_to_eur is None:
            continue
        if row.currency in rates and rates[row.currency] != row.rate_to_eur:
            raise ValueError(f"fx_rates lists currency {row.currency!r} twice with different rates")
        rates[row.currency] = row.rate_to_eur
    return rates
