"""Schemas of the raw extracts.

Every column is nullable: the source systems enforce no constraints, so
missing values are data-quality findings, not read errors.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(6, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_LEDGER = _schema(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_name", T.StringType()),
    ("order_date", T.TimestampNTZType()),
    ("order_paid_date", T.TimestampNTZType()),
    ("user_country", T.StringType()),
    ("order_currency", T.StringType()),
    ("order_amount", MONEY),
    ("refund_amount", MONEY),
    ("order_status", T.StringType()),
    ("exported_at", T.TimestampNTZType()),
)

INVOICE_EVENTS = _schema(
    ("invoice_id", T.StringType()),
    ("order_id", T.StringType()),
    ("invoice_date", T.DateType()),
    ("refund_date", T.DateType()),
    ("total_invoice_gross", MONEY),
    ("invoice_currency", T.StringType()),
    ("refund_amount", MONEY),
    ("invoice_status", T.StringType()),
    ("exported_at", T.TimestampNTZType()),
)

CONSULTATIONS = _schema(
    ("consultation_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_id", T.StringType()),
    ("consultation_date", T.TimestampNTZType()),
    ("resolution_time", T.TimestampNTZType()),
    ("assignee", T.StringType()),
    ("consultation_type", T.StringType()),
    ("current_status", T.StringType()),
    ("exported_at", T.TimestampNTZType()),
)

FX_RATES = _schema(
    ("currency", T.StringType()),
    ("rate_to_eur", RATE),
)

SCHEMAS: dict[str, T.StructType] = {
    "order_ledger": ORDER_LEDGER,
    "invoice_events": INVOICE_EVENTS,
    "consultations": CONSULTATIONS,
    "fx_rates": FX_RATES,
}

# The key that identifies one entity across exported versions, and the column
# that orders the versions. Invoice events have no key: every distinct row is
# an event.
VERSION_KEYS: dict[str, str] = {
    "order_ledger": "order_id",
    "consultations": "consultation_id",
}
VERSION_COLUMN = "exported_at"
