"""Typed reads of the extracts, current-state views and table sinks."""

from ledgerops.sources.extracts import (Extracts, current_consultations, current_orders,
                                        invoice_event_rows, read_extract, read_extracts)
from ledgerops.sources.schemas import SCHEMAS

__all__ = ["Extracts", "SCHEMAS", "current_consultations", "current_orders",
           "invoice_event_rows", "read_extract", "read_extracts"]
