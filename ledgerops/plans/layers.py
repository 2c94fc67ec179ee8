"""All model layers over one set of extracts, built lazily and shared.

A report that needs, say, the reconciliation mart and the enriched orders
asks this object for both; each model's plan is built once per object, and
Spark plans shared subtrees (the current orders, the invoice groups) with
exchange reuse where they meet in one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerops.plans import marts, models
from ledgerops.sources.extracts import Extracts, fx_rate_map


class ModelLayers:
    def __init__(self, extracts: Extracts):
        self.extracts = extracts

    @cached_property
    def rates(self) -> dict[str, object]:
        return fx_rate_map(self.extracts.fx_rates)

    @cached_property
    def staged_orders(self) -> DataFrame:
        return models.staged_orders(self.extracts.order_ledger)

    @cached_property
    def staged_invoices(self) -> DataFrame:
        return models.staged_invoices(self.extracts.invoice_events)

    @cached_property
    def staged_consultations(self) -> DataFrame:
        return models.staged_consultations(self.extracts.consultations)

    @cached_property
    def customer_country_dimension(self) -> DataFrame:
        return models.customer_country_dimension(self.extracts.order_ledger)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        return models.enriched_orders(self.staged_orders, self.rates)

    @cached_property
    def enriched_invoices(self) -> DataFrame:
        return models.enriched_invoices(self.staged_invoices, self.rates)

    @cached_property
    def invoice_groups(self) -> DataFrame:
        return models.invoice_groups(self.enriched_invoices)

    @cached_property
    def order_grain_invoice_groups(self) -> DataFrame:
        return models.order_grain_invoice_groups(self.enriched_invoices)

    @cached_property
    def enriched_consultations(self) -> DataFrame:
        return models.enriched_consultations(self.staged_consultations)

    @cached_property
    def revenue_reconciliation(self) -> DataFrame:
        return marts.revenue_reconciliation(self.enriched_orders, self.invoice_groups)

    @cached_property
    def order_grain_reconciliation(self) -> DataFrame:
        return marts.revenue_reconciliation(self.enriched_orders, self.order_grain_invoice_groups)

    @cached_property
    def ops_consultation_mart(self) -> DataFrame:
        return marts.ops_consultation_mart(self.enriched_consultations, self.enriched_orders)

    @cached_property
    def consultations_per_order(self) -> DataFrame:
        return marts.consultations_per_order(self.enriched_consultations)

    def model_tables(self) -> dict[str, DataFrame]:
        """The ten model tables in dependency order."""
        return {
            "staged_orders": self.staged_orders,
            "staged_invoices": self.staged_invoices,
            "staged_consultations": self.staged_consultations,
            "customer_country_dimension": self.customer_country_dimension,
            "enriched_orders": self.enriched_orders,
            "enriched_invoices": self.enriched_invoices,
            "invoice_groups": self.invoice_groups,
            "enriched_consultations": self.enriched_consultations,
            "revenue_reconciliation": self.revenue_reconciliation,
            "ops_consultation_mart": self.ops_consultation_mart,
        }
