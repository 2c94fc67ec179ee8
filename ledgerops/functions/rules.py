"""Business rules of the models, each a Spark ``Column`` expression.

Every rule is a ``CASE``-style chain evaluated by Spark itself: branches are
tried in order and a NULL condition falls through to the next branch. Labels
are output values that dashboards filter on, so their spelling is fixed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EUR_AMOUNT = T.DecimalType(38, 6)
def null_string() -> Column:
    """A typed NULL string literal."""
    return F.lit(None).cast("string")

# Invoice event types, by gross and refund amount.
REVENUE_INVOICE = "Revenue Invoice"
REFUND_INVOICE = "Refund Invoice"
OTHER_INVOICE = "Others"

# Payment lag ageing bands (days from order to payment).
PAYMENT_LAG_BANDS = ("a. Invalid", "b. 0-30 days", "c. 31-60 days", "d. 61-90 days",
                     "e. Unpaid", "f. 90+ days")

# Consultation statuses per status category; matching is exact and case-sensitive.
STATUS_CATEGORIES: dict[str, tuple[str, ...]] = {
    "terminal_success": ("done",),
    "terminal_failure": ("canceled", "rejected"),
    "open_payment_blocked": ("paymentPending", "repurchasepaymentpending", "registrationpending"),
    "open_waiting_customer": ("waitingfileupload", "waitingCustomerResponse"),
    "open_active": ("created",),
}
UNKNOWN_STATUS_CATEGORY = "unknown"
RESOLVED_STATUSES = STATUS_CATEGORIES["terminal_success"]
CLOSED_UNRESOLVED_STATUSES = STATUS_CATEGORIES["terminal_failure"]
OPEN_CATEGORIES = ("open_payment_blocked", "open_waiting_customer", "open_active")

# Consultation types per lifecycle stage of the patient journey.
LIFECYCLE_STAGES: dict[str, tuple[str, ...]] = {
    "1_acquisition": ("initial",),
    "2_intake": ("imageUpload",),
    "3_treatment": ("checkin", "mid2mUpdate", "askYourDoctor"),
    "4_renewal": ("renewal",),
    "5_repurchase": ("repurchase",),
    "6_support": ("inquiry",),
}
OTHER_LIFECYCLE_STAGE = "7_other"

# SLA limits in calendar hours and the band labels they separate.
SLA_LIMITS_HOURS = (24, 72, 168)
SLA_BANDS = ("a. same_day", "b. within_3d", "c. within_week", "d. over_week")
SLA_BREACH_HOURS = 72
REPEAT_CONTACT_THRESHOLD = 3

# Reconciliation discrepancy classes, first match wins.
INVOICE_WITHOUT_ORDER = "1. invoice_without_order"
REFUND_WITHOUT_ORDER = "2. refund_without_order"
MISSING_INVOICE = "3. missing_invoice"
CURRENCY_AND_REVENUE_MISMATCH = "4. currency_and_revenue_mismatch"
REVENUE_MISMATCH_REFUND = "5. revenue_mismatch_refund"
NO_MISMATCH = "6. no_mismatch"
REVENUE_MISMATCH = "7. revenue_mismatch"

# Invoice lag bands (days from order to invoice).
INVOICE_LAG_BANDS = ("a. not_invoiced", "b. 0-30 days", "c. 31-60 days", "d. 61-90 days",
                     "e. 90+ days")


# --- money -----------------------------------------------------------------

def to_eur(amount: Column, currency: Column, rates: Mapping[str, Decimal]) -> Column:
    """Amount in EUR: ``amount * rate`` of its currency, exact decimal.

    Currencies match exactly (case and blanks count); an amount in any other
    currency, or without one, is taken as it is. ``rates`` is the small,
    fixed currency table, inlined as literals so the conversion stays inside
    generated code instead of joining every fact row.
    """
    rate = None
    for code, value in rates.items():
        lit = F.lit(Decimal(value)).cast(T.DecimalType(6, 4))
        rate = F.when(currency == code, lit) if rate is None else rate.when(currency == code, lit)
    converted = amount if rate is None else amount * F.coalesce(rate, F.lit(Decimal("1.0000")).cast(T.DecimalType(6, 4)))
    return converted.cast(EUR_AMOUNT)


def month_start(day: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(day, "month")


# --- invoices ---------------------------------------------------------------

def invoice_type(gross: Column, refund: Column) -> Column:
    return (F.when(gross > 0, F.lit(REVENUE_INVOICE))
             .when(refund > 0, F.lit(REFUND_INVOICE))
             .otherwise(F.lit(OTHER_INVOICE)))


def invoice_surrogate_key(order_id: Column, invoice_id: Column, status: Column,
                          refund: Column) -> Column:
    """order_id, then invoice_id (else the status), then the refund with two
    decimals, concatenated without separator; NULL if any part is NULL.

    Not unique: two equal refunds on one order share it.
    """
    return F.concat(order_id, F.coalesce(invoice_id, status), refund.cast("decimal(38,2)").cast("string"))


# --- orders -----------------------------------------------------------------

def payment_lag_bucket(days: Column) -> Column:
    invalid, b30, b60, b90, unpaid, over = PAYMENT_LAG_BANDS
    return (F.when(days < 0, invalid)
             .when(days <= 30, b30)
             .when(days <= 60, b60)
             .when(days <= 90, b90)
             .when(days.isNull(), unpaid)
             .otherwise(over))


def day_difference(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end`` as a long; may be negative."""
    return F.datediff(end, start).cast("long")


# --- consultations -----------------------------------------------------------

def status_category(status: Column) -> Column:
    expr = None
    for category, statuses in STATUS_CATEGORIES.items():
        cond = status.isin(*statuses)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(UNKNOWN_STATUS_CATEGORY)


def is_resolved(status: Column) -> Column:
    """True for 'done' only; NULL status gives NULL."""
    return status.isin(*RESOLVED_STATUSES)


def is_closed_unresolved(status: Column) -> Column:
    return status.isin(*CLOSED_UNRESOLVED_STATUSES)


def is_stuck(status: Column) -> Column:
    """True when the status is in any open category; NULL status gives NULL."""
    open_statuses = [s for c in OPEN_CATEGORIES for s in STATUS_CATEGORIES[c]]
    return status.isin(*open_statuses)


def lifecycle_stage(consultation_type: Column) -> Column:
    expr = None
    for stage, types in LIFECYCLE_STAGES.items():
        cond = consultation_type.isin(*types)
        expr = F.when(cond, stage) if expr is None else expr.when(cond, stage)
    return expr.otherwise(OTHER_LIFECYCLE_STAGE)


def seconds_to_hours(seconds: Column) -> Column:
    """Seconds as hours, rounded half up (away from zero) to 2 places, as a double.

    Computed in exact decimals so 522 s is 0.15 h, not 0.14 from a binary
    rounding of 0.145.
    """
    return F.round(seconds.cast("decimal(20,0)") / F.lit(3600), 2).cast("double")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds between two zone-less timestamps, exact to the microsecond.

    The difference of the two is taken as it stands: functions that read them
    as instants would add or drop an hour where the session's time zone
    changes its clocks.
    """
    return (end - start).cast("interval second").cast("decimal(20,6)")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, in hours rounded to 2 places; may be negative."""
    return seconds_to_hours(elapsed_seconds(start, end).cast("long"))


def start_of_hour(timestamp: Column) -> Column:
    """The full hour at or before a zone-less timestamp, in any session time zone."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(timestamp))


def hours_band(hours: Column, limits: Sequence[float] = SLA_LIMITS_HOURS,
               labels: Sequence[str] = SLA_BANDS) -> Column:
    """Band of an hour count by the SLA limits; NULL hours fall in the last band."""
    expr = None
    for limit, label in zip(limits, labels):
        cond = hours <= limit
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[len(limits)])


def sla_bucket(hours: Column, resolved: Column, limits: Sequence[float] = SLA_LIMITS_HOURS) -> Column:
    """SLA band of resolved consultations; NULL when not resolved.

    A NULL ``resolved`` (NULL status) falls through and still gets a band, and
    resolved rows without hours land in the last band.
    """
    return F.when(~resolved, null_string()).otherwise(hours_band(hours, limits))


def sla_breached(hours: Column, resolved: Column, limit_hours: float = SLA_BREACH_HOURS) -> Column:
    """Three-valued: hours over the limit AND resolved."""
    return (hours > limit_hours) & resolved


def on_time(hours: Column, resolved: Column, limit_hours: float = SLA_BREACH_HOURS) -> Column:
    """Resolved within the limit (NULL hours are not on time)."""
    return resolved & (hours <= limit_hours)


# --- reconciliation -----------------------------------------------------------

def revenue_difference(order_net: Column, invoice_net: Column) -> Column:
    """Order net minus invoice net, a missing side read as 0."""
    zero = F.lit(0).cast(EUR_AMOUNT)
    return (F.coalesce(order_net, zero) - F.coalesce(invoice_net, zero)).cast(EUR_AMOUNT)


def discrepancy_type(order_net: Column, invoice_net: Column, order_currency: Column,
                     invoice_currency: Column, order_refund: Column, invoice_refund: Column) -> Column:
    zero = F.lit(0).cast(EUR_AMOUNT)
    nets_differ = F.coalesce(order_net, zero) != F.coalesce(invoice_net, zero)
    refunds_differ = F.coalesce(order_refund, zero) != F.coalesce(invoice_refund, zero)
    return (F.when(order_net.isNull() & (invoice_net > 0), INVOICE_WITHOUT_ORDER)
             .when(order_net.isNull() & (invoice_net < 0), REFUND_WITHOUT_ORDER)
             .when(order_net.isNotNull() & invoice_net.isNull(), MISSING_INVOICE)
             .when(nets_differ & (invoice_currency != order_currency), CURRENCY_AND_REVENUE_MISMATCH)
             .when(nets_differ & refunds_differ, REVENUE_MISMATCH_REFUND)
             .when(~nets_differ, NO_MISMATCH)
             .otherwise(REVENUE_MISMATCH))


def is_reconciled(order_net: Column, invoice_net: Column) -> Column:
    """Nets equal (a missing side read as 0) and an invoice side present; never NULL."""
    zero = F.lit(0).cast(EUR_AMOUNT)
    return (F.coalesce(order_net, zero) == F.coalesce(invoice_net, zero)) & invoice_net.isNotNull()


def invoice_lag_bucket(days: Column) -> Column:
    none, b30, b60, b90, over = INVOICE_LAG_BANDS
    return (F.when(days.isNull(), none)
             .when(days <= 30, b30)
             .when(days <= 60, b60)
             .when(days <= 90, b90)
             .otherwise(over))
