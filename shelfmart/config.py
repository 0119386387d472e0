"""Run parameters shared by every mart.

A mart is always computed for an explicit run date ``run_date`` (called D in the
docstrings); "yesterday" is D-1. Snapshot-based outputs read the current state of
the listing and catalog tables, so rebuilding an old day reproduces today's
attributes, not the attributes that day had.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one refresh; every field has the production default."""

    run_date: dt.date = dt.date(2020, 2, 1)
    # Sites the marts report on.
    sites: tuple[str, ...] = ("MLA", "MLB", "MLM")
    # Snapshot label of the current listing/sale state.
    current_photo: str = "TODATE"
    # Marketplace id of the core marketplace.
    marketplace: str = "TM"
    # First day of the catalog programme; order and price lookups start here.
    programme_start: dt.date = dt.date(2019, 5, 28)
    # First day of the stored daily history.
    history_start: dt.date = dt.date(2019, 10, 1)
    sales_days: int = 31
    supply_days: int = 31
    restate_days: int = 90
    # Referral cohort of catalog listings and the day it started.
    cohort_referrer_id: int = 128902916174848
    cohort_start: dt.date = dt.date(2019, 12, 13)
    # Payment states that count as an accepted payment.
    accepted_payment_statuses: tuple[str, ...] = ("approved", "refunded")
    # Cancellation cause meaning the seller refunded the buyer.
    seller_cancel_cause: str = "Seller has refunded all the payments"
    extra: dict = field(default_factory=dict)

    @property
    def yesterday(self) -> dt.date:
        return self.run_date - dt.timedelta(days=1)

    def days_back(self, n: int) -> dt.date:
        return self.run_date - dt.timedelta(days=n)

    def with_run_date(self, run_date: dt.date) -> "RunConfig":
        return replace(self, run_date=run_date)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
