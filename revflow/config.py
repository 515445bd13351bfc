"""Business parameters of the revenue funnel, held in one frozen object.

Every operator that depends on a date, a threshold or a limit takes a
``FunnelConfig``; the defaults describe the governed definitions.  Nothing
reads the wall clock: "today" is the ``anchor`` date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _default_sla() -> dict[str, int]:
    # Response limit in minutes from MQL to first rep touch, per segment.
    return {"SMB": 5, "Mid-Market": 15, "Enterprise": 60}


@dataclass(frozen=True)
class FunnelConfig:
    # The build's "today": spells still open end here, cohorts are cut here.
    anchor: dt.date = dt.date(2026, 4, 1)
    # Inclusive analysis period for period-bound KPIs.
    period_start: dt.date = dt.date(2025, 9, 1)
    period_end: dt.date = dt.date(2026, 3, 31)
    # Lead-score line of a canonical MQL, and the marketing system's own line.
    mql_threshold: int = 50
    mql_threshold_naive: int = 40
    sla_minutes: dict[str, int] = field(default_factory=_default_sla)
    # Accounts with no usable label fall back to employee-count bands.
    smb_max_employees: int = 200          # below this: SMB
    mid_market_max_employees: int = 2000  # below this: Mid-Market, else Enterprise
    # Segment given to contacts and reps whose label is missing or unknown.
    default_segment: str = "SMB"
    # Win-rate qualification floors.
    win_rate_min_amount: int = 1000
    win_rate_min_days_open: int = 7
    # Months after the MQL month followed by the cohort table.
    cohort_horizon_months: int = 6
    # Freshness is judged at anchor + 12 hours; warn above 12 h, stale above 24 h.
    freshness_offset_hours: int = 12
    freshness_warn_hours: int = 12
    freshness_error_hours: int = 24
    # Tolerances of the golden-value and credit-conservation checks.
    golden_tolerance: float = 0.01
    credit_tolerance: float = 0.05

    @property
    def anchor_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.anchor, dt.time())

    @property
    def freshness_as_of(self) -> dt.datetime:
        return self.anchor_ts + dt.timedelta(hours=self.freshness_offset_hours)


DEFAULT = FunnelConfig()

# The seven canonical lead sources and the lower-cased labels that mean each.
LEAD_SOURCE_SYNONYMS: dict[str, tuple[str, ...]] = {
    "Inbound": ("inbound", "ib"),
    "Outbound": ("outbound", "cold outreach"),
    "Partner": ("partner", "channel"),
    "Event": ("event", "trade show"),
    "Referral": ("referral", "word of mouth"),
    "Content": ("content", "content download"),
    "Paid": ("paid", "paid ads", "ppc"),
}
CANONICAL_LEAD_SOURCES: tuple[str, ...] = tuple(LEAD_SOURCE_SYNONYMS)
DEFAULT_LEAD_SOURCE = "Inbound"

SEGMENTS: tuple[str, ...] = ("SMB", "Mid-Market", "Enterprise")
ALL = "All"

# Lifecycle stages in funnel order (stage_order 1..5).
LIFECYCLE_ORDER: dict[str, int] = {"New": 1, "MQL": 2, "SAL": 3, "SQL": 4, "Opportunity": 5}
LEAD_STAGES: tuple[str, ...] = (
    "New", "MQL", "SAL", "SQL", "Opportunity", "Closed Won", "Closed Lost",
)

# Sales stages by number; spells are kept for the open stages 1..4.
OPP_STAGE_NAMES: dict[int, str] = {
    0: "Prospecting", 1: "Discovery", 2: "Demo", 3: "Proposal",
    4: "Negotiation", 5: "Closed Won", 6: "Closed Lost",
}
SPELL_STAGES: tuple[int, ...] = (1, 2, 3, 4)

OPP_TYPES: tuple[str, ...] = ("New Business", "Renewal", "Expansion")
CURRENCIES: tuple[str, ...] = ("USD", "EUR", "GBP", "CAD")
NET_NEW_TYPE = "New Business"
BASE_CURRENCY = "USD"

# Lead sources the marketing team counts as its own in its pipeline number.
MARKETING_SOURCES: tuple[str, ...] = ("Inbound", "Event", "Content", "Paid")
