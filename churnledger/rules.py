"""Business rules for the service, used as defaults for job parameters."""

from datetime import date
from decimal import Decimal

# The reporting period, inclusive of both dates.
WINDOW_START = date(2024, 1, 1)
WINDOW_END = date(2025, 12, 31)

# Billing cycles and contract lengths use 30-day months rather than calendar months.
CYCLE_DAYS = 30

# No subscription can end in its first 30 days.
MINIMUM_TERM_DAYS = 30

# Bounds on the monthly fee, before add-ons.
MIN_FEE = Decimal("19.90")
MAX_FEE = Decimal("69.90")

# The installation SLA is 7 days from the scheduled date; reported delays are capped at 30 days.
SLA_DAYS = 7
MAX_DELAY_DAYS = 30

# Ticket volume is measured over 60 days: the first 60 for scoring, the last 60 for dashboards.
TICKET_DAYS = 60

# Probability of a ticket in the first 60 days, given a prompt installation with first-visit success.
EARLY_TICKET_RATE = 0.22

# Campaign sampling: random seed, fraction offered an add-on, and fraction contacted per channel.
CAMPAIGN_SEED = 42
ADDON_OFFER_RATE = 0.18
CHANNEL_WEIGHTS = {
    "Web": 0.38,
    "Phone": 0.22,
    "Partner": 0.14,
    "In-store": 0.16,
    "Referral": 0.10,
}
