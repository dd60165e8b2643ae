"""The game's calendar and reporting constants. Operators use these as overridable defaults."""

from datetime import date

LAUNCH_DATE = date(2025, 1, 1)
CALENDAR_DAYS = 180
SEASON_DAYS = 60
MIN_SESSION_SEC = 60

# A player who has been inactive for this many days counts as churned.
CHURN_DAYS = 30

# Days after a player's first day on which retention is measured.
RETENTION_HORIZONS = (1, 7, 30)

# The ongoing shop experiment and the target allocation of each variant.
SHOP_EXPERIMENT = "shop_pricing_v1"
VARIANT_WEIGHTS = {"Control": 0.5, "A": 0.25, "B": 0.25}

# Global random seed, so that assignments, samples and models are reproducible.
SEED = 20250101
