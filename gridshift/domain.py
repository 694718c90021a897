"""Domain definitions shared by all jobs: series ids, key columns and study configuration."""

from dataclasses import dataclass
from datetime import date, timedelta

MARKET_TIMEZONE = "Europe/Berlin"
HOME_REGION = "DE"

# Series ids assigned by the market data source.
BASELINE_PRICE_ID = 254
CONSUMPTION_ID = 410
GENERATION_IDS = (
    1223,
    1224,
    1225,
    1226,
    1227,
    1228,
    4066,
    4067,
    4068,
    4069,
    4070,
    4071,
)
HOME_PRICE_ID = 4169

ENERGY_IDS = (CONSUMPTION_ID, *GENERATION_IDS)
PRICE_IDS = (BASELINE_PRICE_ID, HOME_PRICE_ID)
RESOLUTIONS = ("day", "hour", "quarterhour")

# Grouping keys. INSTANT_KEY is the grain of the staging view, which ignores the resolution.
DAILY_SERIES_KEY = ("filter_id", "region")
SERIES_KEY = ("filter_id", "region", "resolution")
INSTANT_KEY = ("filter_id", "region", "timestamp_ms")
POINT_KEY = ("filter_id", "region", "resolution", "timestamp_ms")

# Each comparison window spans a year so that both cover the same seasons.
WINDOW_DAYS = 365


@dataclass(frozen=True)
class Study:
    """A cutoff date and the range of market dates to analyse around it.

    ``cutoff`` is the first day of the "after" period. ``start`` and ``end`` are inclusive.
    """

    cutoff: date
    start: date
    end: date

    @property
    def windows_start(self) -> date:
        """The first day of the comparison window before the cutoff."""
        return self.cutoff - timedelta(days=WINDOW_DAYS)

    @property
    def windows_end(self) -> date:
        """The last day of the comparison window after the cutoff."""
        return self.cutoff + timedelta(days=WINDOW_DAYS - 1)


# Default study: Germany's last nuclear reactors were shut down on 15 April 2023.
PHASE_OUT = Study(
    cutoff=date(2023, 4, 15), start=date(2022, 1, 1), end=date(2026, 12, 31)
)
