"""Default dates, bands and thresholds for the built-in queries."""

from marketloom.functions.dates import Period
from marketloom.operators.screens import PriceMove, VolumeChange

RUN_DAY = "2025-11-18"
LAST_CLOSE_DATE = "2025-11-17"
MODEL_CUTOFF = "2025-10-01"
TICKER = "ZQVX"

TWO_WEEK_MOVE = PriceMove("2025-11-04", LAST_CLOSE_DATE)
BANDS = {"broad": (-0.05, 0.30), "gainers": (0.10, 0.50), "losers": (-0.20, -0.05)}
JUMP_BAND = (0.2, 0.3)

MONTH_OVER_MONTH = VolumeChange(
    Period.of("2025-11-10", LAST_CLOSE_DATE), Period.of("2025-10-10", "2025-10-17")
)
WEEK_OVER_WEEK = VolumeChange(
    Period.of("2025-11-11", LAST_CLOSE_DATE), Period.of("2025-11-04", "2025-11-10")
)
WEEK_OVER_MONTH_START = VolumeChange(
    Period.of("2025-11-11", LAST_CLOSE_DATE), Period.of("2025-11-01", "2025-11-10")
)
WEEK_TO_DATE = VolumeChange(
    Period.of(LAST_CLOSE_DATE, RUN_DAY), Period.of("2025-11-10", "2025-11-14")
)

RECENT_WEEKS = Period.of("2025-10-10", LAST_CLOSE_DATE)
YEAR_TO_JUNE = Period.of("2024-07-01", "2025-06-30")
