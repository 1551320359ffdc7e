"""Parameters of a warehouse run and of the reports built on the loaded data.

The defaults describe the shop's sample period: sales run from 2026-01-01 to 2026-06-30, the
warehouse was last loaded on 2026-03-01, and reports are taken the day after the period.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class RunSettings:
    # Stored extract watermark: rows created, edited or live since then are extracted.
    watermark: datetime = datetime(2026, 3, 1)
    # The run's clock; a first run without a stored watermark looks back from it.
    clock: datetime = datetime(2026, 7, 1)
    lookback: timedelta = timedelta(days=20)
    # Reports: the as-of date for recency, and the cut-off between history and outcome.
    as_of: date = date(2026, 7, 1)
    model_cutoff: datetime = datetime(2026, 5, 1)
    # Demand forecast: its test period starts here and ends at the as-of date; the last day forecast.
    forecast_test_from: date = date(2026, 6, 1)
    forecast_until: date = date(2026, 7, 31)
    # Market-basket pairs must be bought together in at least this many baskets.
    min_baskets: int = 3
    # Audit sample: fraction kept per status, and the seed that makes it repeatable.
    sample_fraction: float = 0.01
    sample_seed: int = 7
    # Segments and recommendations.
    segments: int = 5
    recommendations: int = 10


DEFAULT_SETTINGS = RunSettings()
