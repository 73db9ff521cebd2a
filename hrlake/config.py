"""Run parameters shared by every job.  Each default is the documented business value."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    # Extract date: "today" for staleness, tenure and the forecast window.
    as_of: dt.date = dt.date(2025, 7, 1)
    # Open requisitions older than this many days are flagged as possibly unclosed.
    stale_days: int = 120
    # The recruiting system went live on this date; earlier hires are pre-system.
    go_live: dt.date = dt.date(2024, 1, 1)
    # Annual salaries below this floor, on full-time rows, are probably monthly.
    salary_floor: int = 10000
    # Largest allowed jump in stage rank between two consecutive events.
    max_stage_jump: int = 2
    # A valid hire took more than 0 and fewer than this many days.
    max_days_to_hire: int = 365
    # A valid dwell is at least 0 and fewer than this many days.
    max_dwell_days: int = 60
    # Forecast: lookback window, first projected month, number of months, target.
    lookback_months: int = 6
    forecast_start: dt.date = dt.date(2025, 6, 1)
    forecast_months: int = 7
    headcount_target: int = 500
    forward_quarters: tuple[str, ...] = ("Q3_2025", "Q4_2025")
    # Scenario name, column prefix, hire factor, exit factor, and how each is described.
    scenarios: tuple[tuple[str, str, float, float], ...] = field(
        default=(
            ("Base case", "base", 1.0, 1.0),
            ("Optimistic", "optimistic", 1.2, 0.9),
            ("Pessimistic", "pessimistic", 0.85, 1.2),
        )
    )
    # Quarter ends used to rebuild headcount from employment dates.
    headcount_quarters: tuple[str, str] = ("Q3_2023", "Q4_2025")
    # Quarters at whose ends each employee's pay is shown.
    pay_quarters: tuple[str, str] = ("Q3_2023", "Q2_2025")
    # An application waits too long in a technical assessment after this many days.
    assessment_days: int = 7


DEFAULT = Params()
