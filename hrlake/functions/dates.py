"""Calendar expressions: surrogate date keys, month-boundary counts, quarter labels.

Like the parsing rules, these are SQL expression text over column names,
exposed as ``Column`` objects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

_QUARTER = r"^Q([1-4])_([0-9]{4})$"


def date_key_sql(c: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> str:
    key = f"year({c}) * 10000 + month({c}) * 100 + day({c})"
    return f"CASE WHEN {c} BETWEEN DATE'{start.isoformat()}' AND DATE'{end.isoformat()}' THEN CAST({key} AS INT) END"


def date_key(c: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The calendar dimension key (yyyyMMdd as int) of a date; NULL outside the calendar.

    The calendar is a pure function of the date, so facts compute the key in place
    instead of joining to the dimension.
    """
    return F.expr(date_key_sql(c, start, end))


def month_boundaries_sql(start: str, end: str) -> str:
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def month_boundaries(start: str, end: str) -> Column:
    """Month boundaries crossed from start to end: 12*(y2-y1) + m2-m1 (31 Jan to 1 Feb is 1)."""
    return F.expr(month_boundaries_sql(start, end))


def week_of_year(c: str) -> Column:
    """Week number where weeks start on Sunday and 1 January is always in week 1."""
    return F.expr(f"CAST(floor((dayofyear({c}) + dayofweek(trunc({c}, 'year')) - 2) / 7) + 1 AS INT)")


def quarter_start_sql(label: str) -> str:
    q = f"try_cast(regexp_extract({label}, '{_QUARTER}', 1) AS INT)"
    y = f"try_cast(regexp_extract({label}, '{_QUARTER}', 2) AS INT)"
    return f"CASE WHEN {label} RLIKE '{_QUARTER}' THEN make_date({y}, ({q} - 1) * 3 + 1, 1) END"


def quarter_start(label: str) -> Column:
    """First day of the quarter named 'Qn_YYYY'; NULL for any other text."""
    return F.expr(quarter_start_sql(label))


def quarter_end(label: str) -> Column:
    """Last day of the quarter named 'Qn_YYYY'."""
    return F.expr(f"date_sub(add_months({quarter_start_sql(label)}, 3), 1)")


def quarter_labels(first: str, last: str) -> list[str]:
    """All 'Qn_YYYY' labels from first to last, inclusive."""

    def index(label: str) -> int:
        return int(label[3:]) * 4 + int(label[1]) - 1

    return [f"Q{i % 4 + 1}_{i // 4}" for i in range(index(first), index(last) + 1)]
