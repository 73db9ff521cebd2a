"""Reference SQL for DuckDB, used to test the Spark jobs on the same raw tables.

Each table or report has its own ``.sql`` file beside the code that computes it
(``hrlake/operators/sql``).  A file selects from raw tables or from other named
tables; ``reference_sql`` prepends the named tables it depends on as common
table expressions, so every returned statement runs against the raw tables alone.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "operators", "sql")
RAW = {
    "ats_jobs", "ats_candidates", "ats_applications", "ats_stage_events", "ats_offers",
    "hr_employees", "hr_reviews", "hr_pay_changes", "fin_headcount_plan",
}


@lru_cache(maxsize=None)
def _texts() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read().strip().rstrip(";")
    return out


def _deps(name: str, texts: dict[str, str]) -> list[str]:
    words = set(re.findall(r"\b([a-z_][a-z0-9_]*)\b", texts[name]))
    return sorted(w for w in words if w in texts and w != name)


def _order(name: str, texts: dict[str, str], seen: list[str]) -> None:
    for d in _deps(name, texts):
        if d not in seen:
            _order(d, texts, seen)
            seen.append(d)


def statement(name: str) -> str:
    """The self-contained statement for ``name``, with its dependencies as CTEs."""
    texts = _texts()
    chain: list[str] = []
    _order(name, texts, chain)
    if not chain:
        return texts[name]
    ctes = ",\n".join(f"{d} AS (\n{texts[d]}\n)" for d in chain)
    main = texts[name]
    code = "\n".join(line for line in main.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().upper().startswith("WITH"):
        main = f"SELECT * FROM (\n{main}\n)"
    return f"WITH {ctes}\n{main}"


def reference_sql(names: list[str] | None = None) -> dict[str, str]:
    """Statements for every report that has a public reference file (names without a leading '_')."""
    texts = _texts()
    return {n: statement(n) for n in (names or sorted(texts)) if not n.startswith("_")}
