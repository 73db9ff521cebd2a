"""Join helpers for lookups whose size grows with the data.

Lookups that are fixed by the business rules (departments, channels, calendar)
never join: they are literal maps evaluated inside the projection.  Lookups that
grow with the data (jobs, offers, employees) are plain equi-joins, planned so that

* rows whose key is NULL, which can never match, bypass the shuffle instead of
  all hashing to one reducer (a NULL key on a third of the rows would otherwise
  land in a single task);
* the lookup side is reduced to one row per key before the join where the rule
  needs that grain, so the large side never multiplies;
* adaptive execution decides at run time, from measured shuffle sizes, whether the
  lookup side is small enough to broadcast, and splits any skewed partition of the
  large side (a hot key such as an evergreen requisition) into several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` for one side of a join that is to sort and merge both sides, never to send one whole to every task.

    Spark estimates a side by the size of its files.  Rows that are exploded or joined beforehand, or columns that
    compress well, take many times that in the memory of the driver, which collects what is sent.
    """
    return df.hint("merge")


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str] | str,
    how: str = "left",
    only_when: Column | None = None,
) -> DataFrame:
    """``left.join(right, on, how)`` for a left or inner join, with NULL-key rows kept out of the shuffle.

    For a left join, rows with a NULL key get NULL lookup columns, as a plain
    join would give; for an inner join they are dropped, as a plain join would.
    ``only_when`` restricts matching to left rows meeting a condition (a join
    condition on the left side); the other rows bypass the shuffle unmatched.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("left", "inner"):
        raise ValueError(f"lookup_join supports left and inner joins, not {how!r}")
    null_key = _any_null(keys)
    if only_when is not None:
        null_key = null_key | ~F.coalesce(only_when, F.lit(False))
    joined = left.where(~null_key).join(right, keys, how)
    if how == "inner":
        return joined
    extra = [c for c in right.columns if c not in keys]
    nulls = left.where(null_key).select(
        *keys,
        *[c for c in left.columns if c not in keys],
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra],
    )
    return joined.unionByName(nulls)
