"""Hiring questions that need more than grouped sums: ranges, fair comparisons, routes, and who may be hired next."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions.parse import norm
from hrlake.operators.metrics import pct, valid_hire
from hrlake.operators.silver import canonical_stage, stage_rank


# Conversion ranges ----------------------------------------------------------------

def resampled_hires(n: int, hires: int, shares: tuple[float, ...]) -> list[int]:
    """Percentiles of the hires among ``n`` applications drawn anew from ``n`` of which ``hires`` were hired.

    Such a draw has a binomial number of hires, so its distribution is added up outright instead of being simulated.
    """
    if hires in (0, n):
        return [hires] * len(shares)
    p = hires / n
    reach = math.ceil(12 * math.sqrt(n * p * (1 - p))) + 12
    k = np.arange(max(hires - reach, 0), min(hires + reach, n) + 1, dtype=float)
    chance = np.concatenate([[0.0], np.cumsum(np.log((n - k[:-1]) / (k[:-1] + 1)) + math.log(p / (1 - p)))])
    upto = np.cumsum(np.exp(chance - chance.max()))
    return [int(k[np.searchsorted(upto, share * upto[-1])]) for share in shares]


def conversion_ranges(apps: DataFrame, low: float = 0.025, high: float = 0.975) -> DataFrame:
    """Conversion of each channel with the range that resampling its applications gives."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bounds = [resampled_hires(int(n), int(h), (low, high)) for n, h in zip(rows["applications"], rows["hires"], strict=True)]
            yield rows.assign(low=[b[0] for b in bounds], high=[b[1] for b in bounds])

    counted = apps.groupBy("source").agg(F.count("*").alias("applications"), F.count_if("hired").alias("hires"))
    found = counted.mapInPandas(ranges, "source string, applications long, hires long, low long, high long")
    rate = lambda c: pct(F.col(c), F.col("applications"))
    return found.select("source", "applications", "hires", rate("hires").alias("conversion_rate_pct"), rate("low").alias("low_pct"), rate("high").alias("high_pct"))


# Adjusted time to hire ------------------------------------------------------------

def adjusted_time_to_hire(fa: DataFrame, params: Params = DEFAULT, least_hires: int = 5) -> DataFrame:
    """Recruiters' mean days to hire, after allowing for the departments and job levels they hire for.

    Least squares with an effect for each recruiter, department and level.  Hires are first summed by these three.  The
    recruiters' effects, of which there may be many, are eliminated from the equations, which leaves a small system for
    departments and levels; of equally good solutions the one with the smallest effects is taken.
    """
    hires = fa.where(valid_hire(params) & F.col("recruiter_id").isNotNull())
    kinds = F.array(F.concat(F.lit("d"), F.coalesce(F.concat(F.lit("="), "department"), F.lit(""))), F.concat(F.lit("l"), F.coalesce(F.concat(F.lit("="), "job_level"), F.lit(""))))
    cells = hires.groupBy("recruiter_id", kinds.alias("kinds")).agg(F.count("*").alias("n"), F.sum("days_to_hire").alias("days"))
    recruiters = cells.groupBy("recruiter_id").agg(
        F.sum("n").alias("total_hires"), F.sum("days").alias("days"), F.collect_list(F.struct("kinds", "n", "days")).alias("cells")
    ).checkpoint()
    names = [r[0] for r in cells.select(F.explode("kinds").alias("kind")).distinct().orderBy("kind").collect()]  # departments and levels
    place = {name: k for k, name in enumerate(names)}

    def shares(found: list) -> np.ndarray:
        """A recruiter's hires by department and level."""
        counts = np.zeros(len(names))
        for cell in found:
            for kind in cell["kinds"]:
                counts[place[kind]] += cell["n"]
        return counts

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(names), len(names) + 1))
        for rows in batches:
            for n, days, found in zip(rows["total_hires"], rows["days"], rows["cells"], strict=True):
                for cell in found:
                    at = [place[kind] for kind in cell["kinds"]]
                    total[np.ix_(at, at)] += cell["n"]
                    total[at, -1] += cell["days"]
                counts = shares(found)
                total -= np.outer(counts, np.append(counts, days)) / n
        yield pd.DataFrame({"row": range(len(names)), "values": list(total)})

    parts = recruiters.mapInPandas(equations, "row int, values array<double>").toPandas()  # a small matrix from each partition
    size = len(names)
    system = np.zeros((size, size + 1))
    for row, values in zip(parts["row"], parts["values"], strict=True):
        system[row] += values
    effects = np.linalg.pinv(system[:, :-1], rcond=1e-10, hermitian=True) @ system[:, -1] if size else np.zeros(0)

    def recruiter_effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            explained = np.array([shares(found) @ effects for found in rows["cells"]])
            yield pd.DataFrame({"recruiter_id": rows["recruiter_id"], "total_hires": rows["total_hires"], "days": rows["days"], "effect": (rows["days"] - explained) / rows["total_hires"]})

    found = recruiters.mapInPandas(recruiter_effects, "recruiter_id string, total_hires long, days long, effect double").checkpoint()
    level = found.agg((F.sum(F.col("days") - F.col("effect") * F.col("total_hires")) / F.sum("total_hires")).alias("level")).first()[0]
    return found.where(F.col("total_hires") >= least_hires).select(
        "recruiter_id", "total_hires", (F.col("days") / F.col("total_hires")).alias("avg_days_to_hire"), (F.col("effect") + F.lit(level)).alias("adjusted_days")
    )


# Stage paths ----------------------------------------------------------------------

def common_stage_paths(events: DataFrame, apps: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Runs of stages that at least ``least_share`` of all applications went through, and how often they lead to a hire.

    Equal histories are counted once with a weight.  Paths grow by one stage at a time, and only where both shorter paths
    within are common, since a path is never more common than its parts.
    """
    once = events.where("application_id IS NOT NULL AND to_stage IS NOT NULL").groupBy("application_id", "event_id").agg(F.min(F.struct("event_date", "to_stage")).alias("e"))
    step = F.struct(F.col("e.event_date").isNotNull(), F.col("e.event_date"), F.coalesce("event_id", F.lit("")), F.col("e.to_stage").alias("stage"))
    stages = F.transform(F.array_sort(F.collect_list(step)), lambda s: s["stage"])
    histories = once.groupBy("application_id").agg(stages.alias("stages"))
    hired = apps.where("hired").select("application_id", F.lit(1).alias("hired")).distinct()
    counted = histories.join(hired, "application_id", "left").groupBy("stages").agg(F.count("*").alias("n"), F.count("hired").alias("hires"))
    counted = counted.withColumn("history", F.xxhash64("stages")).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0

    places = counted.select("history", "n", "hires", F.posexplode("stages").alias("at", "stage")).withColumn("path", F.array("stage"))
    order, found, length = Window.partitionBy("history").orderBy("at"), [], 1
    while True:
        following = F.lead(F.struct("at", "stage")).over(order)
        longer = places.withColumn("next", following).where(F.col("next.at") == F.col("at") + 1)
        # The next place's path continues this one, so its last stage is the new one.
        longer = longer.select("history", "n", "hires", "at", F.col("next.stage").alias("stage"), F.concat("path", F.array("next.stage")).alias("path"))
        common = longer.dropDuplicates(["history", "path"]).groupBy("path").agg(F.sum("n").alias("applications"), F.sum("hires").alias("hires"))
        common = common.where(F.col("applications") >= least_share * total).checkpoint()
        length += 1
        if common.isEmpty():
            break
        found.append(common)
        places = longer.join(common.select("path"), "path", "left_semi").checkpoint()
    found = found or [common]
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    return paths.select(
        F.array_join("path", " > ").alias("path"), F.size("path").alias("stages"), "applications",
        (F.col("applications") * 100.0 / F.lit(float(total or 1))).alias("share_pct"), pct(F.col("hires"), F.col("applications")).alias("hire_rate_pct"),
    )


# Pipeline outlook -----------------------------------------------------------------

def is_closed() -> Column:
    return F.coalesce("hired", F.lit(False)) | F.coalesce("rejected", F.lit(False)) | F.coalesce("withdrawn", F.lit(False))


def expected_hires(apps: DataFrame, jobs: DataFrame, events: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Hires that the applications in progress will bring per department, by the hire rate of the stage they are in."""
    reached = events.select("application_id", F.col("to_stage").alias("stage")).distinct()
    closed = apps.where(is_closed()).select("application_id", F.coalesce("hired", F.lit(False)).cast("double").alias("hired"))
    rates = closed.join(reached, "application_id").groupBy("stage").agg(F.avg("hired").alias("rate"))
    waiting = apps.where(~is_closed()).select("job_id", canonical_stage("current_stage").alias("stage"))
    in_progress = waiting.join(jobs.where("status = 'open'").select("job_id", "department"), "job_id").groupBy("department", "stage").agg(F.count("*").alias("n"))
    by_department = in_progress.join(rates, "stage", "left").groupBy(F.col("department").alias("of")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("rate", F.lit(0.0))).alias("expected")
    )
    return requisitions.join(by_department, F.col("department").eqNullSafe(F.col("of")), "left").select(
        "department", F.coalesce("n", F.lit(0)).cast("bigint").alias("applications_in_progress"), F.coalesce("expected", F.lit(0.0)).alias("expected_hires"), "open_headcount"
    )


def past_finalists(jobs: DataFrame, apps: DataFrame, events: DataFrame, most: int = 20) -> DataFrame:
    """For each open requisition the earlier candidates who came furthest for the same role but were not hired.

    Finalists are ranked once for each role.  A requisition looks up as many places of its role's list as it needs to fill
    ``most`` positions whatever own applicants stand there, so requisitions are never paired with all finalists.
    """
    role = ["role_title", "role_level"]
    roles = jobs.select("job_id", "status", norm("job_title").alias("role_title"), norm("job_level").alias("role_level")).where("role_title IS NOT NULL AND role_level IS NOT NULL")
    furthest = events.select("application_id", stage_rank("to_stage").alias("stage_rank")).groupBy("application_id").agg(F.max("stage_rank").alias("stage_rank"))
    final = furthest.where(F.col("stage_rank") >= stage_rank("'Final Panel Interview'"))
    hired = apps.where("hired").select("candidate_id").distinct()
    lost = apps.where((F.col("rejected") | F.col("withdrawn")) & ~F.coalesce("hired", F.lit(False)) & F.col("candidate_id").isNotNull())
    best = [F.col("stage_rank").desc(), F.col("application_date").desc_nulls_last(), F.col("application_id")]
    finalists = lost.join(final, "application_id").join(hired, "candidate_id", "left_anti").join(roles.select("job_id", *role), "job_id")
    one = finalists.withColumn("k", F.row_number().over(Window.partitionBy(*role, "candidate_id").orderBy(*best))).where("k = 1")
    ranked = one.select(*role, "candidate_id", "application_id", "stage_rank", "application_date", F.row_number().over(Window.partitionBy(*role).orderBy(*best)).alias("place")).checkpoint()
    wanted = roles.where("status = 'open'").select("job_id", *role)
    own = apps.select("job_id", "candidate_id").distinct().join(wanted, "job_id").join(ranked.select(*role, "candidate_id", "place"), [*role, "candidate_id"]).select("job_id", "place")
    reach = wanted.join(own.groupBy("job_id").agg(F.count("*").alias("own")), "job_id", "left").withColumn("last", F.lit(most) + F.coalesce("own", F.lit(0)))
    places = reach.select("job_id", *role, F.explode(F.sequence(F.lit(1), F.col("last").cast("int"))).alias("place"))
    suited = places.join(own, ["job_id", "place"], "left_anti").join(ranked, [*role, "place"])
    position = F.row_number().over(Window.partitionBy("job_id").orderBy("place"))
    return suited.withColumn("position", position).where(F.col("position") <= most).select("job_id", "position", "candidate_id", "application_id", "stage_rank", "application_date")
