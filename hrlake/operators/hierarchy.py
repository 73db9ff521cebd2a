"""Management hierarchy: top manager, depth, report counts and broken or circular chains.

Every employee keeps one pointer up the chain of managers. A round lets it jump as far again as it has come, so a chain
of length n takes about log2(n) rounds, and the table keeps one row per employee however deep the organisation is. Those
who report to an employee are summed the same way: the ones reached so far, and the ones that each employee whose pointer
ends here has reached. Every round writes a checkpoint, so lineage stays short and a lost executor replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.operators.joins import lookup_join


def manager_edges(emp: DataFrame) -> DataFrame:
    """One (employee_id, manager_id) per employee (the lowest manager id should an id repeat)."""
    return (
        emp.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("manager_id").alias("manager_id"))
    )


def follow_managers(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Follow every chain in ``edges`` (employee_id, manager_id) to its end; also whether some chain has none.

    Adds ``last`` (id and depth of the last employee of the chain, and whether their manager is missing; NULL if the
    chain has no end), ``passing`` (chains through the employee, their own included; not for members of a cycle),
    ``next`` (a member of the cycle that a chain without end leads to, else NULL) and ``least`` (for members of a cycle,
    its smallest id).
    """
    known = edges.select(F.col("employee_id").alias("manager_id"), F.col("employee_id").alias("next"))
    ends = F.struct(F.col("employee_id").alias("id"), F.lit(0).alias("depth"), F.col("manager_id").isNotNull().alias("broken"))
    state = lookup_join(edges, known, "manager_id").select(
        "employee_id", "manager_id", "next",
        F.when(F.col("next").isNull(), ends).alias("last"),
        F.lit(1).cast("bigint").alias("passing"),
        F.col("employee_id").alias("least"),
        F.lit(True).alias("changed"),
    ).checkpoint()
    reach, before = 1, None
    while True:
        on_the_way = state.where("next IS NOT NULL")
        now = on_the_way.agg(F.count("*"), F.count_distinct("next"), F.max("changed")).first()
        # Without a change in a whole round, only cycles and chains into them are left, and all pointers are within cycles.
        if not now[0] or (now[:2] == before and not now[2]):
            return state, now[0] > 0
        before = now[:2]
        far = state.select(
            F.col("employee_id").alias("next"), F.col("next").alias("far_next"), F.col("last").alias("far_last"), F.col("least").alias("far_least")
        )
        reached = on_the_way.groupBy(F.col("next").alias("employee_id")).agg(F.sum("passing").alias("reached"))
        further = F.struct(F.col("far_last.id").alias("id"), (F.col("far_last.depth") + reach).alias("depth"), F.col("far_last.broken").alias("broken"))
        state = lookup_join(lookup_join(state, far, "next"), reached, "employee_id").select(
            "employee_id", "manager_id", F.col("far_next").alias("next"),
            F.coalesce("last", F.when(F.col("far_last").isNotNull(), further)).alias("last"),
            (F.col("passing") + F.coalesce("reached", F.lit(0))).alias("passing"),
            F.least("least", "far_least").alias("least"),
            F.coalesce(F.col("far_least") < F.col("least"), F.lit(False)).alias("changed"),
        ).checkpoint()
        reach *= 2


def cycle_sizes(state: DataFrame) -> DataFrame:
    """(employee_id, circling) for every member of a cycle: how many chains lead into the cycle, its members' included."""
    lost = state.where("next IS NOT NULL")
    members = lookup_join(lost.select(F.col("next").alias("employee_id")).distinct(), state.select("employee_id", "least"), "employee_id", how="inner")
    led = lookup_join(lost.select("next"), members.withColumnRenamed("employee_id", "next"), "next", how="inner")
    return lookup_join(members, led.groupBy("least").agg(F.count("*").alias("circling")), "least", how="inner").select("employee_id", "circling")


def reporting_lines(emp: DataFrame) -> DataFrame:
    """Per employee: top manager and depth when the chain ends at a top, else 'broken' or 'cycle'."""
    state, circular = follow_managers(manager_edges(emp))
    direct = state.where("manager_id IS NOT NULL").groupBy(F.col("manager_id").alias("employee_id")).agg(
        F.count("*").alias("direct_reports")
    )
    lines = lookup_join(state, direct, "employee_id")
    through = F.col("passing")
    if circular:
        lines = lookup_join(lines, cycle_sizes(state), "employee_id")
        through = F.coalesce("circling", through)
    ok = ~F.col("last.broken")
    return lines.select(
        "employee_id", "manager_id",
        F.when(ok, F.col("last.id")).alias("top_manager_id"),
        F.when(ok, F.col("last.depth")).alias("depth"),
        F.when(F.col("last").isNull(), "cycle").when(ok, "ok").otherwise("broken").alias("chain_status"),
        F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
        (through - 1).alias("total_reports"),
    )
