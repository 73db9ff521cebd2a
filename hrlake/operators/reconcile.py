"""Reconciliation jobs for the documented data-quality issues.

These go beyond the default cleaning: dates resolved from context, unmapped
values listed for review, duplicate records paired, impossible sequences and
stale requisitions reported, employees linked to candidates, the finance plan
completed and split between departments, and a per-issue quality report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions import lookups as L
from hrlake.functions.dates import quarter_end, quarter_labels
from hrlake.functions.parse import day_first, is_ambiguous_slash, lookup, mixed_date, month_first, norm
from hrlake.operators.components import components
from hrlake.operators.joins import by_shuffle, lookup_join
from hrlake.operators.silver import canonical_source, stage_rank


def application_dates(apps: DataFrame) -> DataFrame:
    """One application_date per application id (the earliest, should an id repeat)."""
    return (
        apps.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(F.min("application_date").alias("application_date"))
    )


# Ambiguous dates ------------------------------------------------------------

def resolve_ambiguous_dates(raw_events: DataFrame, apps: DataFrame) -> DataFrame:
    """Pick the reading of an ambiguous slash date that fits the application's other dates.

    Bounds come from the same application's unambiguous event dates, ordered by
    event_id: the latest among earlier events (else the application date) and
    the earliest among later ones.  Exactly one fitting reading resolves it.
    An event without an application has no bounds.
    """
    ev = raw_events.select(
        "event_id", "application_id", F.col("event_date").alias("raw_event_date"),
        is_ambiguous_slash("event_date").alias("_amb"),
        mixed_date("event_date").alias("_parsed"),
        day_first("event_date").alias("_dm"),
        month_first("event_date").alias("_md"),
    )
    known = F.when(~F.col("_amb"), F.col("_parsed"))
    order = Window.partitionBy("application_id", F.when(F.col("application_id").isNull(), F.col("event_id"))).orderBy("event_id")
    bounded = ev.withColumn("_lo", F.max(known).over(order.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "_hi", F.min(known).over(order.rowsBetween(1, Window.unboundedFollowing))
    )
    amb = bounded.where("_amb").join(by_shuffle(application_dates(apps)), "application_id", "left")
    amb = amb.withColumn("lower_bound", F.coalesce("_lo", "application_date"))
    lo, hi = F.col("lower_bound"), F.col("_hi")

    def fits(d: str) -> Column:
        c = F.col(d)
        return F.coalesce(c.isNotNull() & (lo.isNull() | (c >= lo)) & (hi.isNull() | (c <= hi)), F.lit(False))

    amb = amb.withColumn("_fd", fits("_dm")).withColumn("_fm", fits("_md"))
    one = F.col("_fd") != F.col("_fm")
    return amb.select(
        "event_id", "application_id", "raw_event_date", "lower_bound", F.col("_hi").alias("upper_bound"),
        F.when(one, F.when(F.col("_fd"), F.col("_dm")).otherwise(F.col("_md"))).alias("event_date"),
        F.when(one, F.lit("")).otherwise(F.lit("DATE_AMBIGUOUS")).alias("date_flag"),
    ).dropDuplicates(["event_id"])


# Unmapped values --------------------------------------------------------------

def review_unmapped(raw_events: DataFrame, raw_apps: DataFrame) -> DataFrame:
    """Raw stage and source texts that no alias maps, with how often each occurs."""
    known_stages = list(L.stage_aliases())
    stages = raw_events.select(F.inline(F.array(
        F.struct(F.col("from_stage").alias("v")), F.struct(F.col("to_stage").alias("v"))
    ))).where(F.col("v").isNotNull() & ~norm("v").isin(known_stages))
    stage_rows = stages.groupBy(F.trim("v").alias("raw_value")).agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit("stage").alias("kind"), "raw_value", F.lit("UNMAPPED_STAGE").alias("flag"), "occurrences"
    )
    src = F.col("source")
    sources = raw_apps.where(
        src.isNotNull() & (canonical_source("source") == L.OTHER_SOURCE) & (norm("source") != "other")
    )
    source_rows = sources.groupBy(F.trim(src).alias("raw_value")).agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit("source").alias("kind"), "raw_value", F.lit("UNMAPPED_SOURCE").alias("flag"), "occurrences"
    )
    return stage_rows.unionByName(source_rows).orderBy("kind", F.col("occurrences").desc(), "raw_value")


def refine_linkedin_source(apps: DataFrame) -> DataFrame:
    """Split LinkedIn applications into Organic, Paid and Recruiter by source subtype."""
    linkedin = ["LinkedIn Organic", "LinkedIn Paid", "LinkedIn Recruiter"]
    sub = F.lower(F.col("source_subtype"))
    refined = (
        F.when(sub.contains("recruiter") | sub.contains("inmail"), F.lit("LinkedIn Recruiter"))
        .when(sub.contains("sponsored") | sub.contains("paid"), F.lit("LinkedIn Paid"))
        .when(sub.isNotNull(), F.lit("LinkedIn Organic"))
        .otherwise(F.col("source"))
    )
    return apps.where(F.col("source").isin(linkedin)).select(
        "application_id", "source", "source_subtype", refined.alias("refined_source"),
        (refined != F.col("source")).alias("changed"),
    )


# Duplicate candidate pairs ------------------------------------------------------

def person_name(first: str = "first_name", last: str = "last_name") -> Column:
    """lower(trim(first)) + ' ' + lower(trim(last)), NULL parts read as ''."""
    return F.expr(f"concat(lower(trim(coalesce({first}, ''))), ' ', lower(trim(coalesce({last}, ''))))")


def similar_names(names: DataFrame, min_score: float = 85.0) -> DataFrame:
    """Pairs of different names under one email that are at least ``min_score`` similar.

    ``names`` has each (email, name) once; the result has (email, name, other_name, similarity), each pair once, where
    similarity = 100 * (longer length - edit distance) / longer length.

    Not every pair of an address is compared.  Let k be the most edits that the longer name allows.  Cut into k + 1
    pieces, it has a piece that no edit touches, and the other name holds that piece shifted by at most k places.  So
    names meet only where they share an email, a length, a piece number and its text, and no pair is lost.  Names that are
    alone under their email have no pair and are not cut.
    """
    if not 0 < min_score <= 100:
        raise ValueError("min_score must be above 0 and at most 100")
    share = (100.0 - min_score) / 100.0
    most = f"CAST(floor(length * {share!r} + 1e-9) AS INT)"
    pieces = (f"explode(transform(sequence(0, {most}), i -> struct(i AS piece, CAST(floor(i * length / ({most} + 1)) AS INT) AS at, "
              f"CAST(floor((i + 1) * length / ({most} + 1)) AS INT) AS upto))) AS p")
    shared = names.groupBy("email").agg(F.count("*").alias("n")).where("n > 1").select("email")
    own = names.join(by_shuffle(shared), "email", "left_semi").selectExpr("email", "name", "char_length(name) AS length")
    longer = own.selectExpr("email", "name", "length", pieces).selectExpr(
        "email", "name", "length", "p.piece", "substring(name, p.at + 1, p.upto - p.at) AS part"
    )
    # The other name, read as the shorter one of every length that it may be compared with.
    lengths = f"explode(sequence(own, greatest(own, CAST(ceil(own / {min_score / 100.0!r}) AS INT)))) AS length"
    shifts = (f"explode(array_distinct(transform(filter(sequence(-{most}, {most}), s -> p.at + s >= 0 AND p.upto + s <= own), "
              "s -> substring(name, p.at + s + 1, p.upto - p.at)))) AS part")
    shorter = (
        own.selectExpr("email", "name AS name", "length AS own").selectExpr("email", "name", "own", lengths)
        .where(f"length - own <= {most}").selectExpr("email", "name", "own", "length", pieces)
        .selectExpr("email", "name AS other", "own", "length", "p.piece", shifts)
    )
    met = longer.join(by_shuffle(shorter), ["email", "length", "piece", "part"]).where("own < length OR name < other")
    near = met.select("email", "name", "other", "length").distinct().withColumn(
        "similarity", (F.col("length") - F.levenshtein("name", "other")).cast("double") * 100.0 / F.col("length")
    )
    return near.where(F.col("similarity") >= min_score).select("email", "name", F.col("other").alias("other_name"), "similarity")


def named_candidates(candidates: DataFrame) -> DataFrame:
    """(candidate_id, email, name) of the records with an email."""
    return candidates.where(F.col("email").isNotNull()).select("candidate_id", "email", person_name().alias("name"))


def duplicate_candidate_pairs(candidates: DataFrame, min_score: float = 85.0) -> DataFrame:
    """Pairs of records with the same email and names at least ``min_score`` similar.

    Names are compared once however many records bear them; records are paired only in the result.
    """
    rec = named_candidates(candidates)
    alike = similar_names(rec.select("email", "name").distinct(), min_score)
    other = rec.select("email", F.col("candidate_id").alias("_other"), F.col("name").alias("other_name"))
    same = rec.join(by_shuffle(other.withColumnRenamed("other_name", "name")), ["email", "name"]).where("candidate_id < _other").select(
        "candidate_id", F.col("_other").alias("partner_id"), "email", F.lit(100.0).alias("similarity")
    )
    near = alike.join(by_shuffle(rec), ["email", "name"]).join(by_shuffle(other), ["email", "other_name"]).select(
        F.least("candidate_id", "_other").alias("candidate_id"), F.greatest("candidate_id", "_other").alias("partner_id"),
        "email", "similarity",
    )
    return same.unionByName(near)


def candidate_groups(candidates: DataFrame, min_score: float = 85.0) -> DataFrame:
    """The group of probable duplicates that each candidate record belongs to, linked directly or through others.

    Records of one email and name count as one node with a weight, so a name on many records costs no pairs.  Groups
    are proposals for review: nothing is merged.
    """
    rec = named_candidates(candidates)
    nodes = rec.groupBy("email", "name").agg(F.count("*").alias("records"), F.min("candidate_id").alias("first_id"))
    nodes = nodes.checkpoint()
    alike = similar_names(nodes.select("email", "name"), min_score)
    ends = nodes.select("email", F.col("name").alias("other_name"), F.col("first_id").alias("b"), F.col("records").alias("b_records"))
    links = alike.join(by_shuffle(nodes), ["email", "name"]).join(by_shuffle(ends), ["email", "other_name"]).select(
        F.col("first_id").alias("a"), "b", F.col("records").alias("a_records"), "b_records"
    ).checkpoint()
    both = links.select(F.col("a").alias("first_id"), F.col("b_records").alias("n")).unionByName(
        links.select(F.col("b").alias("first_id"), F.col("a_records").alias("n"))
    )
    linked = both.groupBy("first_id").agg(F.sum("n").alias("_near"))
    roots = components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    placed = nodes.join(by_shuffle(roots), "first_id", "left")
    placed = placed.withColumn("group_id", F.coalesce("root", "first_id")).join(by_shuffle(linked), "first_id", "left")
    sizes = placed.groupBy("group_id").agg(F.sum("records").alias("group_size"))
    placed = placed.join(by_shuffle(sizes), "group_id").select(
        "email", "name", "group_id", "group_size", (F.col("records") - 1 + F.coalesce("_near", F.lit(0))).alias("direct_links")
    )
    alone = candidates.where(F.col("email").isNull()).select(
        "candidate_id", F.col("candidate_id").alias("group_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(0).cast("bigint").alias("direct_links"),
    )
    return rec.join(by_shuffle(placed), ["email", "name"]).select(*alone.columns).unionByName(alone)


# Sequence violations --------------------------------------------------------------

def sequence_violations(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Events dated before their application, or before any earlier stage of it.

    "Earlier" is the order (stage rank, event_id) within the application.
    """
    rank = stage_rank("to_stage")
    ev = events.where(F.col("event_date").isNotNull() & rank.isNotNull() & F.col("application_id").isNotNull())
    earlier = Window.partitionBy("application_id").orderBy(rank, "event_id").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_latest", F.max("event_date").over(earlier)).join(by_shuffle(application_dates(apps)), "application_id", "left")
    violation = (
        F.when(F.col("event_date") < F.col("application_date"), F.lit("BEFORE_APPLICATION"))
        .when(F.col("event_date") < F.col("_latest"), F.lit("BEFORE_EARLIER_STAGE"))
    )
    return (
        ev.select("event_id", "application_id", "to_stage", "event_date", violation.alias("violation"))
        .where(F.col("violation").isNotNull())
        .dropDuplicates(["event_id"])
    )


# Requisitions -------------------------------------------------------------------

def reconcile_requisitions(jobs: DataFrame, fa: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open requisitions with a confirmed hire: (corrected job table, change log)."""
    hires = (
        fa.where(F.col("hired") & F.col("hired_date").isNotNull() & F.col("job_key").isNotNull())
        .groupBy(F.col("job_key").alias("job_id"))
        .agg(F.count(F.lit(1)).alias("confirmed_hires"), F.max("hired_date").alias("derived_close_date"))
    )
    open_jobs = jobs.where(F.col("status") == "open")
    log = lookup_join(open_jobs, by_shuffle(hires), "job_id", how="inner").select(
        "job_id", F.lit("open").alias("old_status"), F.lit("filled").alias("new_status"),
        F.lit("STATUS_MISMATCH").alias("flag"), "confirmed_hires", "derived_close_date",
        F.col("requisition_close_date").alias("old_close_date"),
    )
    changes = log.select("job_id", "new_status", "derived_close_date", F.col("flag").alias("_flag"))
    fixed = lookup_join(jobs, by_shuffle(changes), "job_id").select(
        *[c for c in jobs.columns if c not in ("status", "requisition_close_date")],
        F.coalesce("new_status", "status").alias("status"),
        F.when(F.col("_flag").isNotNull(), F.col("derived_close_date"))
        .otherwise(F.col("requisition_close_date")).alias("requisition_close_date"),
        F.coalesce(F.col("_flag"), F.lit("")).alias("dq_status_flag"),
    )
    return fixed.select(*jobs.columns, "dq_status_flag"), log


# Stage skips ---------------------------------------------------------------------

def application_skips(events: DataFrame) -> DataFrame:
    jump = stage_rank("to_stage") - stage_rank("from_stage")
    return (
        events.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("dq_stage_skip_flag") != "").alias("skip_events"),
            F.max(jump).cast("int").alias("max_jump"),
        )
        .select("application_id", "event_count", "skip_events", (F.col("skip_events") > 0).alias("has_stage_skip"), "max_jump")
    )


# Salaries ------------------------------------------------------------------------

def pay_bands(spark) -> DataFrame:
    return spark.createDataFrame(
        L.PAY_BANDS, "location_country string, job_level string, band_low int, band_high int, band_currency string"
    )


def review_salaries(emp: DataFrame, floor: int = 15000) -> DataFrame:
    """Low annual salaries: a probable monthly entry when twelve times fits the pay band.

    The recorded annual amount is taken before the silver conversion (a
    converted row is divided back by twelve); rows recorded as monthly are not
    reviewed.  A salary is compared only with bands in its own currency; without
    one it needs a review.  The band table is a fixed literal, joined by broadcast.
    """
    recorded = F.when(F.col("salary_dq_flag") == "PROBABLE_MONTHLY_CONVERTED", F.col("salary_amount") / 12).otherwise(
        F.col("salary_amount")
    )
    low = emp.where((F.col("salary_dq_flag") != "MONTHLY_CONVERTED") & (recorded < floor)).select(
        "employee_id", "location_country", F.lower(F.trim("job_level")).alias("job_level"),
        recorded.cast("decimal(12,2)").alias("recorded_annual_amount"), "salary_currency",
    )
    bands = F.broadcast(pay_bands(emp.sparkSession).withColumnRenamed("band_currency", "salary_currency"))
    j = low.join(bands, ["location_country", "job_level", "salary_currency"], "left")
    x12 = F.col("recorded_annual_amount") * 12
    fits = F.coalesce(x12.between(F.col("band_low"), F.col("band_high")), F.lit(False))
    return j.select(
        "employee_id", "location_country", "job_level", "recorded_annual_amount", "salary_currency",
        x12.cast("decimal(14,2)").alias("amount_times_12"), "band_low", "band_high",
        F.when(fits, F.lit("PROBABLE_MONTHLY_ENTRY")).otherwise(F.lit("SALARY_REVIEW_NEEDED")).alias("review_flag"),
    )


# Employee to candidate links -------------------------------------------------------

def link_employees(
    emp: DataFrame, candidates: DataFrame, apps: DataFrame, offers: DataFrame, days: int = 7
) -> DataFrame:
    """Link employees without a candidate ID to same-name candidates.

    Confirmation needs an accepted offer of the candidate within ``days`` of the
    hire date.  Accepted offers are reduced to the lowest candidate per
    (name, acceptance date), and each employee probes the 2*days+1 dates around
    its hire date, so a name shared by many people never multiplies into pairs.
    """
    staff = emp.where(F.col("ats_candidate_id").isNull()).select(
        "employee_id", person_name().alias("name"), "hire_date"
    )
    cands = candidates.select("candidate_id", person_name().alias("name"))
    per_name = cands.where(F.col("candidate_id").isNotNull()).groupBy("name").agg(
        F.count_distinct("candidate_id").alias("candidate_matches"), F.min("candidate_id").alias("_first")
    )
    accepted = offers.where((norm("offer_status") == "accepted") & F.col("accepted_date").isNotNull()).select(
        "application_id", "accepted_date"
    )
    acc = lookup_join(accepted, by_shuffle(apps.select("application_id", "candidate_id")), "application_id", how="inner")
    acc = lookup_join(acc, by_shuffle(cands), "candidate_id", how="inner")
    acc = acc.groupBy("name", F.col("accepted_date").alias("day")).agg(F.min("candidate_id").alias("_cand"))
    probes = staff.where(F.col("hire_date").isNotNull()).select(
        "employee_id", "name",
        F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("_off"), "hire_date",
    ).select("employee_id", "name", F.date_add("hire_date", F.col("_off")).alias("day"), F.abs("_off").alias("_gap"))
    confirmed = lookup_join(probes, by_shuffle(acc), ["name", "day"], how="inner").groupBy("employee_id").agg(
        F.min(F.struct("_gap", "_cand")).alias("_best")
    )
    linked = lookup_join(staff, by_shuffle(per_name), "name", how="inner")
    linked = lookup_join(linked, by_shuffle(confirmed), "employee_id")
    ok = F.col("_best").isNotNull()
    return linked.select(
        "employee_id",
        F.when(ok, F.col("_best._cand")).otherwise(F.col("_first")).alias("candidate_id"),
        F.when(ok, F.lit("CONFIRMED")).otherwise(F.lit("PROBABLE_MATCH")).alias("match_status"),
        F.when(ok, F.col("_best._gap")).cast("int").alias("gap_days"),
        "candidate_matches",
    )


# Headcount at dates, plan allocation and completion ------------------------------------

def headcount_at(emp: DataFrame, dept: Column, markers: DataFrame) -> DataFrame:
    """Staff employed on each marker date per department.

    ``markers`` has (department, day, and any other columns).  An employee counts
    on day d when start_date <= d and termination_date is NULL or after d.
    Employment is first reduced to +1/-1 changes per (department, date), then a
    running sum per department is read off at each marker, so the work grows
    with the number of distinct dates, not employees times dates.
    """
    e = emp.where(F.col("start_date").isNotNull()).select(dept.alias("department"), "start_date", "termination_date")
    changes = e.select("department", F.col("start_date").alias("day"), F.lit(1).alias("delta")).unionByName(
        e.where(F.col("termination_date").isNotNull()).select(
            "department", F.col("termination_date").alias("day"), F.lit(-1).alias("delta")
        )
    ).groupBy("department", "day").agg(F.sum("delta").alias("delta"))
    marks = markers.select("department", "day").distinct()
    series = changes.select("department", "day", "delta", F.lit(0).alias("_m")).unionByName(
        marks.select("department", "day", F.lit(0).cast("bigint").alias("delta"), F.lit(1).alias("_m"))
    )
    w = Window.partitionBy("department").orderBy("day", "_m").rowsBetween(Window.unboundedPreceding, 0)
    at = series.withColumn("headcount", F.sum("delta").over(w)).where(F.col("_m") == 1).select(
        "department", "day", F.col("headcount").cast("bigint")
    )
    m, a = markers.alias("m"), at.alias("a")
    cond = F.col("m.department").eqNullSafe(F.col("a.department")) & (F.col("m.day") == F.col("a.day"))
    return m.join(a, cond, "left").select(
        "m.*", F.coalesce(F.col("a.headcount"), F.lit(0)).cast("bigint").alias("headcount")
    )


def headcount_at_quarter_end(emp: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Staff on each quarter's last day per finance department (plus unmapped staff as NULL)."""
    spark = emp.sparkSession
    quarters = quarter_labels(*params.headcount_quarters)
    finance_names = [f for f, _label in L.FINANCE_DEPARTMENTS]
    fin = lookup(L.canonical_to_finance(), "department_canonical")
    rows = [(f, q) for f in finance_names + [None] for q in quarters]
    markers = spark.createDataFrame(rows, "department string, quarter string").withColumn(
        "day", quarter_end("quarter")
    )
    hc = headcount_at(emp, fin, markers)
    return hc.where(F.col("department").isNotNull() | (F.col("headcount") != 0)).select(
        F.col("department").alias("finance_department"), "quarter", F.col("day").alias("quarter_end"), "headcount"
    )


def allocate_plan(plan: DataFrame, emp: DataFrame) -> DataFrame:
    """Split joint finance plan rows between their member departments by quarter-end staff.

    Shares follow each member's headcount on the quarter's last day (equal
    halves when both are 0); the whole heads are split by largest remainder,
    ties to the alphabetically first name, so the parts sum to the plan total.
    """
    members = F.create_map(*[x for k, v in L.JOINT_DEPARTMENTS.items() for x in (F.lit(k), F.array(*[F.lit(m) for m in sorted(v)]))])
    p = plan.select(
        "plan_id", "quarter", "department_canonical", F.col("headcount_total_approved").alias("_total"),
        F.try_element_at(members, F.col("department_canonical")).alias("_members"),
    )
    single = p.where(F.col("_members").isNull()).select(
        "plan_id", "quarter", F.col("department_canonical").alias("department"), F.lit(1.0).alias("share"),
        F.col("_total").cast("int").alias("allocated_approved"), F.lit(False).alias("is_approximate"),
    )
    joint = p.where(F.col("_members").isNotNull()).select(
        "plan_id", "quarter", "_total", F.explode("_members").alias("department"),
        quarter_end("quarter").alias("day"),
    )
    staffed = headcount_at(emp, F.col("department_canonical"), joint)
    w = Window.partitionBy("plan_id")
    s = staffed.withColumn("_sum", F.sum("headcount").over(w)).withColumn("_k", F.count(F.lit(1)).over(w))
    num = F.when(F.col("_sum") > 0, F.col("headcount")).otherwise(F.lit(1))
    den = F.when(F.col("_sum") > 0, F.col("_sum")).otherwise(F.col("_k"))
    s = s.withColumn("_num", num).withColumn("_den", den)
    s = s.withColumn("_exact", F.col("_total") * F.col("_num")).withColumn(
        "_floor", F.floor(F.col("_exact") / F.col("_den"))
    ).withColumn("_rem", F.col("_exact") - F.col("_floor") * F.col("_den"))
    s = s.withColumn("_left", F.col("_total") - F.sum("_floor").over(w)).withColumn(
        "_rank", F.row_number().over(w.orderBy(F.col("_rem").desc(), "department"))
    )
    alloc = F.when(F.col("_total").isNotNull(), F.col("_floor") + F.when(F.col("_rank") <= F.col("_left"), 1).otherwise(0))
    jointed = s.select(
        "plan_id", "quarter", "department", (F.col("_num") / F.col("_den")).cast("double").alias("share"),
        alloc.cast("int").alias("allocated_approved"), F.lit(True).alias("is_approximate"),
    )
    return single.unionByName(jointed).orderBy("plan_id", "department")


def complete_plan(plan: DataFrame, departments: list[str] | None = None) -> DataFrame:
    """Every plan row, plus a noted row for each finance department missing a quarter."""
    names = departments or [f for f, _ in L.FINANCE_DEPARTMENTS]
    quarters = plan.select("quarter").where(F.col("quarter").isNotNull()).distinct()
    grid = quarters.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("department"), "quarter")
    present = plan.select(norm("department").alias("_d"), "quarter").distinct()
    missing = grid.join(
        present, (F.lower(F.trim(grid["department"])) == present["_d"]) & (grid["quarter"] == present["quarter"]), "left_anti"
    )
    kept = plan.select(
        "plan_id", "department", "quarter", "headcount_approved", "headcount_actual",
        F.lit(False).alias("is_added"), F.col("notes").alias("note"),
    )
    added = missing.select(
        F.lit(None).cast("string").alias("plan_id"), "department", "quarter",
        F.lit(None).cast("int").alias("headcount_approved"), F.lit(None).cast("int").alias("headcount_actual"),
        F.lit(True).alias("is_added"), F.lit("ROW_MISSING_FROM_PLAN").alias("note"),
    )
    return kept.unionByName(added)


# Quality report ------------------------------------------------------------------

# The documented data-quality issues: code, source system and description.
ISSUES: list[tuple[str, str, str]] = [
    ("DQ-ATS-01", "ATS", "Inconsistent stage naming"),
    ("DQ-ATS-02", "ATS", "Mixed date formats"),
    ("DQ-ATS-03", "ATS", "Offer amounts as text"),
    ("DQ-ATS-04", "ATS", "Duplicate candidates"),
    ("DQ-ATS-05", "ATS", "Source field inconsistencies"),
    ("DQ-ATS-06", "ATS", "Impossible date sequences"),
    ("DQ-ATS-07", "ATS", "Unclosed requisitions"),
    ("DQ-ATS-08", "ATS", "Missing rejection reasons"),
    ("DQ-ATS-09", "ATS", "Stage skipping"),
    ("DQ-HRIS-01", "HRIS", "Salary type inconsistency"),
    ("DQ-HRIS-02", "HRIS", "Department name mismatch"),
    ("DQ-HRIS-03", "HRIS", "ATS-to-HRIS join failure"),
    ("DQ-HRIS-04", "HRIS", "Pre-ATS employees"),
    ("DQ-HRIS-05", "HRIS", "Missing termination reasons"),
    ("DQ-HRIS-06", "HRIS", "Inconsistent location data"),
    ("DQ-PLAN-01", "Finance", "Department naming mismatch"),
    ("DQ-PLAN-02", "Finance", "Missing Q4 data"),
    ("DQ-PLAN-03", "Finance", "Engineering discrepancy"),
]


def quality_report(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], params: Params = DEFAULT) -> DataFrame:
    """Records affected by each documented data-quality issue, one row per issue code.

    Each source table is read once: one aggregate per table computes all of its
    issue counts from the raw text and the cleaned values of the same scan, and
    the one-row results are unpivoted and combined.  Only the sequence check,
    which orders each application's events, reads the events a second time.
    """
    from hrlake.operators.checks import union_all
    from hrlake.operators.silver import stage_event_exprs

    stage_names = L.stage_names()
    channels = [s[0] for s in L.SOURCES]
    slash = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

    def is_slash(c: str) -> Column:
        return F.coalesce(F.col(c).rlike(slash), F.lit(False)).cast("int")

    def counted(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    def stacked(df: DataFrame, table: str, measures: list[tuple[str, Column]]) -> DataFrame:
        one = df.agg(*[m.cast("bigint").alias(f"_m{i}") for i, (_code, m) in enumerate(measures)])
        pairs = F.array(*[F.struct(F.lit(code).alias("issue_code"), F.col(f"_m{i}").alias("n"))
                          for i, (code, _m) in enumerate(measures)])
        return one.select(F.inline(pairs)).withColumn("table_name", F.lit(table))

    events = bronze["ats_stage_events"].selectExpr(
        "from_stage AS _raw_from", "to_stage AS _raw_to", "event_date AS _raw_date", *stage_event_exprs(params)
    )
    apps, offers = bronze["ats_applications"], bronze["ats_offers"]
    emp, raw_emp, plan = silver["silver_employees"], bronze["hr_employees"], silver["silver_headcount_plan"]
    violations = sequence_violations(silver["silver_stage_events"], silver["silver_applications"])
    plain_amount = F.col("offer_amount").rlike(r"^[0-9]+([.][0-9]+)?$")
    frames = [
        stacked(events, "ats_stage_events", [
            ("DQ-ATS-01", counted(~F.col("_raw_from").isin(stage_names) | ~F.col("_raw_to").isin(stage_names))),
            ("DQ-ATS-02", F.sum(is_slash("_raw_date"))),
            ("DQ-ATS-08", counted(F.col("rejection_reason") == "REASON_NOT_RECORDED")),
            ("DQ-ATS-09", F.count_distinct(F.when(F.col("dq_stage_skip_flag") != "", F.col("application_id")))),
        ]),
        stacked(apps, "ats_applications", [
            ("DQ-ATS-02", F.sum(is_slash("application_date") + is_slash("current_stage_date"))),
            ("DQ-ATS-05", counted(~F.col("source").isin(channels) | F.col("source").isNull())),
        ]),
        stacked(offers, "ats_offers", [
            ("DQ-ATS-02", F.sum(is_slash("offer_date") + is_slash("accepted_date"))),
            ("DQ-ATS-03", counted(F.col("offer_amount").isNotNull() & ~plain_amount)),
        ]),
        stacked(silver["silver_candidates"], "ats_candidates", [
            ("DQ-ATS-04", counted(F.col("dq_duplicate_flag") != "")),
        ]),
        stacked(violations, "ats_stage_events", [("DQ-ATS-06", F.count_distinct("application_id"))]),
        stacked(silver["silver_jobs"], "ats_jobs", [("DQ-ATS-07", counted(F.col("dq_unclosed_flag") != ""))]),
        stacked(emp, "hr_employees", [
            ("DQ-HRIS-01", counted(F.col("salary_dq_flag") == "PROBABLE_MONTHLY_CONVERTED")),
            ("DQ-HRIS-02", counted(~F.col("department").eqNullSafe(F.col("department_canonical")))),
            ("DQ-HRIS-03", counted(F.col("ats_candidate_id").isNull() & ~F.col("pre_ats"))),
            ("DQ-HRIS-04", counted(F.col("pre_ats"))),
        ]),
        stacked(raw_emp, "hr_employees", [
            ("DQ-HRIS-05", counted((norm("status") == "terminated") & F.col("termination_reason").isNull())),
            ("DQ-HRIS-06", counted(norm("location_city").isin(L.REMOTE_CITIES) | F.col("location_country").isNull())),
        ]),
        stacked(plan, "fin_headcount_plan", [
            ("DQ-PLAN-01", counted(~F.col("department").eqNullSafe(F.col("department_canonical")))),
            ("DQ-PLAN-03", counted(F.col("headcount_emergency_approved") > 0)),
        ]),
        stacked(complete_plan(plan), "fin_headcount_plan", [("DQ-PLAN-02", counted(F.col("is_added")))]),
    ]
    totals = union_all(frames).groupBy("issue_code").agg(
        F.when(F.count_distinct("table_name") > 1, F.lit("ats_*")).otherwise(F.first("table_name")).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records_affected"),
    )
    issues = bronze["ats_jobs"].sparkSession.createDataFrame(
        [(i, code, system, text) for i, (code, system, text) in enumerate(ISSUES)],
        "_i int, issue_code string, source_system string, description string",
    )
    return issues.join(totals, "issue_code").orderBy("_i").select(
        "issue_code", "source_system", "description", "table_name", "records_affected"
    )
