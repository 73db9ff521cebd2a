"""The three layers as lazy DataFrames over one folder of raw exports.

``Warehouse(spark, raw_dir)`` exposes the bronze, silver and gold tables as
properties.  Nothing runs until an action: each report composes exactly the
layers it needs into one plan, and Catalyst prunes the columns and pushes the
filters down to the raw scans.  ``Warehouse.from_layers`` reads tables already
written by a refresh instead.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hrlake.config import DEFAULT, Params
from hrlake.operators import corrections, gold, reconcile, silver
from hrlake.sources.raw import normalize_nulls, read_raw
from hrlake.sources.sinks import read_table

SILVER_SOURCES = {
    "silver_jobs": "ats_jobs",
    "silver_candidates": "ats_candidates",
    "silver_applications": "ats_applications",
    "silver_stage_events": "ats_stage_events",
    "silver_offers": "ats_offers",
    "silver_employees": "hr_employees",
    "silver_reviews": "hr_reviews",
    "silver_pay_changes": "hr_pay_changes",
    "silver_headcount_plan": "fin_headcount_plan",
}
DIMENSIONS = ["dim_date", "dim_department", "dim_source", "dim_job", "dim_candidate"]
FACTS = ["fact_applications", "fact_stage_events", "fact_offers", "fact_headcount"]


class Warehouse:
    def __init__(
        self, spark: SparkSession, raw_dir: str, params: Params = DEFAULT, fmt: str = "parquet",
        bronze_root: str | None = None, exports: dict[str, DataFrame] | None = None,
    ):
        """``exports`` gives raw tables as DataFrames, read in place of the files of the same name."""
        self.exports = exports or {}
        self.spark = spark
        self.raw_dir = raw_dir
        self.params = params
        self.fmt = fmt
        self.bronze_root = bronze_root
        self._stored: dict[str, str] = {}

    @classmethod
    def from_layers(
        cls, spark: SparkSession, raw_dir: str, layer_root: str, params: Params = DEFAULT,
        calendar_path: str | None = None,
    ):
        """A warehouse whose silver and gold tables are read from a finished refresh run folder.

        The calendar is read from ``calendar_path`` when given; otherwise it is
        generated, as it is a fixed table.
        """
        wh = cls(spark, raw_dir, params)
        for layer, names in (("silver", list(SILVER_SOURCES)), ("gold", DIMENSIONS + FACTS)):
            for name in names:
                if name != "dim_date":
                    wh._stored[name] = os.path.join(layer_root, layer, name)
        if calendar_path:
            wh._stored["dim_date"] = calendar_path
        return wh

    def _table(self, name: str, build) -> DataFrame:
        if name in self._stored:
            return self.spark.read.parquet(self._stored[name])
        return build()

    def use_stored(self, name: str, path: str) -> None:
        """Read ``name`` from a written table from now on, for it and every table built on it."""
        self._stored[name] = path
        self.__dict__.pop(name, None)

    def bronze(self, name: str) -> DataFrame:
        if name in self.exports:
            return normalize_nulls(self.exports[name])
        if self.bronze_root:
            return read_table(self.spark, self.bronze_root, "bronze", name)
        return read_raw(self.spark, self.raw_dir, name, self.fmt)

    # Silver -----------------------------------------------------------------
    @cached_property
    def silver_jobs(self) -> DataFrame:
        return self._table("silver_jobs", lambda: silver.silver_jobs(self.bronze("ats_jobs"), self.params))

    @cached_property
    def silver_candidates(self) -> DataFrame:
        return self._table("silver_candidates", lambda: silver.silver_candidates(self.bronze("ats_candidates")))

    @cached_property
    def candidate_contacts(self) -> DataFrame:
        """candidate_id, names and normalized email: the silver values, without the duplicate flag's join."""
        if "silver_candidates" in self._stored:
            return self.silver_candidates.select("candidate_id", "first_name", "last_name", "email")
        return self.bronze("ats_candidates").selectExpr(
            "candidate_id", "first_name", "last_name", "lower(trim(email)) AS email"
        )

    @cached_property
    def silver_applications(self) -> DataFrame:
        return self._table(
            "silver_applications", lambda: silver.silver_applications(self.bronze("ats_applications"))
        )

    @cached_property
    def silver_stage_events(self) -> DataFrame:
        return self._table(
            "silver_stage_events",
            lambda: silver.silver_stage_events(self.bronze("ats_stage_events"), self.params),
        )

    @cached_property
    def silver_offers(self) -> DataFrame:
        return self._table("silver_offers", lambda: silver.silver_offers(self.bronze("ats_offers")))

    @cached_property
    def silver_employees(self) -> DataFrame:
        return self._table(
            "silver_employees", lambda: silver.silver_employees(self.bronze("hr_employees"), self.params)
        )

    @cached_property
    def silver_reviews(self) -> DataFrame:
        return self._table("silver_reviews", lambda: silver.silver_reviews(self.bronze("hr_reviews")))

    @cached_property
    def silver_pay_changes(self) -> DataFrame:
        return self._table("silver_pay_changes", lambda: silver.silver_pay_changes(self.bronze("hr_pay_changes")))

    @cached_property
    def silver_headcount_plan(self) -> DataFrame:
        return self._table(
            "silver_headcount_plan", lambda: silver.silver_headcount_plan(self.bronze("fin_headcount_plan"))
        )

    # Corrections --------------------------------------------------------------
    @cached_property
    def missing_expected_stages(self) -> DataFrame:
        return corrections.missing_expected_stages(self.silver_stage_events, self.silver_applications, self.silver_jobs)

    @cached_property
    def corrected_stage_events(self) -> DataFrame:
        resolved = reconcile.resolve_ambiguous_dates(self.bronze("ats_stage_events"), self.silver_applications)
        return corrections.corrected_stage_events(
            self.silver_stage_events, resolved, self.missing_expected_stages, self.silver_applications
        )

    @cached_property
    def corrected_hires(self) -> DataFrame:
        links = reconcile.link_employees(
            self.silver_employees, self.candidate_contacts, self.silver_applications, self.silver_offers
        )
        return corrections.corrected_hires(
            self.silver_applications, self.dim_job, self.silver_employees, links, self.silver_reviews
        )

    # Gold -------------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date", lambda: gold.dim_date(self.spark))

    @cached_property
    def dim_department(self) -> DataFrame:
        return self._table("dim_department", lambda: gold.dim_department(self.spark))

    @cached_property
    def dim_source(self) -> DataFrame:
        return self._table("dim_source", lambda: gold.dim_source(self.spark))

    @cached_property
    def dim_job(self) -> DataFrame:
        return self._table("dim_job", lambda: gold.dim_job(self.silver_jobs))

    @cached_property
    def dim_candidate(self) -> DataFrame:
        return self._table("dim_candidate", lambda: gold.dim_candidate(self.silver_candidates))

    @cached_property
    def best_offer(self) -> DataFrame:
        return gold.best_offer(self.silver_offers)

    @cached_property
    def quality_of_hire(self) -> DataFrame:
        return gold.quality_of_hire(self.silver_reviews)

    @cached_property
    def fact_applications(self) -> DataFrame:
        return self._table(
            "fact_applications",
            lambda: gold.fact_applications(
                self.silver_applications, self.dim_job, self.silver_offers, self.silver_employees,
                self.silver_reviews,
            ),
        )

    @cached_property
    def stage_dwell(self) -> DataFrame:
        """Silver events with days in stage, without the job attributes of the fact."""
        if "fact_stage_events" in self._stored:
            return self.fact_stage_events
        return gold.stage_dwell(self.silver_stage_events)

    @cached_property
    def fact_stage_events(self) -> DataFrame:
        return self._table(
            "fact_stage_events",
            lambda: gold.fact_stage_events(self.silver_stage_events, self.silver_applications, self.dim_job),
        )

    @cached_property
    def fact_offers(self) -> DataFrame:
        return self._table(
            "fact_offers", lambda: gold.fact_offers(self.silver_offers, self.silver_applications, self.dim_job)
        )

    @cached_property
    def fact_headcount(self) -> DataFrame:
        return self._table("fact_headcount", lambda: gold.fact_headcount(self.silver_headcount_plan))

    def table(self, name: str) -> DataFrame:
        """Any silver or gold table by name."""
        return getattr(self, name)
