"""The headcount forecast as one run: history, projection and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hrlake.config import Params
from hrlake.operators import forecast as fc
from hrlake.plans.warehouse import Warehouse
from hrlake.sources.sinks import export_report, replace_table


class Forecast:
    """Every forecast table from one warehouse and one parameter set."""

    def __init__(self, wh: Warehouse, params: Params | None = None):
        self.wh = wh
        self.params = params or wh.params

    @property
    def active_headcount(self) -> DataFrame:
        return fc.active_headcount(self.wh.silver_employees)

    @property
    def monthly_hires(self) -> DataFrame:
        return fc.monthly_hires(self.wh.fact_applications, self.params)

    @property
    def monthly_attrition(self) -> DataFrame:
        return fc.monthly_attrition(self.wh.silver_employees, self.params)

    @property
    def open_requisitions(self) -> DataFrame:
        return fc.open_requisitions(self.wh.silver_jobs)

    @property
    def forward_plan(self) -> DataFrame:
        return fc.forward_plan(self.wh.fact_headcount, self.params)

    @property
    def hiring_lead_time(self) -> DataFrame:
        return fc.hiring_lead_time(self.wh.fact_applications, self.params)

    @property
    def hiring_velocity(self) -> DataFrame:
        return fc.hiring_velocity(self.monthly_hires, self.monthly_attrition, self.params)

    @property
    def project_headcount(self) -> DataFrame:
        return fc.project_headcount(self.active_headcount, self.hiring_velocity, self.params)

    @property
    def department_forecast(self) -> DataFrame:
        return fc.department_forecast(self.active_headcount, self.hiring_velocity, self.open_requisitions, self.params)

    @property
    def scenario_matrix(self) -> DataFrame:
        return fc.scenario_matrix(self.project_headcount, self.params)

    @property
    def target_gap(self) -> DataFrame:
        return fc.target_gap(self.project_headcount, self.active_headcount, self.hiring_velocity, self.params)

    @property
    def forecast_assumptions(self) -> DataFrame:
        return fc.forecast_assumptions(self.active_headcount, self.hiring_velocity, self.params)


def forecast_report(wh: Warehouse, out_dir: str, params: Params | None = None, fmt: str = "parquet") -> DataFrame:
    """Publish the scenario matrix, department forecast and assumptions; return the target gap.

    The history tables feed all three, so they are written once, beside the
    published ones; the returned summary is read from them too.
    """
    f = Forecast(wh, params)
    p, root = f.params, out_dir
    history = {
        name: replace_table(getattr(f, name), root, "forecast", name)
        for name in ("active_headcount", "monthly_hires", "monthly_attrition", "open_requisitions", "forward_plan", "hiring_lead_time")
    }
    headcount = history["active_headcount"]
    velocity = replace_table(
        fc.hiring_velocity(history["monthly_hires"], history["monthly_attrition"], p), root, "forecast", "hiring_velocity"
    )
    projected = fc.project_headcount(headcount, velocity, p)
    export_report(
        {
            "scenario_matrix": fc.scenario_matrix(projected, p),
            "department_forecast": fc.department_forecast(headcount, velocity, history["open_requisitions"], p),
            "forecast_assumptions": fc.forecast_assumptions(headcount, velocity, p),
        },
        out_dir,
        fmt,
    )
    return fc.target_gap(projected, headcount, velocity, p)
