"""Report tables stored in the lake for BI tools. They are built from silver to avoid re-parsing raw text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.models import anomalies, forecast, recommendations, repurchase, segments
from tillhouse.operators import customers, revenue, sketches, totals
from tillhouse.plans import silver
from tillhouse.runtime import materialize
from tillhouse.sources.lake import Lake, Table
from tillhouse.specs import CUSTOMERS, PURCHASES


@dataclass(frozen=True)
class ReportContext:
    """Report inputs: both silver tables and the as-of date for scores and predictions."""

    purchases: DataFrame
    customers: DataFrame
    today: date

    def daily_sales(self) -> DataFrame:
        return totals.country_sales(self.purchases, self.customers)

    def activity(self) -> DataFrame:
        return customers.activity(self.purchases, self.customers, self.today)

    def repurchase_next_quarter(self) -> DataFrame:
        end_date = self.today + timedelta(weeks=13)
        return repurchase.predict(
            self.purchases, self.customers, self.today, end_date
        ).drop("bought")


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "reconciliation": lambda ctx: revenue.reconciliation(ctx.purchases, ctx.customers),
    "resend_impact": lambda ctx: revenue.resend_impact(ctx.purchases),
    "growth_bridge": lambda ctx: revenue.growth_bridge(ctx.purchases),
    "cube": lambda ctx: revenue.cube(ctx.purchases, ctx.customers),
    "running_revenue": lambda ctx: revenue.running_revenue_by_country(
        ctx.purchases, ctx.customers
    ),
    "year_over_year": lambda ctx: revenue.year_over_year(ctx.purchases, ctx.customers),
    "distribution": lambda ctx: revenue.distribution_by_country(
        ctx.purchases, ctx.customers
    ),
    "outliers": lambda ctx: revenue.outliers(ctx.purchases),
    "heavy_buyers": lambda ctx: sketches.heavy_buyers(ctx.purchases),
    "top_customers": lambda ctx: customers.top_by_country(ctx.purchases, ctx.customers),
    "cohorts": lambda ctx: customers.cohort_retention(ctx.purchases, ctx.customers),
    "rfm_scores": lambda ctx: customers.rfm_scores(ctx.activity()),
    "segments": lambda ctx: segments.segment(ctx.activity()),
    "anomalies": lambda ctx: anomalies.detect_anomalies(
        ctx.daily_sales(), ctx.today - timedelta(1)
    ),
    "forecast": lambda ctx: forecast.forecast(
        materialize(ctx.daily_sales()), ctx.today
    ),
    "repurchase": ReportContext.repurchase_next_quarter,
    "recommendations": lambda ctx: recommendations.recommend(
        ctx.purchases, ctx.customers, ctx.today
    ),
}


def build(lake: Lake, name: str, today: date) -> DataFrame:
    """Rebuild ``reports/<name>`` from the silver tables and return the stored result."""
    lake.require(*silver.TABLES.values())
    report_df = REPORTS[name](
        ReportContext(
            lake.read(silver.TABLES[PURCHASES]),
            lake.read(silver.TABLES[CUSTOMERS]),
            today,
        )
    )
    return lake.replace(Table(f"reports/{name}", dict(report_df.dtypes)), report_df)
