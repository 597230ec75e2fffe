"""Compute the cost and profit of vehicle option sales with Spark."""

from sales_margin.jobs.loading import load_csv
from sales_margin.jobs.transform import run_transform
from sales_margin.operators.cleaning import clean, with_model_code
from sales_margin.operators.costing import (
    CostingRule,
    average_costs,
    clean_and_enrich,
    enrich,
    first_costs,
)
from sales_margin.session import build_session
from sales_margin.sources.inputs import read_cost_sheet, read_sales

__all__ = [
    "CostingRule",
    "average_costs",
    "build_session",
    "clean",
    "clean_and_enrich",
    "enrich",
    "first_costs",
    "load_csv",
    "read_cost_sheet",
    "read_sales",
    "run_transform",
    "with_model_code",
]
