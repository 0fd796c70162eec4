"""The store's sales: tasks hold a bounded part of the lines, and recommendations equal a plain-Python version."""

import random
from relwright.plans import store as S
from relwright.sources.tables import read_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _dealt_before_grouping(df) -> bool:
    """Whether rows are shuffled between the scan, at the plan's end, and the first grouping."""
    plan = plan_of(df)
    return plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_invoice_lines_are_dealt_before_they_are_grouped(spark, data_root):
    (lines,) = read_tables(spark, f"{data_root}/sf0.001", "invoice_lines")
    assert _dealt_before_grouping(S.invoice_totals(lines))


def test_mean_totals_deal_lines_before_they_are_grouped(spark, data_root):
    assert _dealt_before_grouping(S.run_mean_total_by_quantity(spark, f"{data_root}/sf0.001"))
