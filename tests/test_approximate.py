"""Approximate queries against their exact targets: the rows are exact, the values within
the stated tolerances (5% in at least 95% of rows, 10% in every row; 2% for the mean)."""

import os

import pytest

from relwright.plans import store as S
from relwright.plans import summaries
from relwright.plans import warehouse as W


def within(approx: dict, exact: dict):
    assert set(approx) == set(exact)
    errors = []
    for k, e in exact.items():
        a = approx[k]
        if e == 0:
            assert a == 0, k
            errors.append(0.0)
        else:
            errors.append(abs(a - e) / e)
    assert max(errors) <= 0.10
    assert sum(1 for x in errors if x <= 0.05) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_authors(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = {(r.issn, r.year): r.distinct_authors for r in W.run_distinct_authors_rollup(spark, base).collect()
             if r.month == 13}
    approx = {(r.issn, r.year): r.distinct_authors_approx for r in summaries.run_approx_distinct_authors(spark, base).collect()}
    within(approx, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_buyers_and_trimmed_mean(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = {r.state: r.buyers for r in S.run_buyers_per_state(spark, base).collect()}
    approx = {r.state: r.buyers_approx for r in S.run_approx_buyers_per_state(spark, base).collect()}
    within(approx, exact)
    m = float(S.run_trimmed_mean_line_amount(spark, base).first()[0])
    a = S.run_approx_trimmed_mean(spark, base).first()[0]
    assert abs(a - m) <= 0.02 * m
