"""Estimates and samples stay within their stated bounds against exact answers."""

import math

from ledgerbook.plans import analytics
from tests.compare import duck


def test_distinct_accounts_within_five_percent(spark, sf_dirty):
    est = {r.oper_date: r.accounts_est for r in
           analytics.approx_distinct_accounts_per_day(spark, sf_dirty).collect()}
    _, exact = duck(sf_dirty, """
        SELECT oper_date, count(DISTINCT a) FROM (
            SELECT oper_date, credit_account_rk a FROM ft_posting
            UNION ALL SELECT oper_date, debet_account_rk FROM ft_posting) GROUP BY 1""")
    assert len(exact) == len(est)
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf_dirty):
    got = {r.month: r for r in analytics.posting_amount_quantiles(spark, sf_dirty).collect()}
    _, values = duck(sf_dirty, """SELECT date_trunc('month', oper_date)::DATE, list(credit_amount)
                                  FROM ft_posting WHERE credit_amount IS NOT NULL GROUP BY 1""")
    for month, vals in values:
        n = len(vals)
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def test_audit_sample_keeps_large_rows_and_draws_the_rest(spark, sf_dirty):
    rows = analytics.audit_sample_postings(spark, sf_dirty, seed=7).collect()
    large = sum(1 for r in rows if r.credit_amount is not None and r.credit_amount >= 1_000_000)
    _, counts = duck(sf_dirty, """SELECT count(*) FILTER (WHERE credit_amount >= 1000000),
                                  count(*) FILTER (WHERE credit_amount IS NULL OR credit_amount < 1000000)
                                  FROM ft_posting""")
    n_large, n_rest = counts[0]
    assert large == n_large
    drawn = len(rows) - large
    assert abs(drawn - 0.001 * n_rest) <= 4 * math.sqrt(0.001 * n_rest) + 2
