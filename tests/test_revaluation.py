"""Revaluation gaps on the hand-computed month: USD balance 16 at 60 against 683 accumulated."""

import datetime as dt

from ledgerbook.plans import checks

from tests.ledger_fixture import january_ledger


def test_revaluation_gap_of_usd_account(spark):
    folder = january_ledger(spark)
    rows = checks.ruble_revaluation_gap(spark, folder).collect()
    jan = [r for r in rows if r.on_date == dt.date(2018, 1, 31)]
    # the only foreign account; on 2018-01-31 its USD rate version is still valid
    assert [(r.account_rk, r.balance_out, r.balance_out_rub, r.rate, r.revalued_rub, r.gap)
            for r in jan] == [(3, 16, 683, 60, 960, 277)]
