"""Form 101 on a hand-computed month, and its deliberate quirks."""

import datetime as dt
from decimal import Decimal

from ledgerbook.plans import balance, turnover

from tests.ledger_fixture import january_ledger

Z = Decimal(0)


def rows_by_ledger(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append({k: (Decimal(v).normalize() if isinstance(v, Decimal) else v)
                    for k, v in d.items()})
    return out


def test_turnover_keeps_two_sided_days_and_uses_rate_one_after_end(spark):
    folder = january_ledger(spark)
    rows = {(r.on_date.day, r.account_rk): r for r in
            turnover.account_turnover_period(spark, folder).collect()}
    assert set(rows) == {(9, 1), (9, 2), (15, 3), (31, 3)}
    assert rows[(15, 3)].credit_amount_rub == 60 and rows[(15, 3)].debet_amount_rub == 240
    assert rows[(31, 3)].credit_amount_rub == 2 and rows[(31, 3)].debet_amount_rub == 5


def test_balances_roll_by_side(spark):
    folder = january_ledger(spark)
    b = {(r.on_date, r.account_rk): r for r in balance.account_balance_period(spark, folder).collect()}
    end = dt.date(2018, 1, 31)
    assert (b[(end, 1)].balance_out, b[(end, 2)].balance_out, b[(end, 3)].balance_out) == (1070, 570, 16)
    assert b[(end, 3)].balance_out_rub == 683
    assert len(b) == 93 + 3
