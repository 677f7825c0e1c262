"""The set-based daily balance series equals the day rule applied day after day."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from ledgerbook.operators.balances import balance_series
from ledgerbook.plans import balance
from ledgerbook.plans.statements import statement
from ledgerbook.plans.turnover import account_turnover
from ledgerbook.sources.tables import Tables

from tests.compare import duck
from tests.ledger_fixture import january_ledger

ASSET, LIABILITY = "А", "П"


def day_by_day(folder: str, start: dt.date, end: dt.date,
               turnover_statement: str = "account_turnover_period"):
    """Balances by looping over days: previous day's rows plus the day's turnover."""
    _, seed = duck(folder, statement("opening_balance"))
    _, turn = duck(folder, statement(turnover_statement))
    _, versions = duck(folder, """
        SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk
               ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1""")
    cols = ["data_actual_date", "data_actual_end_date", "account_rk", "account_number",
            "char_type", "currency_rk", "currency_code", "src_file", "src_line"]
    versions = [dict(zip(cols, v)) for v in versions]
    turn_by_day = defaultdict(lambda: defaultdict(set))
    for on_date, acc, c, cr, d, dr in turn:
        turn_by_day[on_date][acc].add((c, cr, d, dr))
    prev = defaultdict(list)
    for on_date, acc, b, br in seed:
        prev[acc].append((b, br))
    excluded, out = set(), []
    day = start
    while day <= end:
        sides = defaultdict(set)
        for v in versions:
            if v["char_type"] in (ASSET, LIABILITY) and v["data_actual_date"] <= day and (
                    v["data_actual_end_date"] is None or v["data_actual_end_date"] >= day):
                sides[v["account_rk"]].add(v["char_type"])
        today = defaultdict(list)
        for acc, sset in sides.items():
            if acc in excluded:
                continue
            turns = turn_by_day[day].get(acc, set())
            if len(sset) > 1 or len(turns) > 1 or len(prev.get(acc, [])) > 1:
                excluded.add(acc)
                continue
            side = next(iter(sset))
            b, br = prev[acc][0] if prev.get(acc) else (None, None)
            c, cr, d, dr = next(iter(turns)) if turns else (None, None, None, None)
            z = lambda x: x if x is not None else Decimal(0)
            sign = 1 if side == ASSET else -1
            today[acc].append((z(b) + sign * (z(d) - z(c)), z(br) + sign * (z(dr) - z(cr))))
            out.append((day, acc) + today[acc][0])
        prev = today
        day += dt.timedelta(days=1)
    return seed, out


def test_period_has_one_row_per_account_day(spark, sf_small):
    df = balance.account_balance_period(spark, sf_small)
    keys = df.where("on_date > date'2017-12-31'").groupBy("on_date", "account_rk").count()
    assert keys.where("count > 1").count() == 0


def test_snapshot_reconciliation_against_day_loop(spark, sf_dirty):
    from ledgerbook.plans import checks

    day = dt.date(2018, 6, 30)
    _, rows = day_by_day(sf_dirty, dt.date(2018, 1, 1), day, "account_turnover_full_history")
    computed = {acc: b for d, acc, b, _ in rows if d == day}
    _, snaps = duck(sf_dirty, """
        SELECT account_rk, balance_out FROM (SELECT *, row_number() OVER (PARTITION BY on_date,
               account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM ft_balance)
        WHERE rn = 1 AND on_date = DATE '2018-06-30'""")
    got = {r.account_rk: r for r in checks.balance_snapshot_reconciliation(spark, sf_dirty).collect()}
    assert set(got) == {acc for acc, _ in snaps}
    for acc, snap in snaps:
        r = got[acc]
        comp = computed.get(acc)
        assert r.computed_balance == comp
        expected = ("null_snapshot" if snap is None else "missing" if comp is None
                    else "match" if snap == comp else "differ")
        assert r.status == expected


def test_balances_are_kept_by_change_and_repeated_by_day(spark):
    """Three accounts, with an opening each and four days of turnover in all: seven steps for 93 days."""
    tables = Tables(spark, january_ledger(spark))
    start, end = dt.date(2018, 1, 1), dt.date(2018, 1, 31)
    versions = tables.account_versions("data_actual_end_date", "char_type")
    inputs = versions, account_turnover(tables, start, end), balance.opening_rows(tables)
    kept = []
    balances, left_out = balance_series(*inputs, start, end, lambda df, _: kept.append(df.count()) or df)
    assert kept == [7]
    assert balances.count() == 93 and left_out.isEmpty()
