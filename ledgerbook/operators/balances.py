"""The daily balance recurrence as one set-based plan.

The day job computes, for every account with a valid version on day d (end date
inclusive, side exactly the Cyrillic asset or liability letter),

    balance(d) = balance(d - 1) (0 without a row) + signed turnover(d)

where the sign is debit - credit for an asset account and credit - debit for a
liability account.  Iterating that day by day is a loop of dependent jobs.  The
same numbers come from a running sum over the days on which something happens to an
account: a version starts, or the account has turnover.

1. gather versions, turnover and seed rows by account, one row per such day;
2. a side is valid on a day if a version of it that started by then has not ended; both
   follow from the latest end so far;
3. a run of consecutive valid days starts where no earlier version reaches the day before;
4. the balance is the running sum of signed turnover within the run.  The seed balance of
   the day before the period counts in the run that starts on the period's first day only:
   any later run follows a day without a row and so starts from 0;
5. a balance holds until the next such day or the end of the run, and only then is it
   repeated for each day.

The recurrence multiplies rows when an account-day has two sides, two previous
rows or two different turnover rows; such an account is left out from that day
on and reported instead.  Every window is partitioned by account and holds at most
the period's days, so a busy account is no heavier than a quiet one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, day_series
from ledgerbook.functions.money import money, or_zero
from ledgerbook.schemas import MONEY, SIDE_ASSET, SIDE_LIABILITY, SIDES

#: Writes rows under a label and returns the written rows.
Store = Callable[[DataFrame, str], DataFrame]


def signed(side, debit, credit):
    return (F.when(side == SIDE_ASSET, debit - credit)
            .when(side == SIDE_LIABILITY, credit - debit))


def balance_steps(accounts: DataFrame, turnover: DataFrame, seed: DataFrame,
                  start: dt.date, end: dt.date) -> DataFrame:
    """Balances of [start, end] by the days on which they may change.

    A row says that ``account_rk`` has these balances from ``on_date`` to ``until``.  A row with a
    ``reason`` has none: the account is left out from its ``on_date`` on.
    """
    s, e = as_date(start), as_date(end)
    day = F.col("on_date")
    last = F.least(F.coalesce("data_actual_end_date", e), e)
    versions = accounts.select(
        "account_rk", F.greatest("data_actual_date", s).alias("on_date"),
        *(F.when(F.col("char_type") == side, last).alias(name)
          for side, name in ((SIDE_ASSET, "asset_until"), (SIDE_LIABILITY, "liability_until")))) \
        .where((day <= F.coalesce("asset_until", "liability_until")))
    moved = turnover.where(F.col("account_rk").isNotNull() & day.between(s, e)).select(
        "account_rk", "on_date",
        F.struct("credit_amount", "debet_amount", "credit_amount_rub", "debet_amount_rub").alias("t"))
    seeds = seed.where(F.col("account_rk").isNotNull() & (day == F.date_sub(s, 1))).select(
        "account_rk", s.alias("on_date"), F.struct("balance_out", "balance_out_rub").alias("seed"))

    # one shuffle by account serves the grouping and every window
    events = versions.unionByName(moved, True).unionByName(seeds, True).repartition("account_rk")
    # identical turnover rows count once; two different ones show as min != max
    days = events.groupBy("account_rk", "on_date").agg(
        F.max("asset_until").alias("asset_until"), F.max("liability_until").alias("liability_until"),
        F.min("t").alias("t"), F.max("t").alias("_t_hi"),
        F.count("seed").alias("n_seed"), F.min("seed").alias("seed"))

    ordered = Window.partitionBy("account_rk").orderBy("on_date")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asset, liability = (F.coalesce(F.col(c) >= day, F.lit(False)) for c in ("asset_until", "liability_until"))
    rows = (days
            .withColumns({c: F.max(c).over(so_far) for c in ("asset_until", "liability_until")})
            .withColumn("valid_until", F.greatest("asset_until", "liability_until"))
            .withColumn("valid", asset | liability)
            .withColumn("reason", F.when(asset & liability, F.lit("two_sides"))
                        .when(F.col("valid") & ~F.col("t").eqNullSafe(F.col("_t_hi")), F.lit("two_turnover_rows"))
                        .when(F.col("valid") & (F.col("n_seed") > 1), F.lit("two_previous_rows")))
            .withColumn("side", F.when(asset, SIDE_ASSET).otherwise(SIDE_LIABILITY))
            .withColumns({
                "left_out_from": F.min(F.when(F.col("reason").isNotNull(), day)).over(so_far),
                "until": F.least("valid_until", F.date_sub(F.lead("on_date").over(ordered), 1)),
                "run": F.max(F.when(F.col("valid") & F.coalesce(
                    F.lag("valid_until").over(ordered) < F.date_sub(day, 1), F.lit(True)), day)).over(so_far)})
            .where(F.col("valid") & (F.col("left_out_from").isNull() | (F.col("left_out_from") == day))))

    in_run = Window.partitionBy("account_rk", "run").orderBy("on_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def balance(suffix: str) -> Column:
        moves = signed(F.col("side"), or_zero(f"t.debet_amount{suffix}"), or_zero(f"t.credit_amount{suffix}"))
        return F.when(F.col("reason").isNull(), money(F.sum(or_zero(f"seed.balance_out{suffix}") + moves).over(in_run)))

    return rows.select("account_rk", "on_date", "until", balance("").alias("balance_out"),
                       balance("_rub").alias("balance_out_rub"), "reason")


def balance_series(accounts: DataFrame, turnover: DataFrame, seed: DataFrame,
                   start: dt.date, end: dt.date, store: Store | None = None) -> tuple[DataFrame, DataFrame]:
    """Dense balances for every valid account-day of [start, end].

    ``turnover`` holds turnover-mart rows of the period, ``seed`` balance rows of
    start - 1.  Returns (balances, left_out): balances has on_date, account_rk,
    balance_out, balance_out_rub (seed rows not included); left_out has
    account_rk, from_date, reason for accounts dropped on a conflicting day.
    Who reads both passes ``store``, so that they are computed once.
    """
    steps = balance_steps(accounts, turnover, seed, start, end)
    if store:
        steps = store(steps, "balance_steps")
    balances = steps.where("reason IS NULL").select(
        F.explode(day_series(F.col("on_date"), F.col("until"))).alias("on_date"),
        "account_rk", "balance_out", "balance_out_rub")
    left_out = steps.where("reason IS NOT NULL").select("account_rk", F.col("on_date").alias("from_date"), "reason")
    return balances, left_out


def balance_day(accounts: DataFrame, turnover: DataFrame, previous: DataFrame,
                day: dt.date) -> DataFrame:
    """The single-day rule, row for row: every valid (account, side) meets every previous
    row and every turnover row of its account; missing terms are 0."""
    d = as_date(day)
    acc = (accounts.where(F.col("char_type").isin(*SIDES) & (F.col("data_actual_date") <= d)
                          & (F.col("data_actual_end_date").isNull()
                             | (F.col("data_actual_end_date") >= d)))
           .select("account_rk", "char_type").distinct())
    prev = previous.where(F.col("on_date") == F.date_sub(d, 1)).select(
        "account_rk", F.col("balance_out").alias("p"), F.col("balance_out_rub").alias("pr"))
    tur = turnover.where(F.col("on_date") == d).select(
        "account_rk", F.col("credit_amount").alias("c"), F.col("debet_amount").alias("dd"),
        F.col("credit_amount_rub").alias("cr"), F.col("debet_amount_rub").alias("dr"))
    j = acc.join(prev, "account_rk", "left").join(tur, "account_rk", "left")
    side = F.col("char_type")
    return j.select(
        d.alias("on_date"), "account_rk",
        (or_zero("p") + signed(side, or_zero("dd"), or_zero("c"))).cast(MONEY).alias("balance_out"),
        (or_zero("pr") + signed(side, or_zero("dr"), or_zero("cr"))).cast(MONEY)
        .alias("balance_out_rub"),
    )
