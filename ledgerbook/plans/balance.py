"""Daily account balances: the balance mart (dm_account_balance_f).

* ``opening_balance`` seeds the mart from the balance snapshot of the day before
  the first period, converting each balance at its own currency's rate.
* ``account_balance_day`` is the day rule for one day, row for row.
* ``account_balance_period`` and ``account_balance_full_history`` build the dense
  daily series for a whole period in one plan (see ``operators.balances``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerbook.functions.dates import as_date, to_date, valid_on
from ledgerbook.functions.money import convert
from ledgerbook.operators.balances import Store, balance_day, balance_series
from ledgerbook.operators.joins import broadcast_if_bounded
from ledgerbook.plans.turnover import _days, account_turnover
from ledgerbook.schemas import BALANCE, BALANCE_COLUMNS
from ledgerbook.sources.tables import Tables
from ledgerbook.sources.warehouse import Warehouse, wall_clock

OPENING_DATE = dt.date(2017, 12, 31)
PROC_OPENING = "ds.fill_account_balance_2017_12_31_f"
PROC_BALANCE = "ds.fill_account_balance_f"
BALANCE_MART = "dm_account_balance_f"
LEFT_OUT_TABLE = "dm_account_balance_left_out"

LEFT_OUT = T.StructType([
    T.StructField("account_rk", T.LongType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("reason", T.StringType()),
])


def opening_rows(tables: Tables, on_date: dt.date = OPENING_DATE) -> DataFrame:
    """Snapshot rows of ``on_date`` with balance_out_rub at every valid rate version.

    The account dimension is not read; a NULL currency, no valid rate or a NULL
    rate means rate 1.
    """
    d = as_date(on_date)
    snap = tables.balance_snapshots.where(F.col("on_date") == d)
    rates = broadcast_if_bounded(
        tables.rates.where(valid_on(F.col("data_actual_date"), F.col("data_actual_end_date"), d))
        .select(F.col("currency_rk").alias("_cur"), F.col("reduced_cource").alias("rate")))
    joined = snap.join(rates, snap["currency_rk"] == rates["_cur"], "left")
    return joined.select("on_date", "account_rk", "balance_out",
                         convert("balance_out", "rate").alias("balance_out_rub"))


def previous_balances(tables: Tables, on_date: dt.date,
                      wh: Warehouse | None = None) -> tuple[DataFrame, bool]:
    """The balances that the day after ``on_date`` starts from, and whether the mart has them.

    The opening day, or an earlier one, always has the snapshot of that day. A later day has the
    rows that the balance mart of ``wh`` stores for it, and without any the opening snapshot
    rolled forward.
    """
    if on_date > OPENING_DATE and wh is not None and wh.exists(BALANCE_MART):
        stored = wh.read(BALANCE_MART).where(F.col("on_date") == as_date(on_date))
        if not stored.isEmpty():
            return stored.select(*BALANCE_COLUMNS), True
    if on_date <= OPENING_DATE:
        return opening_rows(tables, on_date), False
    _, balances, _ = balance_period_rows(tables, OPENING_DATE + dt.timedelta(days=1), on_date)
    return balances.where(F.col("on_date") == as_date(on_date)), False


def write_balances(wh: Warehouse, rows: DataFrame, days: list[dt.date], proc: str
                   ) -> DataFrame:
    """Replace the days in the balance mart, log each day that wrote rows; return the rows."""
    began = wall_clock()
    counts, staged = wh.replace_dates(BALANCE_MART, rows.select(*BALANCE_COLUMNS), BALANCE,
                                      "on_date", days)
    wh.log_procedure(proc, counts, began, wall_clock())
    return staged.select(*BALANCE_COLUMNS)


def opening_balance(spark: SparkSession, tables_dir: str, on_date=OPENING_DATE,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Seed the balance mart from the snapshot (2017-12-31 by default)."""
    d = to_date(on_date)
    wh = warehouse or Warehouse(spark)
    return write_balances(wh, opening_rows(Tables(spark, tables_dir, wh), d), [d], PROC_OPENING)


def account_balance_day(spark: SparkSession, tables_dir: str, on_date=dt.date(2018, 1, 1),
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Balances of one day from the previous day's (``previous_balances``) and the day's turnover."""
    d = to_date(on_date)
    wh = warehouse or Warehouse(spark)
    tables = Tables(spark, tables_dir, wh)
    previous, _ = previous_balances(tables, d - dt.timedelta(days=1), wh)
    turnover = account_turnover(tables, d, d)
    rows = balance_day(tables.account_versions("data_actual_end_date", "char_type"), turnover,
                       previous, d)
    return write_balances(wh, rows, [d], PROC_BALANCE)


def balance_period_rows(tables: Tables, start: dt.date, end: dt.date,
                        turnover: DataFrame | None = None,
                        seed: DataFrame | None = None,
                        left_out: DataFrame | None = None,
                        store: Store | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(seed rows, balances of [start, end], accounts left out) as DataFrames.

    Accounts in ``left_out`` were left out in an earlier period and stay so. For ``store`` see
    ``balance_series``.
    """
    seed = previous_balances(tables, start - dt.timedelta(days=1))[0] if seed is None else seed
    turnover = account_turnover(tables, start, end) if turnover is None else turnover
    versions = tables.account_versions("data_actual_end_date", "char_type")
    if left_out is not None:
        versions = versions.join(left_out.select("account_rk"), "account_rk", "left_anti")
    balances, more = balance_series(versions, turnover, seed, start, end, store)
    return seed, balances, more


def roll_balances(tables: Tables, wh: Warehouse, start: dt.date, end: dt.date,
                  turnover: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the balances of [start, end] to the mart; return (balances of the day before, new rows).

    Balances of the day before that the mart stores are used and left as they are. Accounts left out
    for conflicting rows are kept in ``dm_account_balance_left_out``; those of earlier periods stay out.
    """
    seed_day = start - dt.timedelta(days=1)
    seed, stored = previous_balances(tables, seed_day, wh)
    if stored:
        seed = wh.stage(seed, "seed")  # the mart is about to change
    else:
        seed = write_balances(wh, seed, [seed_day], PROC_OPENING if seed_day <= OPENING_DATE else PROC_BALANCE)
    wh.ensure(LEFT_OUT_TABLE, LEFT_OUT)
    known = wh.read(LEFT_OUT_TABLE)
    _, balances, left_out = balance_period_rows(tables, start, end, turnover, seed,
                                                known.where(F.col("from_date") < as_date(start)), wh.stage)
    day_rows = write_balances(wh, balances, _days(start, end), PROC_BALANCE)
    others = known.where(~F.col("from_date").between(as_date(start), as_date(end)))
    wh.overwrite(LEFT_OUT_TABLE, others.unionByName(left_out), LEFT_OUT)
    return seed, day_rows


def account_balance_period(spark: SparkSession, tables_dir: str, start=dt.date(2018, 1, 1),
                           end=dt.date(2018, 1, 31), warehouse: Warehouse | None = None,
                           turnover: DataFrame | None = None) -> DataFrame:
    """Dense daily balances of a period with those of the day before, written to the balance mart.

    ``turnover`` passes turnover mart rows already written; see ``roll_balances``.
    """
    wh = warehouse or Warehouse(spark)
    seed, day_rows = roll_balances(Tables(spark, tables_dir, wh), wh, to_date(start), to_date(end), turnover)
    return seed.unionByName(day_rows)


def account_balance_full_history(spark: SparkSession, tables_dir: str,
                                 start=dt.date(2018, 1, 1), end=dt.date(2018, 12, 31),
                                 warehouse: Warehouse | None = None) -> DataFrame:
    """Dense daily balances for every day of 2018 from the opening snapshot."""
    return account_balance_period(spark, tables_dir, start, end, warehouse)


