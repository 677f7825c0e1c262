"""Analytics over postings: legs, rankings, estimates, samples and outliers.

All of these are single-pass grouped plans over the posting legs.  Aggregates are
partial before their shuffle, so a hot account (one account is the credit side
of a large share of postings) adds one row per map task, not one per posting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, to_date
from ledgerbook.operators.joins import join_as_of, join_as_of_skewed
from ledgerbook.operators.legs import posting_legs as split_legs
from ledgerbook.operators.rates import rate_calendar
from ledgerbook.plans.turnover import account_turnover
from ledgerbook.schemas import LEDGER_PREFIX_LENGTH, MONEY, MONEY_SUM
from ledgerbook.sources.tables import Tables


def posting_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting as its credit leg and its debit leg."""
    return split_legs(Tables(spark, tables_dir).postings)


def account_version_as_of(spark: SparkSession, tables_dir: str, start=dt.date(2018, 1, 1),
                          end=dt.date(2018, 1, 31)) -> DataFrame:
    """January legs with every account version valid on their day (exclusive end).

    Legs are skewed (one account carries a large share of them), so the join
    broadcasts the versions when they are small enough and otherwise salts the
    hot key across tasks.
    """
    t = Tables(spark, tables_dir)
    p = t.postings.where(F.col("oper_date").between(as_date(to_date(start)),
                                                    as_date(to_date(end))))
    legs = split_legs(p, carry=("oper_date",))
    versions = t.account_versions("data_actual_end_date", "char_type", "currency_rk")
    joined = join_as_of_skewed(legs, versions, "account_rk", "oper_date",
                               salt_columns=["oper_date", "leg", "amount"],
                               version_columns=["data_actual_date", "char_type", "currency_rk"])
    return joined.select("oper_date", "account_rk", "leg", "amount", "data_actual_date",
                         "char_type", "currency_rk")


def daily_rate_calendar(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """Rate versions expanded to one row per currency and day of ``year``."""
    return rate_calendar(Tables(spark, tables_dir).rates, dt.date(year, 1, 1),
                         dt.date(year, 12, 31))


def top_accounts_by_turnover(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` accounts by gross turnover (credit and debit legs) per month.

    The rank filter on a row_number window lets Spark keep only the top rows of
    every partition before the shuffle by month (a window group limit).
    """
    legs = split_legs(Tables(spark, tables_dir).postings, carry=("oper_date",))
    per = (legs.groupBy(F.trunc("oper_date", "month").alias("month"), "account_rk")
           .agg(F.sum("amount").cast(MONEY_SUM).alias("turnover"))
           .where(F.col("turnover").isNotNull()))
    w = Window.partitionBy("month").orderBy(F.col("turnover").desc(), F.col("account_rk").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "account_rk", "turnover"))


def approx_distinct_accounts_per_day(spark: SparkSession, tables_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active accounts per posting day (HyperLogLog++, ``rsd`` error)."""
    legs = split_legs(Tables(spark, tables_dir).postings, carry=("oper_date",))
    return legs.groupBy("oper_date").agg(
        F.approx_count_distinct("account_rk", rsd).cast("double").alias("accounts_est"))


def posting_amount_quantiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of credit amounts per month.

    ``percentile_approx`` returns observed values with a rank error of about
    1/accuracy of the month's count.
    """
    p = Tables(spark, tables_dir).postings.where(F.col("credit_amount").isNotNull())
    q = p.groupBy(F.trunc("oper_date", "month").alias("month")).agg(
        F.percentile_approx("credit_amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("month", *[F.col("q")[i].cast(MONEY).alias(n)
                               for i, n in enumerate(("p50", "p90", "p99"))])


def audit_sample_postings(spark: SparkSession, tables_dir: str, threshold: int = 1_000_000,
                          fraction: float = 0.001, seed: int | None = None) -> DataFrame:
    """Every posting with credit_amount >= threshold plus a random ``fraction`` of the rest.

    One filter in the scan stage: no shuffle, and each row is drawn independently.
    """
    p = Tables(spark, tables_dir).postings
    large = F.coalesce(F.col("credit_amount") >= threshold, F.lit(False))
    draw = F.rand(seed) if seed is not None else F.rand()
    return p.where(large | (draw < fraction))


def turnover_outlier_days(spark: SparkSession, tables_dir: str, min_days: int = 30,
                          sigmas: float = 4.0) -> DataFrame:
    """Account-days whose gross turnover exceeds the account's mean + ``sigmas`` sd.

    Accounts need ``min_days`` active days; mean and population sd are taken over
    those days with a window per account, which holds at most one row per day.
    """
    legs = split_legs(Tables(spark, tables_dir).postings, carry=("oper_date",))
    daily = legs.groupBy("account_rk", "oper_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("turnover"))
    w = Window.partitionBy("account_rk")
    stats = daily.select(
        "account_rk", "oper_date", "turnover",
        F.count("*").over(w).alias("n"),
        F.avg(F.col("turnover").cast("double")).over(w).alias("mean_turnover"),
        F.stddev_pop(F.col("turnover").cast("double")).over(w).alias("sd_turnover"))
    return (stats.where((F.col("n") >= min_days)
                        & (F.col("turnover").cast("double")
                           > F.col("mean_turnover") + sigmas * F.col("sd_turnover")))
            .select("account_rk", "oper_date", "turnover", "mean_turnover", "sd_turnover"))


def counterparty_pair_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly postings and credit amount per (credit account, debit account) pair."""
    p = Tables(spark, tables_dir).postings
    return p.groupBy(F.trunc("oper_date", "month").alias("month"), "credit_account_rk",
                     "debet_account_rk").agg(
        F.count("*").alias("postings"), F.sum("credit_amount").cast(MONEY).alias("amount"))


def late_posting_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, the earlier posting days that late postings change."""
    p = Tables(spark, tables_dir).postings
    load_date = F.to_date("loaded_at")
    late = p.where(F.datediff(load_date, F.col("oper_date")) > 1)
    return late.groupBy(load_date.alias("load_date"), "oper_date").agg(
        F.count("*").alias("late_rows"), F.sum("credit_amount").cast(MONEY).alias("late_amount"))


def ledger_daily_turnover(spark: SparkSession, tables_dir: str, start=dt.date(2018, 1, 1),
                          end=dt.date(2018, 12, 31)) -> DataFrame:
    """Daily ruble turnover per ledger account, rolled up from account turnover."""
    t = Tables(spark, tables_dir)
    turnover = account_turnover(t, start, end)
    versions = t.account_versions("data_actual_end_date", "account_number").select(
        "account_rk", "data_actual_date", "data_actual_end_date",
        F.substring("account_number", 1, LEDGER_PREFIX_LENGTH).alias("ledger_account"))
    joined = join_as_of(turnover, versions, "account_rk", "on_date", how="inner",
                        version_columns=["ledger_account"])
    return joined.groupBy("on_date", "ledger_account").agg(
        F.sum("debet_amount_rub").cast(MONEY).alias("debet_amount_rub"),
        F.sum("credit_amount_rub").cast(MONEY).alias("credit_amount_rub"),
        F.countDistinct("account_rk").alias("accounts"))


def ledger_turnover_by_side(spark: SparkSession, tables_dir: str, start=dt.date(2018, 1, 1),
                            end=dt.date(2018, 12, 31)) -> DataFrame:
    """Monthly ruble turnover per ledger account and account side.

    Each turnover row takes the ledger prefix and side of every account version valid
    on its day (exclusive end, as for turnover); the month's debit and credit are
    summed per (month, ledger account, side), a cross-check of the trial balance,
    whose turnover columns are grouped by ledger account only.
    """
    t = Tables(spark, tables_dir)
    turnover = account_turnover(t, start, end)
    versions = t.account_versions("data_actual_end_date", "account_number", "char_type").select(
        "account_rk", "data_actual_date", "data_actual_end_date", "char_type",
        F.substring("account_number", 1, LEDGER_PREFIX_LENGTH).alias("ledger_account"))
    joined = join_as_of(turnover, versions, "account_rk", "on_date", how="inner",
                        version_columns=["ledger_account", "char_type"])
    return joined.groupBy(F.trunc("on_date", "month").alias("month"), "ledger_account",
                          "char_type").agg(
        F.sum("debet_amount_rub").cast(MONEY).alias("debet_amount_rub"),
        F.sum("credit_amount_rub").cast(MONEY).alias("credit_amount_rub"),
        F.countDistinct("account_rk").alias("accounts"))
