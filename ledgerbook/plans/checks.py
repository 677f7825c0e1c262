"""Data quality checks on the detail layer.

Each check returns the offending rows with enough context to fix them at the
source.  They read the same tables as the marts and explain why a mart drops,
multiplies or mis-converts rows: overlapping versions, side codes, rate gaps,
malformed account numbers, orphan snapshots, unknown accounts, duplicate and
unbalanced postings, and dictionary texts that break exact matching.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, to_date
from ledgerbook.operators.intervals import overlapping_pairs
from ledgerbook.operators.joins import broadcast_if_bounded
from ledgerbook.operators.legs import posting_legs
from ledgerbook.operators.rates import rate_calendar
from ledgerbook.plans.balance import balance_period_rows
from ledgerbook.schemas import (ACCOUNT_NUMBER_LENGTH, LEDGER_PREFIX_LENGTH, MONEY, RUBLE_CODES,
                                SIDES)
from ledgerbook.sources.tables import Tables

#: How many postings a task compares with each other at most, unless many are equal.
POSTINGS_PER_TASK = 1_000_000


def overlapping_account_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of versions of one account whose validity overlaps (end dates inclusive)."""
    acc = Tables(spark, tables_dir).account_versions("data_actual_end_date")
    pairs = overlapping_pairs(acc, "account_rk", "data_actual_date", "data_actual_end_date")
    return pairs.select("account_rk", "first_start", "second_start",
                        F.least("first_end", "second_end").alias("overlap_end"))


def _code_points(col: str):
    """The characters of a text as 'U+XXXX' (at least 4 hex digits) joined by spaces."""
    chars = F.regexp_extract_all(F.col(col), F.lit("(?s)."), F.lit(0))

    def code_point(ch):
        digits = F.conv(F.hex(F.encode(ch, "UTF-32")), 16, 16)
        return F.concat(F.lit("U+"), F.when(F.length(digits) < 4, F.lpad(digits, 4, "0"))
                        .otherwise(digits))

    return F.array_join(F.transform(chars, code_point), " ")


def account_side_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account versions whose side is not exactly the Cyrillic asset or liability letter."""
    acc = Tables(spark, tables_dir).account_versions("char_type")
    bad = acc.where(~F.col("char_type").isin(*SIDES) | F.col("char_type").isNull())
    return bad.select("account_rk", "data_actual_date", "char_type",
                      _code_points("char_type").alias("code_points"))


def rate_gaps(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """Runs of days of ``year`` on which a held foreign currency has no usable rate."""
    t = Tables(spark, tables_dir)
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    currencies = (t.account_versions("currency_rk", "currency_code")
                  .where(~F.col("currency_code").isin(*RUBLE_CODES))
                  .select("currency_rk").distinct())
    days = currencies.select("currency_rk", F.explode(F.sequence(
        as_date(start), as_date(end), F.expr("interval 1 day"))).alias("on_date"))
    covered = (rate_calendar(t.rates.where(F.col("reduced_cource").isNotNull()), start, end)
               .select("currency_rk", "on_date").distinct())
    uncovered = days.join(covered, ["currency_rk", "on_date"], "left_anti")
    w = Window.partitionBy("currency_rk").orderBy("on_date")
    runs = uncovered.withColumn("run", F.date_sub("on_date", F.row_number().over(w)))
    return runs.groupBy("currency_rk", "run").agg(
        F.min("on_date").alias("gap_start"), F.max("on_date").alias("gap_end"),
        F.count("*").cast("int").alias("days")).drop("run")


def account_number_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account numbers that are not 20 digits, miss the chart, or disagree on currency."""
    t = Tables(spark, tables_dir)
    ledgers = broadcast_if_bounded(
        t.chart_raw.select(F.col("ledger_account").cast("string").alias("_ledger")).distinct())
    acc = t.account_versions("account_number", "currency_code") \
        .withColumn("_prefix", F.substring("account_number", 1, LEDGER_PREFIX_LENGTH))
    acc = acc.join(ledgers, acc["_prefix"] == ledgers["_ledger"], "left")
    num = F.col("account_number")
    issues = F.array(
        F.when(F.length(num) != ACCOUNT_NUMBER_LENGTH, F.lit("length")),
        F.when(num.rlike("[^0-9]"), F.lit("not_digits")),
        F.when(F.col("_ledger").isNull(), F.lit("no_ledger")),
        F.when(F.substring(num, 6, 3) != F.col("currency_code"), F.lit("currency")),
    )
    return acc.select("account_rk", "data_actual_date", "account_number",
                      F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


def snapshot_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance snapshots of accounts that no account version knows."""
    t = Tables(spark, tables_dir)
    known = t.accounts_raw.select("account_rk").distinct()
    return t.balance_snapshots.join(known, "account_rk", "left_anti").select(
        "on_date", "account_rk", "currency_rk", "balance_out")


# Text columns checked per table: every text column of the chart but the file name,
# the currency dictionary's code and name, and the product name.
TEXT_COLUMNS = {
    "md_ledger_account": ["chapter", "chapter_name", "section_name", "subsection_name",
                          "ledger1_account_name", "ledger_account_name", "characteristic"],
    "dict_currency": ["currency_cd", "currency_name"],
    "product_info": ["product_name"],
}

EDGE_SPACE = r"^\p{IsWhite_Space}|\p{IsWhite_Space}$"
CONTROL = "[\\x{0000}-\\x{001F}\\x{007F}-\\x{009F}]"


def dictionary_text_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary texts with edge white space, U+FFFD or control characters."""
    t = Tables(spark, tables_dir)
    parts = []
    for table, cols in TEXT_COLUMNS.items():
        df = t.read(table)
        parts.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols]))))
    texts = parts[0]
    for p in parts[1:]:
        texts = texts.unionByName(p)
    v = F.col("value")
    issues = F.array(
        F.when(v.rlike(EDGE_SPACE), F.lit("edge_space")),
        F.when(F.instr(v, "\ufffd") > 0, F.lit("replacement_char")),
        F.when(v.rlike(CONTROL), F.lit("control")),
    )
    flagged = texts.where(v.isNotNull()).select(
        "table_name", "column_name", "value",
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    return flagged.groupBy("table_name", "column_name", "value", "issue").agg(
        F.count("*").alias("rows"))


def dormant_accounts(spark: SparkSession, tables_dir: str, year_end=dt.date(2018, 12, 31),
                     quiet_days: int = 90) -> DataFrame:
    """Accounts open at year end without postings in the last ``quiet_days`` days."""
    t = Tables(spark, tables_dir)
    end = to_date(year_end)
    since = end - dt.timedelta(days=quiet_days - 1)
    d = as_date(end)
    open_accounts = t.account_versions("data_actual_end_date").where(
        (F.col("data_actual_date") <= d)
        & (F.col("data_actual_end_date").isNull() | (F.col("data_actual_end_date") >= d))
    ).select("account_rk").distinct()
    legs = posting_legs(t.postings, carry=("oper_date",))
    activity = legs.groupBy("account_rk").agg(
        F.max("oper_date").alias("last_posting_date"),
        F.max(F.when(F.col("oper_date").between(as_date(since), d), 1)).alias("recent"))
    return (open_accounts.join(activity, "account_rk", "left")
            .where(F.col("recent").isNull())
            .select("account_rk", "last_posting_date"))


def unknown_account_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts named by postings but held by no account version, with their legs' totals."""
    t = Tables(spark, tables_dir)
    legs = posting_legs(t.postings, carry=("oper_date",))
    per_account = legs.groupBy("account_rk").agg(
        F.count("*").alias("legs"), F.min("oper_date").alias("first_date"),
        F.max("oper_date").alias("last_date"), F.sum("amount").cast(MONEY).alias("amount"))
    known = t.accounts_raw.select("account_rk").distinct()
    return per_account.join(known, "account_rk", "left_anti")


def posting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings delivered more than once: copies, distinct files and distinct loads.

    Nearly all postings are single.  Counting their hashes first leaves few to be grouped by value,
    and the number of tasks grows with the postings, so that a task's share does not.
    """
    keys = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
    p = Tables(spark, tables_dir).postings.select(*keys, "src_file", "loaded_at", F.xxhash64(*keys).alias("_hash"))
    tasks = max(spark.sparkContext.defaultParallelism, p.count() // POSTINGS_PER_TASK + 1)
    p = p.repartition(tasks, "_hash")
    several = p.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1")
    return (p.join(several, "_hash", "left_semi").groupBy(*keys).agg(F.count("*").alias("copies"),
                                 F.countDistinct("src_file").alias("files"),
                                 F.countDistinct("loaded_at").alias("loads"))
            .where(F.col("copies") > 1))


def unbalanced_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with a missing amount or with credit and debit amounts that differ."""
    p = Tables(spark, tables_dir).postings
    c, d = F.col("credit_amount"), F.col("debet_amount")
    reason = F.when(c.isNull() | d.isNull(), F.lit("null_amount")).when(c != d, F.lit("mismatch"))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .withColumn("difference", (c - d).cast("decimal(24,8)")))


def ledger_prefix_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account version with the chart rows of its ledger account (5-digit prefix)."""
    from ledgerbook.plans.form101 import ledger_accounts

    t = Tables(spark, tables_dir)
    return ledger_accounts(t.account_versions("account_number", "char_type"), t.chart).select(
        "account_rk", "data_actual_date", "account_number",
        F.col("_ledger").cast("int").alias("ledger_account"), "chart_start_date", "chapter",
        "char_type", "chart_characteristic")


def balance_snapshot_reconciliation(spark: SparkSession, tables_dir: str,
                                    snapshot_date=dt.date(2018, 6, 30),
                                    period_start=dt.date(2018, 1, 1)) -> DataFrame:
    """Delivered mid-year snapshots against balances rolled forward from postings.

    A balance on the snapshot day depends only on the days up to it, so the series
    is built from the period start to the snapshot day only.
    """
    t = Tables(spark, tables_dir)
    day = to_date(snapshot_date)
    _, balances, _ = balance_period_rows(t, to_date(period_start), day)
    computed = balances.where(F.col("on_date") == as_date(day)).select(
        "account_rk", F.col("balance_out").alias("computed_balance"))
    snaps = t.balance_snapshots.where(F.col("on_date") == as_date(day)).select(
        "account_rk", F.col("balance_out").alias("snapshot_balance"))
    j = snaps.join(computed, "account_rk", "left")
    s, c = F.col("snapshot_balance"), F.col("computed_balance")
    return j.select(
        "account_rk", "snapshot_balance", "computed_balance",
        (s - c).cast("decimal(24,8)").alias("difference"),
        F.when(s.isNull(), "null_snapshot").when(c.isNull(), "missing")
        .when(s == c, "match").otherwise("differ").alias("status"))


def balance_conflicts(spark: SparkSession, tables_dir: str, start=dt.date(2018, 1, 1),
                      end=dt.date(2018, 12, 31)) -> DataFrame:
    """Accounts the daily balance series leaves out, from which day and why.

    An account-day with two sides, two different turnover rows, or (on the first
    day) two seed rows would multiply the account's balance rows; the series drops
    the account from that day on, and this report lists those accounts.
    """
    t = Tables(spark, tables_dir)
    _, _, left_out = balance_period_rows(t, to_date(start), to_date(end))
    return left_out


def ruble_revaluation_gap(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """Month-end foreign-currency balances: accumulated rubles against revalued rubles.

    The balance mart accumulates each day's turnover converted at that day's rate
    and never revalues the ruble balance.  For each month end of ``year`` and each
    foreign-currency account (currency from the version valid that day, end
    inclusive), the native balance is revalued at the rate valid that day (rate 1
    when none) and compared with the accumulated ruble balance.
    """
    from ledgerbook.functions.dates import month_bounds
    from ledgerbook.functions.money import convert

    t = Tables(spark, tables_dir)
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    _, balances, _ = balance_period_rows(t, start, end)
    month_ends = [as_date(month_bounds(year, m)[1]) for m in range(1, 13)]
    at_end = balances.where(F.col("on_date").isin(*month_ends))
    versions = t.account_versions("data_actual_end_date", "currency_rk", "currency_code") \
        .where(~F.col("currency_code").isin(*RUBLE_CODES))
    foreign = at_end.join(
        versions, (at_end["account_rk"] == versions["account_rk"])
        & (versions["data_actual_date"] <= at_end["on_date"])
        & (versions["data_actual_end_date"].isNull()
           | (versions["data_actual_end_date"] >= at_end["on_date"])), "inner") \
        .select(at_end["on_date"], at_end["account_rk"], versions["currency_rk"],
                at_end["balance_out"], at_end["balance_out_rub"])
    calendar = broadcast_if_bounded(
        rate_calendar(t.rates, start, end).where(F.col("on_date").isin(*month_ends))
        .select("currency_rk", "on_date", F.col("reduced_cource").alias("rate")))
    priced = foreign.join(calendar, ["currency_rk", "on_date"], "left")
    revalued = convert("balance_out", "rate")
    return priced.select(
        "on_date", "account_rk", "currency_rk", "balance_out", "balance_out_rub",
        F.coalesce(F.col("rate"), F.lit(1).cast("decimal(14,8)")).alias("rate"),
        revalued.alias("revalued_rub"),
        (revalued - F.col("balance_out_rub")).cast("decimal(24,8)").alias("gap"))
