"""Small ledgers built by the tests, written as a tables folder.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ledgerbook.schemas import MONEY, POSTING, RATE

D = dt.date
ACCOUNT = T.StructType([
    T.StructField("data_actual_date", T.DateType()), T.StructField("data_actual_end_date", T.DateType()),
    T.StructField("account_rk", T.LongType()), T.StructField("account_number", T.StringType()),
    T.StructField("char_type", T.StringType()), T.StructField("currency_rk", T.LongType()),
    T.StructField("currency_code", T.StringType()), T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.IntegerType())])
SNAPSHOT = T.StructType([
    T.StructField("on_date", T.DateType()), T.StructField("account_rk", T.LongType()),
    T.StructField("currency_rk", T.LongType()), T.StructField("balance_out", MONEY),
    T.StructField("src_file", T.StringType()), T.StructField("src_line", T.IntegerType())])
RATES = T.StructType([
    T.StructField("data_actual_date", T.DateType()), T.StructField("data_actual_end_date", T.DateType()),
    T.StructField("currency_rk", T.LongType()), T.StructField("reduced_cource", RATE),
    T.StructField("code_iso_num", T.StringType()), T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.IntegerType())])
CHART = T.StructType([
    T.StructField("chapter", T.StringType()), T.StructField("chapter_name", T.StringType()),
    T.StructField("section_number", T.IntegerType()), T.StructField("section_name", T.StringType()),
    T.StructField("subsection_name", T.StringType()), T.StructField("ledger1_account", T.IntegerType()),
    T.StructField("ledger1_account_name", T.StringType()), T.StructField("ledger_account", T.IntegerType()),
    T.StructField("ledger_account_name", T.StringType()), T.StructField("characteristic", T.StringType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
    T.StructField("src_file", T.StringType()), T.StructField("src_line", T.IntegerType())])

CURRENCY = {"643": 1, "810": 2, "840": 3}


def account(rk: int, ledger: int, side: str, code: str, start=D(2018, 1, 1), end=D(2018, 1, 31),
            line: int = 1):
    number = f"{ledger}{code}{rk:012d}"
    return (start, end, rk, number, side, CURRENCY[code], code, "md_account_d_1.csv", line)


def posting(day: dt.date, credit: int, debit: int, amount, file: str = "ft_posting_f_1.csv"):
    a = Decimal(str(amount))
    return (day, credit, debit, a, a, file, dt.datetime(2018, 2, 1, 10, 0, 0))


def write_ledger(spark: SparkSession, accounts, postings, snapshots, rates, ledgers) -> str:
    root = tempfile.mkdtemp(prefix="ledger-fixture-")
    tables = {
        "md_account": (accounts, ACCOUNT),
        "ft_posting": (postings, POSTING),
        "ft_balance": (snapshots, SNAPSHOT),
        "md_exchange_rate": (rates, RATES),
        "md_ledger_account": ([("А", "Balance", 1, "S", "SS", ledger // 100, "N", ledger, "Name",
                                "А", D(2010, 1, 1), None, "md_ledger_account_s.csv", i + 2)
                               for i, ledger in enumerate(ledgers)], CHART),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def january_ledger(spark: SparkSession, drop_opening_of: int | None = None,
                   ledger_of_2: int = 30111) -> str:
    """Three accounts, USD at 50 until 2018-01-01 and 60 after, five postings."""
    accounts = [account(1, 30102, "А", "643"), account(2, ledger_of_2, "П", "810", line=2),
                account(3, 30114, "А", "840", line=3)]
    postings = [posting(D(2018, 1, 9), 2, 1, 100), posting(D(2018, 1, 9), 1, 2, 30),
                posting(D(2018, 1, 10), 2, 1, 7),
                (D(2018, 1, 15), 3, 3, Decimal(1), Decimal(4), "ft_posting_f_1.csv",
                 dt.datetime(2018, 2, 1)),
                (D(2018, 1, 31), 3, 3, Decimal(2), Decimal(5), "ft_posting_f_1.csv",
                 dt.datetime(2018, 2, 1))]
    snapshots = [(D(2017, 12, 31), rk, CURRENCY[code], Decimal(v), "ft_balance_f_1.csv", rk + 1)
                 for rk, code, v in ((1, "643", 1000), (2, "810", 500), (3, "840", 10))
                 if rk != drop_opening_of]
    rates = [(D(2017, 12, 1), D(2018, 1, 1), 3, Decimal(50), "840", "md_exchange_rate_d.csv", 2),
             (D(2018, 1, 1), D(2018, 2, 1), 3, Decimal(60), "840", "md_exchange_rate_d.csv", 3)]
    ledgers = sorted({30102, 30114, ledger_of_2})
    return write_ledger(spark, accounts, postings, snapshots, rates, ledgers)
