"""Table schemas, column types and the domain constants of the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# Money is exact: DECIMAL(23,8) for amounts and balances, DECIMAL(14,8) for rates.
MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)
MONEY_SUM = T.DecimalType(33, 8)

# Account sides are the Cyrillic letters A (asset) and Pe (liability); a Latin 'A'
# is a different code and makes the balance jobs skip the account.
SIDE_ASSET = "А"
SIDE_LIABILITY = "П"
SIDES = (SIDE_ASSET, SIDE_LIABILITY)

# Currency codes of the Russian ruble: the current ISO code and the pre-1998 code.
RUBLE_CODES = ("643", "810")

# Length of an account number and of its ledger-account prefix.
ACCOUNT_NUMBER_LENGTH = 20
LEDGER_PREFIX_LENGTH = 5

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub",
                    "debet_amount", "debet_amount_rub"]
BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]

TURNOVER = T.StructType([
    T.StructField("on_date", T.DateType()),
    T.StructField("account_rk", T.LongType()),
    T.StructField("credit_amount", MONEY),
    T.StructField("credit_amount_rub", MONEY),
    T.StructField("debet_amount", MONEY),
    T.StructField("debet_amount_rub", MONEY),
])

BALANCE = T.StructType([
    T.StructField("on_date", T.DateType()),
    T.StructField("account_rk", T.LongType()),
    T.StructField("balance_out", MONEY),
    T.StructField("balance_out_rub", MONEY),
])

F101_MEASURES = ["balance_in", "turn_deb", "turn_cre", "balance_out"]
F101_COLUMNS = (["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
                + [f"{m}_{b}" for m in F101_MEASURES for b in ("rub", "val", "total")])

F101 = T.StructType(
    [T.StructField("from_date", T.DateType()),
     T.StructField("to_date", T.DateType()),
     T.StructField("chapter", T.StringType()),
     T.StructField("ledger_account", T.StringType()),
     T.StructField("characteristic", T.StringType())]
    + [T.StructField(c, MONEY) for c in F101_COLUMNS[5:]]
)

BALANCE_MOVEMENT = T.StructType([
    T.StructField("account_rk", T.LongType()),
    T.StructField("currency_name", T.StringType()),
    T.StructField("department_rk", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("account_in_sum", MONEY),
    T.StructField("account_out_sum", MONEY),
])

POSTING = T.StructType([
    T.StructField("oper_date", T.DateType()),
    T.StructField("credit_account_rk", T.LongType()),
    T.StructField("debet_account_rk", T.LongType()),
    T.StructField("credit_amount", MONEY),
    T.StructField("debet_amount", MONEY),
    T.StructField("src_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LOADED_POSTING = T.StructType([
    T.StructField("oper_date", T.DateType()),
    T.StructField("credit_account_rk", T.LongType()),
    T.StructField("debet_account_rk", T.LongType()),
    T.StructField("credit_amount", MONEY),
    T.StructField("debet_amount", MONEY),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.IntegerType()),
])

DEAL = T.StructType([
    T.StructField("deal_rk", T.LongType()),
    T.StructField("deal_num", T.StringType()),
    T.StructField("deal_name", T.StringType()),
    T.StructField("deal_sum", MONEY),
    T.StructField("client_rk", T.LongType()),
    T.StructField("account_rk", T.LongType()),
    T.StructField("agreement_rk", T.LongType()),
    T.StructField("deal_start_date", T.DateType()),
    T.StructField("department_rk", T.LongType()),
    T.StructField("product_rk", T.LongType()),
    T.StructField("deal_type_cd", T.StringType()),
    T.StructField("effective_from_date", T.DateType()),
    T.StructField("effective_to_date", T.DateType()),
])

LEDGER_CHART_FULL = T.StructType([
    T.StructField("chapter", T.StringType()),
    T.StructField("chapter_name", T.StringType()),
    T.StructField("section_number", T.IntegerType()),
    T.StructField("section_name", T.StringType()),
    T.StructField("subsection_name", T.StringType()),
    T.StructField("ledger1_account", T.IntegerType()),
    T.StructField("ledger1_account_name", T.StringType()),
    T.StructField("ledger_account", T.IntegerType()),
    T.StructField("ledger_account_name", T.StringType()),
    T.StructField("characteristic", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("is_resident", T.IntegerType()),
    T.StructField("is_reserve", T.IntegerType()),
    T.StructField("is_reserved", T.IntegerType()),
    T.StructField("is_loan", T.IntegerType()),
    T.StructField("is_reserved_assets", T.IntegerType()),
    T.StructField("is_overdue", T.IntegerType()),
    T.StructField("is_interest", T.IntegerType()),
    T.StructField("is_rub_only", T.IntegerType()),
    T.StructField("pair_account", T.StringType()),
    T.StructField("min_term", T.StringType()),
    T.StructField("min_term_measure", T.StringType()),
    T.StructField("max_term", T.StringType()),
    T.StructField("max_term_measure", T.StringType()),
    T.StructField("ledger_acc_full_name_translit", T.StringType()),
    T.StructField("is_revaluation", T.StringType()),
    T.StructField("is_correct", T.StringType()),
])

# Character limits of the ledger chart's text columns, counted in characters.
LEDGER_CHART_LIMITS = {
    "chapter": 1,
    "chapter_name": 16,
    "section_name": 22,
    "subsection_name": 21,
    "ledger1_account_name": 47,
    "ledger_account_name": 153,
    "characteristic": 1,
}

# Character limits of the account dimension's text columns.
ACCOUNT_LIMITS = {"account_number": 20, "char_type": 1, "currency_code": 3}

PROC_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("proc_name", T.StringType()),
    T.StructField("on_date", T.DateType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration", T.DayTimeIntervalType(0, 3)),
    T.StructField("row_count", T.IntegerType()),
])

LOAD_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("record_count", T.IntegerType()),
])
