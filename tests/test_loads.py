"""Loading: upsert semantics, whole-file rejection, encodings and load logs.

All delivered lines below are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from ledgerbook.plans import loads
from ledgerbook.sources.warehouse import Warehouse

LINES = T.StructType([T.StructField("file_name", T.StringType()),
                      T.StructField("line_no", T.IntegerType()),
                      T.StructField("line", T.BinaryType())])


def landing_folder(spark, files: dict[str, list[bytes]]) -> str:
    rows = [(name, i + 1, bytearray(line)) for name, lines in files.items()
            for i, line in enumerate(lines)]
    root = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(root, "landing_lines.parquet"))
    return root


POSTING_HEADER = b"OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT"
DEAL_HEADER = (b"deal_rk,deal_num,deal_name,deal_sum,client_rk,account_rk,agreement_rk,"
               b"deal_start_date,department_rk,product_rk,deal_type_cd,effective_from_date,"
               b"effective_to_date")


def test_upsert_last_row_wins_and_counts(spark):
    schema = "k string, v int, src_file string, src_line int"
    target = spark.createDataFrame([("a", 10, "f0", 1), ("b", 20, "f0", 2)], schema)
    batch = spark.createDataFrame([("b", 21, "f1", 2), ("c", 30, "f1", 3), ("c", 31, "f1", 4)],
                                  schema)
    merged = loads.upsert(target, batch, ["k"], ["k", "v"])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 10), ("b", 21), ("c", 31)]
    counts = loads.upsert_counts_of(target, batch, ["k"]).first()
    assert (counts.inserted, counts.updated, counts.total) == (1, 2, 3)
    again = loads.upsert(merged.selectExpr("*", "'f0' src_file", "1 src_line"), batch, ["k"],
                         ["k", "v"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_bad_posting_file_is_rejected_whole(spark):
    folder = landing_folder(spark, {
        "ft_posting_f_1.csv": [POSTING_HEADER, b"9-1-2018;1;2;10.50;10.50", b"09-01-2018;3;4;;7"],
        "ft_posting_f_2.csv": [POSTING_HEADER, b"31-02-2018;1;2;1;1", b"1-1-2018;1;2;1;1"],
    })
    wh = Warehouse(spark)
    rows = loads.load_postings_append(spark, folder, wh).collect()
    assert {r.src_file for r in rows} == {"ft_posting_f_1.csv"}
    assert len(rows) == 2
    empty = [r for r in rows if r.src_line == 3][0]
    assert empty.credit_amount is None and empty.debet_amount == Decimal(7)
    assert rows[0].oper_date == dt.date(2018, 1, 9)
    log = {r.file_name: r for r in wh.read("data_load_log").collect()}
    assert log["ft_posting_f_2.csv"].status == "FAILED" and log["ft_posting_f_2.csv"].record_count == 0
    assert log["ft_posting_f_1.csv"].status == "SUCCESS" and log["ft_posting_f_1.csv"].record_count == 2
    checks = {(r.file_name, r.rule): r.bad_lines for r in loads.constraint_check(spark, folder).collect()}
    assert checks == {("ft_posting_f_2.csv", "date"): 1}


def test_same_deal_text_in_utf8_and_windows_1251_loads_equal(spark):
    text = '9001,ЛК-1,"Кредит, залог",100.00,1,2,3,2017-01-05,4,5,MRT,2018-04-01,2999-12-31'
    folder = landing_folder(spark, {
        "deal_info_1.csv": [DEAL_HEADER, text.encode("utf-8")],
        "deal_info_2.csv": [DEAL_HEADER, text.encode("cp1251")],
    })
    enc = {r.file_name: r.encoding for r in loads.file_encoding_detection(spark, folder).collect()}
    assert enc == {"deal_info_1.csv": "utf-8", "deal_info_2.csv": "windows-1251"}
    rows = loads.load_deals_mixed_encoding(spark, folder).collect()
    values = {tuple(v for k, v in r.asDict().items() if k not in ("src_file",)) for r in rows}
    assert len(values) == 1
    r = rows[0]
    assert r.deal_name == "Кредит, залог" and r.deal_num == "ЛК-1" and r.deal_sum == 100


def test_account_file_with_long_number_rejected_by_length(spark):
    header = b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE"
    good = "2018-01-01;2050-12-31;7;30102643000000000007;А;30;643".encode()
    long_number = "2018-01-01;2050-12-31;8;301026430000000000008;А;30;643".encode()
    folder = landing_folder(spark, {"md_account_d_1.csv": [header, good],
                                    "md_account_d_2.csv": [header, long_number]})
    checks = {(r.file_name, r.rule) for r in loads.constraint_check(spark, folder).collect()}
    assert checks == {("md_account_d_2.csv", "length")}


BALANCE_HEADER = b"ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"


def test_single_table_reload_upserts_and_is_idempotent(spark):
    import shutil

    from tests.ledger_fixture import january_ledger

    folder = january_ledger(spark)
    lines = landing_folder(spark, {
        "ft_balance_f_1.csv": [BALANCE_HEADER, b"31.12.2017;1;1;1500.00", b"31.12.2017;9;1;"],
        "ft_balance_f_2.csv": [BALANCE_HEADER, b"31.12.2017;1;1;1600.00", b"31.12.2017;x;1;5"],
        "ft_balance_f_3.csv": [BALANCE_HEADER, b"31.12.2017;9;3;7.5"],
    })
    shutil.copytree(os.path.join(lines, "landing_lines.parquet"),
                    os.path.join(folder, "landing_lines.parquet"))
    wh = Warehouse(spark)
    first = {(r.on_date, r.account_rk): r for r in loads.load_single_table(spark, folder, wh).collect()}
    # file 2 is rejected whole (a key that is not an integer), so account 1 keeps file 1's value;
    # account 9 is inserted by file 1 and updated by file 3
    assert first[(dt.date(2017, 12, 31), 1)].balance_out == Decimal("1500")
    assert first[(dt.date(2017, 12, 31), 9)].balance_out == Decimal("7.5")
    assert first[(dt.date(2017, 12, 31), 9)].currency_rk == 3
    assert len(first) == 4
    again = {(r.on_date, r.account_rk): tuple(r) for r in
             loads.load_single_table(spark, folder, Warehouse(spark)).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}
    log = {r.file_name: r.status for r in wh.read("data_load_log").collect()}
    assert log == {"ft_balance_f_1.csv": "SUCCESS", "ft_balance_f_2.csv": "FAILED",
                   "ft_balance_f_3.csv": "SUCCESS"}
