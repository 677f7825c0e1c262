"""The salted as-of join gives the same rows as the plain one."""

import datetime as dt

from pyspark.sql import types as T

from ledgerbook.operators.joins import join_as_of, join_as_of_skewed


def test_salted_and_broadcast_paths_equal_plain_join(spark):
    base = dt.date(2018, 1, 1)
    legs = spark.createDataFrame(
        [(base + dt.timedelta(days=i % 40), 1 if i % 3 else (i % 7) + 2, "credit", i * 1.0)
         for i in range(600)] + [(base, 99, "debit", 5.0)],
        "oper_date date, account_rk long, leg string, amount double")
    versions = spark.createDataFrame(
        [(base, base + dt.timedelta(days=10), 1, "А"), (base + dt.timedelta(days=5), None, 1, "П"),
         (base, None, 2, "А"), (base + dt.timedelta(days=20), None, 3, "П")],
        T.StructType([T.StructField("data_actual_date", T.DateType()),
                      T.StructField("data_actual_end_date", T.DateType()),
                      T.StructField("account_rk", T.LongType()),
                      T.StructField("char_type", T.StringType())]))
    cols = ["data_actual_date", "char_type"]
    plain = sorted(map(tuple, join_as_of(legs, versions, "account_rk", "oper_date",
                                         version_columns=cols).collect()), key=str)
    for max_rows in (0, 100):
        got = join_as_of_skewed(legs, versions, "account_rk", "oper_date",
                                salt_columns=["oper_date", "leg", "amount"], buckets=4,
                                max_broadcast_rows=max_rows, version_columns=cols)
        assert sorted(map(tuple, got.collect()), key=str) == plain
