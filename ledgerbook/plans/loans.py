"""Loan deals, payment holidays and products.

``loan_holiday_info`` matches every deal version to the holiday versions and
product versions that start on the same day (equal start dates, not overlap).
The product table is small and fixed in size and is broadcast after a row-count
check; deals and holidays both grow and meet in a shuffle join on
(deal_rk, effective_from_date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, to_date
from ledgerbook.operators.joins import broadcast_if_bounded
from ledgerbook.plans.loads import load_deals_mixed_encoding
from ledgerbook.schemas import MONEY_SUM
from ledgerbook.sources.tables import Tables
from ledgerbook.sources.warehouse import Warehouse

HOLIDAY_COLUMNS = ["loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date",
                   "loan_holiday_fact_finish_date", "loan_holiday_finish_flg",
                   "loan_holiday_last_possible_date"]
LOAN_HOLIDAY_COLUMNS = (["deal_rk", "effective_from_date", "effective_to_date", "agreement_rk",
                         "client_rk", "department_rk", "product_rk", "product_name",
                         "deal_type_cd", "deal_start_date", "deal_name", "deal_number",
                         "deal_sum"] + HOLIDAY_COLUMNS)


def loan_holiday_rows(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    d = deals.alias("d")
    h = holidays.alias("h")
    p = broadcast_if_bounded(products.select("product_rk", "product_name",
                                             "effective_from_date")).alias("p")
    j = (d.join(h, (F.col("d.deal_rk") == F.col("h.deal_rk"))
                & (F.col("d.effective_from_date") == F.col("h.effective_from_date")), "left")
         .join(p, (F.col("d.product_rk") == F.col("p.product_rk"))
               & (F.col("d.effective_from_date") == F.col("p.effective_from_date")), "left"))
    return j.select(
        F.col("d.deal_rk").alias("deal_rk"),
        F.col("h.effective_from_date").alias("effective_from_date"),
        F.col("h.effective_to_date").alias("effective_to_date"),
        *[F.col(f"d.{c}").alias(c) for c in ("agreement_rk", "client_rk", "department_rk",
                                             "product_rk")],
        F.col("p.product_name").alias("product_name"),
        *[F.col(f"d.{c}").alias(c) for c in ("deal_type_cd", "deal_start_date", "deal_name")],
        F.col("d.deal_num").alias("deal_number"),
        F.col("d.deal_sum").alias("deal_sum"),
        *[F.col(f"h.{c}").alias(c) for c in HOLIDAY_COLUMNS],
    )


def loan_holiday_info(spark: SparkSession, tables_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Deal versions with their payment holidays and product names; writes the mart."""
    wh = warehouse or Warehouse(spark)
    t = Tables(spark, tables_dir, wh)
    rows = loan_holiday_rows(t.deals, t.loan_holidays, t.products)
    wh.overwrite("loan_holiday_info", rows, rows.schema)
    return wh.read("loan_holiday_info").select(*LOAN_HOLIDAY_COLUMNS)


def loan_holiday_refresh(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load newly delivered deal files, then rebuild the mart from all deals."""
    wh = warehouse or Warehouse(spark)
    load_deals_mixed_encoding(spark, tables_dir, wh)
    return loan_holiday_info(spark, tables_dir, wh)


def holiday_by_product_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holidays, distinct deals, early finishes and deal volume per product and holiday type."""
    t = Tables(spark, tables_dir)
    rows = loan_holiday_rows(t.deals, t.loan_holidays, t.products) \
        .where(F.col("loan_holiday_type_cd").isNotNull())
    return rows.groupBy("product_rk", "loan_holiday_type_cd").agg(
        F.count("*").alias("holidays"),
        F.countDistinct("deal_rk").alias("deals"),
        F.count_if(F.col("loan_holiday_finish_flg")).alias("early"),
        F.sum("deal_sum").cast(MONEY_SUM).alias("deal_sum"))


def deal_versions_as_of(spark: SparkSession, tables_dir: str, on_date=dt.date(2018, 8, 15)
                        ) -> DataFrame:
    """Deal versions in force on a day (end inclusive), rows delivered twice collapsed."""
    d = as_date(to_date(on_date))
    deals = Tables(spark, tables_dir).deals
    return (deals.where((F.col("effective_from_date") <= d)
                        & (F.col("effective_to_date").isNull() | (F.col("effective_to_date") >= d)))
            .distinct())
