"""Learning which payment holidays end early at the borrower's request.

Rows are the loan-holiday mart rows that have a holiday.  The model is a
logistic regression from Spark ML over one-hot holiday and deal types and a few
numeric features (deal size, planned holiday length, time to the last possible
date, deal age at the holiday start).  It trains on holidays starting before the
cut-off whose outcome is known and scores every holiday starting on or after it;
the outcome and the actual finish date are never features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, to_date
from ledgerbook.plans.loans import loan_holiday_rows
from ledgerbook.sources.tables import Tables

CATEGORICAL = ["loan_holiday_type_cd", "deal_type_cd"]
NUMERIC = ["log_deal_sum", "planned_days", "days_to_last_possible", "deal_age_days",
           "start_month"]


def holiday_features(rows: DataFrame) -> DataFrame:
    """Model features of loan-holiday rows; NULLs become a category or 0."""
    start = F.col("loan_holiday_start_date")
    return rows.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("deal_sum").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_deal_sum"),
        F.coalesce(F.datediff("loan_holiday_finish_date", start), F.lit(0)).cast("double")
        .alias("planned_days"),
        F.coalesce(F.datediff("loan_holiday_last_possible_date", start), F.lit(0)).cast("double")
        .alias("days_to_last_possible"),
        F.coalesce(F.datediff(start, "deal_start_date"), F.lit(0)).cast("double")
        .alias("deal_age_days"),
        F.coalesce(F.month(start), F.lit(0)).cast("double").alias("start_month"),
        *[F.coalesce(F.col(c), F.lit("none")).alias(f"{c}_cat") for c in CATEGORICAL],
    )


def early_finish_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=0.01, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def holiday_early_finish_model(spark: SparkSession, tables_dir: str,
                               cutoff=dt.date(2018, 7, 1)) -> DataFrame:
    """p_early for every holiday starting on or after ``cutoff``, trained on earlier ones."""
    t = Tables(spark, tables_dir)
    rows = loan_holiday_rows(t.deals, t.loan_holidays, t.products) \
        .where(F.col("loan_holiday_start_date").isNotNull()
               | F.col("loan_holiday_type_cd").isNotNull())
    feats = holiday_features(rows)
    cut = as_date(to_date(cutoff))
    start = F.col("loan_holiday_start_date")
    train = feats.where(F.col("loan_holiday_finish_flg").isNotNull() & (start < cut)) \
        .withColumn("label", F.col("loan_holiday_finish_flg").cast("double"))
    score = feats.where(start >= cut)
    out_cols = ["deal_rk", "effective_from_date", "loan_holiday_start_date"]
    labels = [r[0] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        # nothing to learn from: the observed early share, or one half without data
        rate = labels[0] if labels else 0.5
        return score.select(*out_cols, F.lit(float(rate)).alias("p_early"))
    fitted = early_finish_pipeline().fit(train)
    scored = fitted.transform(score)
    return scored.select(*out_cols, vector_to_array("probability")[1].alias("p_early"))
