"""Double-entry postings as per-account legs.

A posting moves an amount from a credit account to a debit account.  Per-account
work (turnover, activity, outliers) needs each posting as two legs; ``inline`` over
a two-element array does that inside one projection, with no join or union, so
the legs stay in the scan's whole-stage-codegen pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.schemas import MONEY


def posting_legs(postings: DataFrame, carry: Sequence[str] = ("oper_date", "src_file", "loaded_at")
                 ) -> DataFrame:
    """Two rows per posting: leg 'credit' (credit account, credit amount) and leg 'debit'.

    Output columns: the ``carry`` columns, then account_rk, leg, amount, in the
    order oper_date, account_rk, leg, amount, src_file, loaded_at when carried.
    """
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit("credit").alias("leg"),
                 F.col("credit_amount").cast(MONEY).alias("amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit("debit").alias("leg"),
                 F.col("debet_amount").cast(MONEY).alias("amount")),
    )
    exploded = postings.select(*carry, F.inline(legs))
    head = [c for c in ("oper_date",) if c in carry]
    tail = [c for c in carry if c != "oper_date"]
    return exploded.select(*head, "account_rk", "leg", "amount", *tail)


def daily_side_sums(postings: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Credit and debit totals per (on_date, account_rk) in one grouped pass.

    Postings that differ in one of the columns ``apart`` are summed apart.

    credit_amount sums the credit legs of the account, debet_amount its debit legs;
    NULL amounts are skipped and a side with no non-NULL amount is NULL.  The
    aggregate is partial before the shuffle, so a hot account costs one row per
    map task, not one per posting.
    """
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").cast(MONEY).alias("c"),
                 F.lit(None).cast(MONEY).alias("d")),
        F.struct(F.col("debet_account_rk").alias("account_rk"),
                 F.lit(None).cast(MONEY).alias("c"),
                 F.col("debet_amount").cast(MONEY).alias("d")),
    )
    return (
        postings.select(F.col("oper_date").alias("on_date"), *apart, F.inline(legs))
        .groupBy("on_date", "account_rk", *apart)
        .agg(F.sum("c").cast(MONEY).alias("credit_amount"),
             F.sum("d").cast(MONEY).alias("debet_amount"))
    )
