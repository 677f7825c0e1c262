"""Exchange rates by day.

The rate table holds versions: a rate valid from ``data_actual_date`` up to, but
not including, ``data_actual_end_date`` (open when NULL).  Joining facts to
versions by a date range is a range join; expanding the versions to one row per
(currency, day) of the period turns every conversion into an equi-join on
(currency_rk, on_date).  The calendar has at most currencies x days rows, a bound
that does not grow with the postings, so it can be broadcast once it is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, day_series


def rate_calendar(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per rate version and day of [start, end] on which it is valid.

    Output columns: currency_rk, on_date, reduced_cource, code_iso_num.  Overlapping
    versions give several rows for a day; a day without a valid version gives none.
    """
    s, e = as_date(start), as_date(end)
    first = F.greatest(F.col("data_actual_date"), s)
    # exclusive end: the last valid day is end - 1
    last = F.least(F.coalesce(F.date_sub(F.col("data_actual_end_date"), 1), e), e)
    return (
        rates.where((F.col("data_actual_date") <= e)
                    & (F.col("data_actual_end_date").isNull() | (F.col("data_actual_end_date") > s)))
        .select("currency_rk", F.explode(day_series(first, last)).alias("on_date"),
                "reduced_cource", "code_iso_num")
    )
