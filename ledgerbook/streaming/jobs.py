"""Structured Streaming versions of the posting loads and the daily marts.

All jobs read a folder of arriving files with Spark's file stream source, whose
checkpoint remembers the files already processed, and write with
``foreachBatch`` into tables keyed by the micro-batch id.  A batch that is
replayed after a stop overwrites its own output instead of adding to it, so each
input file counts exactly once however the stream is batched or restarted.

* ``stream_landing_files``: delivered posting files, validated and appended
  whole or rejected whole, one load-log row per file.
* ``stream_reload_dedup``: postings with rows repeated by a second load of a file
  dropped; per-file first load dates are the stream's state.
* ``stream_turnover``: per-batch (day, account) side sums are the state; every
  batch recomputes and replaces exactly the days it touched in the turnover mart.
* ``stream_balances``: as ``stream_turnover``, then restates the balance mart
  from the earliest touched day to the latest day it has, seeded by the stored day
  before it.  Days still without postings follow when the stream has read all files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerbook.functions.dates import as_date
from ledgerbook.operators.balances import balance_series
from ledgerbook.operators.legs import daily_side_sums
from ledgerbook.plans.balance import BALANCE_MART, LEFT_OUT, PROC_BALANCE, opening_rows
from ledgerbook.plans.turnover import PROC_TURNOVER, _days, turnover_from_sums
from ledgerbook.schemas import BALANCE, BALANCE_COLUMNS, LOAD_LOG, LOADED_POSTING, POSTING, \
    TURNOVER, TURNOVER_COLUMNS
from ledgerbook.sources import landing
from ledgerbook.sources.landing import POSTING_FILE
from ledgerbook.sources.tables import Tables
from ledgerbook.sources.warehouse import Warehouse, wall_clock

LANDING_LINE = T.StructType([T.StructField("file_name", T.StringType()),
                             T.StructField("line_no", T.IntegerType()),
                             T.StructField("line", T.BinaryType())])
#: Size of the delivered files that one micro-batch takes.
BATCH_BYTES = 256 << 20
POSTING_ARRIVAL = T.StructType(POSTING.fields + [T.StructField("load_date", T.DateType())])


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run a stream over everything available now, in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_write(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=N``; a replay overwrites them."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _checkpoint(wh: Warehouse, name: str, checkpoint: str | None) -> str:
    return checkpoint or f"{wh.root}/_streams/{name}"


# landing files ---------------------------------------------------------------------
def stream_landing_files(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                         checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest posting files as they land; return every row appended so far.

    ``landing_dir`` receives one Parquet file of raw lines (file_name, line_no,
    line) per delivered file, so a micro-batch always holds whole files.  A batch takes
    files up to ``BATCH_BYTES``, so that small ones don't cost a batch each; ``max_files``
    limits their number instead.
    """
    out = f"{warehouse.root}/ft_posting_streamed"
    logs = f"{warehouse.root}/ft_posting_stream_log"
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(LANDING_LINE).option(*limit).parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        began = wall_clock()
        rows, status = landing.accepted_rows(batch, POSTING_FILE)
        _batch_write(rows.select(*[f.name for f in LOADED_POSTING.fields]), out, batch_id)
        log = status.select(
            F.lit(began.isoformat(sep=" ")).cast("timestamp_ntz").alias("start_time"),
            F.lit(wall_clock().isoformat(sep=" ")).cast("timestamp_ntz").alias("end_time"),
            F.when(F.col("accepted"), "SUCCESS").otherwise("FAILED").alias("status"),
            F.when(~F.col("accepted"), F.concat(F.lit("rejected: "), F.col("first_error")))
            .alias("error_message"),
            F.col("file_name"),
            F.when(F.col("accepted"), F.col("data_lines")).otherwise(0).cast("int")
            .alias("record_count"))
        _batch_write(log, logs, batch_id)

    _run(stream, handle, _checkpoint(warehouse, "landing_files", checkpoint))
    return spark.read.schema(LOADED_POSTING).parquet(out).select(
        *[f.name for f in LOADED_POSTING.fields])


def stream_load_log(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The load log of the landing stream, ids distinct and positive."""
    raw = spark.read.parquet(f"{warehouse.root}/ft_posting_stream_log")
    return raw.select((F.monotonically_increasing_id() + 1).alias("id"),
                      *[f.name for f in LOAD_LOG.fields if f.name != "id"])


# reload dedup ----------------------------------------------------------------------
def stream_reload_dedup(spark: SparkSession, arrivals_dir: str, warehouse: Warehouse,
                        checkpoint: str | None = None, max_files: int = 128) -> DataFrame:
    """Postings without the rows that a later-day load of the same file repeated.

    The state is one row per source file: the first day it was loaded.  Each batch
    stores its rows and its files' first load days; the result keeps the rows
    loaded on their file's first day.  Because the rule is re-applied against the
    state of all batches, the result does not depend on how the arrivals are
    batched, even if they are out of order.
    """
    rows_path = f"{warehouse.root}/reload_rows"
    state_path = f"{warehouse.root}/reload_first_load"
    stream = (spark.readStream.schema(POSTING_ARRIVAL).option("maxFilesPerTrigger", max_files)
              .parquet(arrivals_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(*[f.name for f in POSTING.fields])
        _batch_write(b, rows_path, batch_id)
        _batch_write(b.groupBy("src_file").agg(F.min(F.to_date("loaded_at")).alias("first_day")),
                     state_path, batch_id)

    _run(stream, handle, _checkpoint(warehouse, "reload_dedup", checkpoint))
    first = spark.read.parquet(state_path).groupBy("src_file").agg(
        F.min("first_day").alias("first_day"))
    rows = spark.read.schema(POSTING).parquet(rows_path)
    kept = rows.join(first, "src_file").where(F.to_date("loaded_at") == F.col("first_day"))
    return kept.select(*[f.name for f in POSTING.fields])


# turnover and balances -------------------------------------------------------------
class MartStream:
    """Keeps the turnover mart (and optionally the balance mart) current per batch."""

    def __init__(self, spark: SparkSession, tables_dir: str, wh: Warehouse, start: dt.date,
                 end: dt.date, balances: bool):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.wh = wh
        self.start, self.end = start, end
        self.balances = balances
        self.sums_path = f"{wh.root}/turnover_side_sums"
        wh.ensure("dm_account_turnover_f", TURNOVER, "on_date")
        if balances:
            wh.ensure(BALANCE_MART, BALANCE, "on_date")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        s, e = as_date(self.start), as_date(self.end)
        sums = daily_side_sums(batch.where(F.col("oper_date").between(s, e)))
        _batch_write(sums, self.sums_path, batch_id)
        # the days this batch touched: at most the days of the period
        touched = sorted(r[0] for r in
                         self.spark.read.parquet(f"{self.sums_path}/batch_id={batch_id}")
                         .select("on_date").distinct().collect())
        if not touched:
            return
        self.restate_turnover(touched)
        if self.balances:
            self.restate_balances(touched[0], touched[-1])

    def all_sums(self) -> DataFrame:
        return self.spark.read.parquet(self.sums_path).drop("batch_id")

    def restate_turnover(self, touched: list[dt.date]) -> None:
        sums = (self.all_sums().where(F.col("on_date").isin(*[as_date(d) for d in touched]))
                .groupBy("on_date", "account_rk")
                .agg(F.sum("credit_amount").alias("credit_amount"),
                     F.sum("debet_amount").alias("debet_amount")))
        rows = turnover_from_sums(sums, self.tables.accounts_raw,
                                  self.tables.account_versions("data_actual_end_date",
                                                               "currency_rk"),
                                  self.tables.rates, min(touched), max(touched))
        began = wall_clock()
        counts, _ = self.wh.replace_dates("dm_account_turnover_f", rows.select(*TURNOVER_COLUMNS),
                                          TURNOVER, "on_date", touched)
        self.wh.log_procedure(PROC_TURNOVER, counts, began, wall_clock())

    def restate_balances(self, first_day: dt.date, last_day: dt.date) -> None:
        """Recompute the balance mart from ``first_day`` to ``last_day``.

        Days that the mart has after ``last_day`` are recomputed too, and so are days that it
        lacks before ``first_day``, so it always holds every day up to its latest.
        """
        latest = self.wh.read(BALANCE_MART).agg(F.max("on_date")).first()[0] or self.start
        first_day = max(self.start, min(first_day, latest + dt.timedelta(days=1)))
        last_day = max(last_day, latest)
        seed_day = first_day - dt.timedelta(days=1)
        if first_day == self.start:
            seed = opening_rows(self.tables, seed_day)
        else:
            seed = self.wh.read(BALANCE_MART).where(F.col("on_date") == as_date(seed_day))
        out_table = "dm_account_balance_left_out"
        self.wh.ensure(out_table, LEFT_OUT)
        earlier_out = self.wh.read(out_table).where(F.col("from_date") < as_date(first_day))
        earlier_out = self.wh.stage(earlier_out, "left_out_before")
        accounts = self.tables.account_versions("data_actual_end_date", "char_type").join(
            earlier_out.select("account_rk"), "account_rk", "left_anti")
        turnover = self.wh.read("dm_account_turnover_f").where(
            F.col("on_date").between(as_date(first_day), as_date(last_day)))
        balances, left_out = balance_series(accounts, turnover, seed, first_day, last_day, self.wh.stage)
        began = wall_clock()
        counts, _ = self.wh.replace_dates(BALANCE_MART, balances.select(*BALANCE_COLUMNS),
                                          BALANCE, "on_date", _days(first_day, last_day))
        self.wh.log_procedure(PROC_BALANCE, counts, began, wall_clock())
        self.wh.overwrite(out_table, earlier_out.unionByName(left_out), LEFT_OUT)


def _posting_stream(spark: SparkSession, arrivals_dir: str, max_files: int) -> DataFrame:
    return (spark.readStream.schema(POSTING_ARRIVAL).option("maxFilesPerTrigger", max_files)
            .parquet(arrivals_dir).select(*[f.name for f in POSTING.fields]))


def stream_turnover(spark: SparkSession, arrivals_dir: str, tables_dir: str,
                    warehouse: Warehouse, start=dt.date(2018, 1, 1), end=dt.date(2018, 12, 31),
                    checkpoint: str | None = None, max_files: int = 128) -> DataFrame:
    """Maintain the turnover mart from arriving postings; return the mart afterwards."""
    job = MartStream(spark, tables_dir, warehouse, start, end, balances=False)
    _run(_posting_stream(spark, arrivals_dir, max_files), job.handle,
         _checkpoint(warehouse, "turnover", checkpoint))
    return warehouse.read("dm_account_turnover_f").select(*TURNOVER_COLUMNS)


def stream_balances(spark: SparkSession, arrivals_dir: str, tables_dir: str,
                    warehouse: Warehouse, start=dt.date(2018, 1, 1), end=dt.date(2018, 12, 31),
                    checkpoint: str | None = None, max_files: int = 128) -> DataFrame:
    """Maintain the turnover and balance marts from arriving postings; return balances.

    The opening seed is written first; each batch then restates turnover for its
    touched days and balances from its earliest touched day on.  At the end the balances
    of the days after the latest posting are added.
    """
    seed_day = start - dt.timedelta(days=1)
    tables = Tables(spark, tables_dir)
    warehouse.replace_dates(BALANCE_MART, opening_rows(tables, seed_day), BALANCE, "on_date",
                            [seed_day])
    job = MartStream(spark, tables_dir, warehouse, start, end, balances=True)
    _run(_posting_stream(spark, arrivals_dir, max_files), job.handle,
         _checkpoint(warehouse, "balances", checkpoint))
    if warehouse.read(BALANCE_MART).where(F.col("on_date") == as_date(end)).isEmpty():
        job.restate_balances(end, end)
    return warehouse.read(BALANCE_MART).select(*BALANCE_COLUMNS)
