"""Loading the detail layer: appends, upserts, full refreshes and their audit trail.

Delivered files arrive as raw lines (``landing_lines``).  A file is validated
line by line and accepted or rejected whole; accepted lines are typed and either
appended (postings, deals: repeats kept) or upserted on the table's key (balances,
accounts: last line wins, NULLs overwrite).  Every file gets one load-log row with
its status and record count.

Upsert is a grouped last-row-wins over the target's rows followed by the batch's
rows in (file, line) order: one shuffle on the key, no row-level writes needed.
Append targets are never copied: the table is the given one plus the appended
batches, which live in the warehouse. Jobs that run on the same warehouse read both,
and upserted tables as the last load left them (``sources.tables``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerbook.operators.dedup import last_row_per_key
from ledgerbook.schemas import (ACCOUNT_LIMITS, DEAL, LEDGER_CHART_FULL, LEDGER_CHART_LIMITS,
                                LOAD_LOG, LOADED_POSTING)
from ledgerbook.sources import landing
from ledgerbook.sources.landing import BALANCE_FILE, DEAL_FILE, FILE_SPECS, POSTING_FILE, FileSpec
from ledgerbook.sources.tables import (ACCOUNT_COLUMNS, ACCOUNT_KEY, BALANCE_KEY,
                                       BALANCE_SNAPSHOT_COLUMNS, CHART_COLUMNS, CHART_KEY,
                                       LOAD_ORDER, RATE_COLUMNS, RATE_KEY, Tables, delivered)
from ledgerbook.sources.warehouse import Warehouse, wall_clock


LOAD_SUMMARY = T.StructType([T.StructField("target", T.StringType()),
                             T.StructField("files_ok", T.LongType()),
                             T.StructField("files_failed", T.LongType()),
                             T.StructField("rows_in", T.LongType()),
                             T.StructField("rows_after", T.LongType())])


class LoadRejected(RuntimeError):
    """Raised after logging when a load rejected at least one file."""


# upsert ---------------------------------------------------------------------------
def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str],
           batch_order: Sequence[str] = ("src_file", "src_line")) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``: new keys are inserted, existing keys
    take the batch's values (NULLs included); within the batch the last row in
    ``batch_order`` wins.  ``target`` has one row per key."""
    t = target.select(*columns, F.lit(0).alias("_batch"),
                      *[F.lit(None).cast(batch.schema[c].dataType).alias(f"_o{i}")
                        for i, c in enumerate(batch_order)])
    b = batch.select(*columns, F.lit(1).alias("_batch"),
                     *[F.col(c).alias(f"_o{i}") for i, c in enumerate(batch_order)])
    order = ["_batch"] + [f"_o{i}" for i in range(len(batch_order))]
    return last_row_per_key(t.unionByName(b), keys, order, list(columns))


def upsert_counts_of(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: inserted (distinct batch keys new to the target), updated (the other
    batch rows, repeated keys included) and total batch rows."""
    known = target.select(*keys).distinct().withColumn("_known", F.lit(True))
    flagged = batch.select(*keys).join(known, list(keys), "left")
    counts = flagged.agg(
        F.count_distinct(F.when(F.col("_known").isNull(), F.struct(*keys))).alias("inserted"),
        F.count("*").alias("total"))
    return counts.select("inserted", (F.col("total") - F.col("inserted")).alias("updated"),
                         "total")


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _batch_upsert(spark: SparkSession, tables_dir: str, table: str, keys: list[str],
                  columns: list[str], wh: Warehouse | None,
                  limits: dict[str, int] | None = None) -> DataFrame:
    """Apply a delivered batch table to an empty target; write, count and log."""
    began = wall_clock()
    batch = Tables(spark, tables_dir).read(table)
    if limits:
        too_long = F.lit(False)
        for c, n in limits.items():
            too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
        bad_files = batch.where(too_long).select("src_file").distinct()
        batch = batch.join(bad_files, "src_file", "left_anti")
    schema = T.StructType([batch.schema[c] for c in [*columns, *LOAD_ORDER]])
    target = _empty(spark, schema)
    merged = upsert(target, batch, keys, schema.fieldNames())
    wh = wh or Warehouse(spark)
    n = wh.overwrite(table, merged, schema)
    counts = upsert_counts_of(target, batch, keys)
    wh.overwrite(f"{table}_load_counts", counts, counts.schema)
    wh.log_loads([(began, wall_clock(), "SUCCESS", None, f"{table}.parquet", n)])
    return wh.read(table).select(*columns)


def load_balance_upsert(spark: SparkSession, tables_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the balance batch by upsert on (on_date, account_rk), last row winning."""
    return _batch_upsert(spark, tables_dir, "ft_balance", BALANCE_KEY, BALANCE_SNAPSHOT_COLUMNS,
                         warehouse)


def load_account_upsert(spark: SparkSession, tables_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the account batch by upsert on (data_actual_date, account_rk); files with an
    over-long value are rejected whole before merging."""
    return _batch_upsert(spark, tables_dir, "md_account", ACCOUNT_KEY, ACCOUNT_COLUMNS,
                         warehouse, ACCOUNT_LIMITS)


def load_rate_upsert(spark: SparkSession, tables_dir: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the rate batch by upsert on (data_actual_date, currency_rk), last row winning."""
    return _batch_upsert(spark, tables_dir, "md_exchange_rate", RATE_KEY, RATE_COLUMNS,
                         warehouse)


def load_ledger_chart_conform(spark: SparkSession, tables_dir: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the chart batch into the 28-column chart table.

    The whole load is rejected, and the table stays as it is, if any row breaks a character
    limit or has a NULL key. Columns that the file lacks keep their stored values.
    """
    began = wall_clock()
    batch = Tables(spark, tables_dir).chart_raw
    broken = F.lit(False)
    for c, n in LEDGER_CHART_LIMITS.items():
        broken = broken | F.coalesce(F.length(c) > n, F.lit(False))
    broken = broken | F.col("ledger_account").isNull() | F.col("start_date").isNull()
    wh = warehouse or Warehouse(spark)
    wh.ensure("md_ledger_account_s", LEDGER_CHART_FULL)
    status, error, n = "SUCCESS", None, 0
    if batch.where(broken).isEmpty():
        merged = last_row_per_key(batch, CHART_KEY, LOAD_ORDER, CHART_COLUMNS)
        stored = wh.read("md_ledger_account_s")
        others = [f.name for f in LEDGER_CHART_FULL.fields if f.name not in CHART_COLUMNS]
        rows = merged.join(stored.select(*CHART_KEY, *others), CHART_KEY, "left") \
            .unionByName(stored.join(merged, CHART_KEY, "left_anti"))
        n = merged.count()
        wh.overwrite("md_ledger_account_s", rows, LEDGER_CHART_FULL)
    else:
        status, error = "FAILED", "a row breaks a length limit or has a NULL key"
    wh.log_loads([(began, wall_clock(), status, error, "md_ledger_account.parquet", n)])
    return wh.read("md_ledger_account_s")


def load_product_full_refresh(spark: SparkSession, tables_dir: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the whole product table with the delivered batch (repeats kept)."""
    began = wall_clock()
    batch = Tables(spark, tables_dir).products.select(
        "product_rk", "product_name", "effective_from_date", "effective_to_date")
    wh = warehouse or Warehouse(spark)
    n = wh.overwrite("product_info", batch, batch.schema)
    wh.log_loads([(began, wall_clock(), "SUCCESS", None, "product_info.parquet", n)])
    return wh.read("product_info")


# upsert counts per file -----------------------------------------------------------
UPSERT_TABLES = {
    "md_account": ACCOUNT_KEY,
    "ft_balance": BALANCE_KEY,
    "md_exchange_rate": RATE_KEY,
    "md_ledger_account": CHART_KEY,
}


def upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and total rows per file of the four upsert-loaded tables.

    Files apply in name order to an empty table, so a key is inserted by the first
    file that holds it; every other row of a file is an update.
    """
    t = Tables(spark, tables_dir)
    parts = []
    for table, keys in UPSERT_TABLES.items():
        df = t.read(table)
        first_file = df.groupBy(*keys).agg(F.min("src_file").alias("src_file"))
        inserted = first_file.groupBy("src_file").agg(F.count("*").alias("inserted"))
        totals = df.groupBy("src_file").agg(F.count("*").alias("total"))
        parts.append(totals.join(inserted, "src_file", "left").select(
            F.lit(table).alias("table_name"), "src_file",
            F.coalesce("inserted", F.lit(0)).alias("inserted"),
            (F.col("total") - F.coalesce("inserted", F.lit(0))).alias("updated"), "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# landing files --------------------------------------------------------------------
def file_encoding_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, the first encoding of the fallback order that decodes it."""
    return landing.file_encodings(Tables(spark, tables_dir).landing_lines)


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and load rule, the number of data lines breaking it."""
    lines = Tables(spark, tables_dir).landing_lines
    parts = []
    for spec in FILE_SPECS:
        checked = landing.checked_lines(lines, spec)
        parts.append(checked.select("file_name", F.explode("broken").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("file_name", "rule").agg(F.count("*").alias("bad_lines"))


def _log_rows(status: DataFrame, began, ended, first_id: int) -> DataFrame:
    """Load-log rows from per-file status, with distinct ids from ``first_id`` on."""
    return status.select(
        (F.monotonically_increasing_id() + first_id).alias("id"),
        F.lit(began.isoformat(sep=" ")).cast("timestamp_ntz").alias("start_time"),
        F.lit(ended.isoformat(sep=" ")).cast("timestamp_ntz").alias("end_time"),
        F.when(F.col("accepted"), "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(~F.col("accepted"), F.concat(F.lit("rejected: "), F.col("bad_lines").cast("string"),
                                            F.lit(" bad line(s), rules "),
                                            F.coalesce("first_error", F.lit("?"))))
        .alias("error_message"),
        F.element_at(F.split("file_name", "/"), -1).alias("file_name"),
        F.when(F.col("accepted"), F.col("data_lines")).otherwise(0).cast("int")
        .alias("record_count"))


class DetailLoad:
    """One load of delivered files into the detail tables of a warehouse."""

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None):
        self.spark = spark
        self.wh = warehouse or Warehouse(spark)
        self.tables = Tables(spark, tables_dir, self.wh)
        self.lines = self.tables.landing_lines
        self.began = wall_clock()

    def parse(self, spec: FileSpec) -> tuple[DataFrame, DataFrame]:
        return landing.accepted_rows(self.lines, spec)

    def append(self, spec: FileSpec, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
        """Append accepted rows, with their load time, to those the warehouse has for the target."""
        rows, status = self.parse(spec)
        staged = self.wh.stage(rows.select(*schema.fieldNames()), spec.target)
        timed = staged.withColumn("loaded_at", F.lit(self.began.isoformat(sep=" ")).cast("timestamp_ntz"))
        self.wh.append(delivered(spec.target), timed, timed.schema)
        return staged, status

    def upsert_into(self, spec: FileSpec, columns: list[str]) -> tuple[DataFrame, DataFrame]:
        """Merge accepted rows into the target as earlier loads left it."""
        rows, status = self.parse(spec)
        stored = self.tables.read(spec.target)
        schema = T.StructType([stored.schema[c] for c in [*columns, *LOAD_ORDER]])
        base = last_row_per_key(stored, spec.keys, LOAD_ORDER, schema.fieldNames())
        self.wh.overwrite(spec.target, upsert(base, rows, list(spec.keys), schema.fieldNames()), schema)
        return self.wh.read(spec.target).select(*columns), status

    def log(self, status: DataFrame) -> DataFrame:
        first_id = self.wh.next_id("data_load_log", LOAD_LOG)
        log = self.wh.stage(_log_rows(status, self.began, wall_clock(), first_id), "load_log")
        self.wh.append("data_load_log", log, LOAD_LOG)
        return log


def load_postings_append(spark: SparkSession, tables_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Parse delivered posting files and append accepted ones, repeats kept."""
    job = DetailLoad(spark, tables_dir, warehouse)
    rows, status = job.append(POSTING_FILE, LOADED_POSTING)
    job.log(status)
    return rows


DEAL_LOADED = T.StructType(DEAL.fields + [T.StructField("src_file", T.StringType()),
                                          T.StructField("src_line", T.IntegerType())])


def load_deals_mixed_encoding(spark: SparkSession, tables_dir: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Decode each deal file in its encoding, parse and append its deal versions."""
    job = DetailLoad(spark, tables_dir, warehouse)
    rows, status = job.append(DEAL_FILE, DEAL_LOADED)
    job.log(status)
    return rows


def load_single_table(spark: SparkSession, tables_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Reload only the balance files into the balance table; nothing else is touched."""
    job = DetailLoad(spark, tables_dir, warehouse)
    merged, status = job.upsert_into(BALANCE_FILE, BALANCE_SNAPSHOT_COLUMNS)
    job.log(status)
    return merged


APPENDED = {"ft_posting": LOADED_POSTING, "deal_info": DEAL_LOADED}
UPSERTED = {"ft_balance": BALANCE_SNAPSHOT_COLUMNS, "md_account": ACCOUNT_COLUMNS}


def load_detail_layer(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                      strict: bool = False, kinds: Sequence[FileSpec] = FILE_SPECS) -> DataFrame:
    """Load posting, balance, account and deal files, or only some ``kinds``, each by its write mode.

    Returns per target: files_ok, files_failed, rows_in (data lines of accepted
    files) and rows_after (target rows after the load).  With ``strict`` the job
    raises ``LoadRejected`` after logging when some file was rejected.
    """
    job = DetailLoad(spark, tables_dir, warehouse)
    summaries, statuses = [], []
    for spec in kinds:
        if spec.mode == "append":
            _, status = job.append(spec, APPENDED[spec.target])
        else:
            _, status = job.upsert_into(spec, UPSERTED[spec.target])
        statuses.append(status)
        s = status.agg(F.count_if("accepted").alias("files_ok"),
                       F.count_if(~F.col("accepted")).alias("files_failed"),
                       F.coalesce(F.sum(F.when(F.col("accepted"), F.col("data_lines"))),
                                  F.lit(0)).cast("bigint").alias("rows_in")).first()
        rows_after = Tables(spark, tables_dir, job.wh).read(spec.target).count()
        summaries.append((spec.target, s.files_ok, s.files_failed, s.rows_in, rows_after))

    all_status = statuses[0]
    for s in statuses[1:]:
        all_status = all_status.unionByName(s)
    log = job.log(all_status)
    result = job.wh.stage(spark.createDataFrame(summaries, LOAD_SUMMARY), "load_summary")
    if strict and log.where(F.col("status") == "FAILED").limit(1).count():
        raise LoadRejected("some delivered files were rejected; see the load log")
    return result


def load_audit_log(spark: SparkSession, tables_dir: str,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Load every delivered file and return the load log: one row per file."""
    wh = warehouse or Warehouse(spark)
    load_detail_layer(spark, tables_dir, wh, strict=False)
    return wh.read("data_load_log").select(*[f.name for f in LOAD_LOG.fields])


def csv_scan_inferred(spark: SparkSession, tables_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Read all delivered files with column types inferred from their contents.

    The data lines of each kind of file are written as text, one folder per delivered file,
    and read back by Spark's CSV reader with schema inference. Column names come from the
    kind's header line. A column that two kinds type differently is text.
    """
    lines = Tables(spark, tables_dir).landing_lines
    wh = warehouse or Warehouse(spark)
    scans = [s for s in (_scan_kind(lines, spec, wh) for spec in FILE_SPECS) if s is not None]
    types = {}
    for scan in scans:
        for name, kind in scan.dtypes:
            types.setdefault(name, set()).add(kind)
    mixed = [name for name, kinds in types.items() if len(kinds) > 1]
    out = None
    for scan in scans:
        scan = scan.withColumns({c: F.col(c).cast("string") for c in mixed if c in scan.columns})
        out = scan if out is None else out.unionByName(scan, allowMissingColumns=True)
    return out if out is not None else _empty(spark, T.StructType([T.StructField("file_name", T.StringType())]))


def _scan_kind(lines: DataFrame, spec: FileSpec, wh: Warehouse) -> DataFrame | None:
    """The files of one kind, or None if none was delivered."""
    text = landing.decoded_lines(lines.where(F.col("file_name").startswith(spec.prefix)), detect=True)
    header = text.where(F.col("line_no") == 1).agg(F.min("text")).first()[0]
    data = text.where(F.col("line_no") > 1).select("file_name", "text")
    if header is None or data.isEmpty():
        return None
    path = f"{wh.root}/_scan/{spec.prefix.rstrip('_')}-{uuid.uuid4().hex[:12]}"
    data.write.partitionBy("file_name").text(path)
    scanned = wh.spark.read.option("sep", spec.sep).option("inferSchema", True).csv(path)
    names = header.lower().split(spec.sep)
    return scanned.select("file_name", *(F.col(c).alias(names[i] if i < len(names) else c)
                                         for i, c in enumerate(c for c in scanned.columns if c != "file_name")))
