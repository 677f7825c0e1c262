"""The mart layer: Parquet tables under one root folder, with their audit logs.

Every change of a table is written once, to a new folder. A record of which folder holds which
rows is then extended by one row, in one step, and the table in the session catalog follows it:

* a failing computation never touches a table, and a stop leaves it as it was or as it is to be;
* a warehouse that is opened again over the same root finds every table as the last change left it;
* a mart's days are replaced together, and a day that now has no rows is emptied with them.

The procedure log has one row per (procedure, date) that wrote rows, that of the latest run.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerbook.schemas import PROC_LOG, LOAD_LOG
from ledgerbook.session import scratch_dir

#: A change of a table: the folder that holds its rows from then on, or those of some dates (with their counts).
CHANGE = T.StructType([T.StructField("changed_at", T.LongType()), T.StructField("table_name", T.StringType()),
                       T.StructField("folder", T.StringType()), T.StructField("columns", T.StringType()),
                       T.StructField("date_col", T.StringType()),
                       T.StructField("dates", T.MapType(T.DateType(), T.LongType()))])

MSK = dt.timezone(dt.timedelta(hours=3))


def wall_clock() -> dt.datetime:
    """Wall time at UTC+3 in whole seconds, as the audit logs record it."""
    return dt.datetime.now(MSK).replace(tzinfo=None, microsecond=0)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Marts, staging and logs of one warehouse root folder.

    It knows the tables that the folder held when it was opened, and those it writes itself.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = (root or scratch_dir(spark, "warehouse")).rstrip("/")
        self.database = database or f"lb_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} "
                  f"LOCATION '{self.root}/_catalog'")
        if root:
            self._open()

    def _open(self) -> None:
        """Register the tables that the root folder already holds."""
        try:
            changes = self.spark.read.schema(CHANGE).parquet(f"{self.root}/_changes").orderBy("changed_at").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        latest = {c.table_name: c for c in changes}
        for table, change in latest.items():
            if not change.date_col:
                self._create(table, change.columns, None, change.folder)
                continue
            self._create(table, change.columns, change.date_col, table)
            days = {day: (c.folder, n) for c in changes if c.table_name == table for day, n in c.dates.items()}
            self._point(table, change.date_col, {d: folder for d, (folder, n) in days.items() if n})

    # tables -----------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _create(self, table: str, columns: str, date_col: str | None, folder: str) -> None:
        part = f" PARTITIONED BY ({date_col})" if date_col else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet"
                       f"{part} LOCATION '{self.root}/{folder}'")

    def _record(self, table: str, folder: str, schema: T.StructType, date_col: str | None = None,
                dates: dict[dt.date, int] | None = None) -> None:
        change = self.spark.createDataFrame([(time.time_ns(), table, folder, _ddl(schema), date_col, dates)], CHANGE)
        change.coalesce(1).write.mode("append").parquet(f"{self.root}/_changes")

    def _point(self, table: str, date_col: str, folders: dict[dt.date, str]) -> None:
        """Let the table's partitions of some dates lie in these folders."""
        parts = [f"PARTITION ({date_col} = DATE'{d}') LOCATION '{self.root}/{folder}/{date_col}={d}'"
                 for d, folder in sorted(folders.items())]
        if parts:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {' '.join(parts)}")

    def ensure(self, table: str, schema: T.StructType, date_col: str | None = None) -> str:
        """Create the table, empty, if absent; with ``date_col`` it is kept by date."""
        if not self.exists(table):
            self._create(table, _ddl(schema), date_col, table)
            self._record(table, table, schema, date_col, {} if date_col else None)
        return self.name(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new staging folder and return the staged rows."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_dates(self, table: str, df: DataFrame, schema: T.StructType, date_col: str,
                      dates: Iterable[dt.date] | None = None
                      ) -> tuple[dict[dt.date, int], DataFrame]:
        """Replace the rows of the given dates with ``df``.

        ``dates`` are the dates the job covers; those without rows in ``df`` are
        emptied.  When ``dates`` is None, only the dates present in ``df`` are replaced.
        Returns the rows per covered date and the written rows. Spark divides the rows among
        tasks by size: small dates share one, a large date takes several.
        """
        full = self.ensure(table, schema, date_col)
        folder = f"{table}-{uuid.uuid4().hex[:12]}"
        df.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields)).hint("rebalance", date_col) \
            .write.partitionBy(date_col).parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(schema).parquet(f"{self.root}/{folder}").select(*schema.fieldNames())
        counts = dict.fromkeys(dates or (), 0) | {r[0]: r[1] for r in written.groupBy(date_col).count().collect()}
        if counts:
            self._record(table, folder, schema, date_col, counts)
            old = ", ".join(f"PARTITION ({date_col} = DATE'{d}')" for d in sorted(counts))
            self.spark.sql(f"ALTER TABLE {full} DROP IF EXISTS {old}")
            self._point(table, date_col, {d: folder for d, n in counts.items() if n})
        return counts, written

    def overwrite(self, table: str, df: DataFrame, schema: T.StructType) -> int:
        """Replace the whole content of a table; a failure leaves the old content."""
        folder = f"{table}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        df.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields)).write.parquet(path)
        n = self.spark.read.schema(schema).parquet(path).count()
        self._record(table, folder, schema)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self._create(table, _ddl(schema), None, folder)
        return n

    def append(self, table: str, df: DataFrame, schema: T.StructType) -> None:
        df.select(*schema.fieldNames()).write.insertInto(self.ensure(table, schema))

    # logs -------------------------------------------------------------------
    def next_id(self, table: str, schema: T.StructType) -> int:
        """The smallest id, in the first column of a log, above all that it has."""
        self.ensure(table, schema)
        return self._next_id(table, schema.fieldNames()[0])

    def _next_id(self, table: str, id_col: str) -> int:
        top = self.read(table).agg(F.max(id_col)).first()[0]
        return (top or 0) + 1

    def log_procedure(self, proc_name: str, counts: dict[dt.date, int],
                      start: dt.datetime, end: dt.datetime) -> None:
        """One proc-log row per date that wrote rows; dates without rows log nothing.

        The rows take the place of those that earlier runs logged for the same dates. The log is
        bounded: a row for each procedure and date.
        """
        stored = self.read("proc_log").collect() if self.exists("proc_log") else []
        ids = {r.on_date: r.log_id for r in stored if r.proc_name == proc_name}
        top = max((r.log_id for r in stored), default=0)
        rows = [tuple(r) for r in stored if r.proc_name != proc_name or r.on_date not in counts]
        for d in sorted(d for d, n in counts.items() if n > 0):
            if d not in ids:
                top = ids[d] = top + 1
            rows.append((ids[d], proc_name, d, start, end, end - start, int(counts[d])))
        self.overwrite("proc_log", self.spark.createDataFrame(rows, PROC_LOG), PROC_LOG)

    def procedure_log(self) -> DataFrame:
        """One row per (procedure, date) that wrote rows, as its latest run logged it."""
        self.ensure("proc_log", PROC_LOG)
        return self.read("proc_log")

    def log_loads(self, rows: Sequence[tuple], replace: bool = False) -> None:
        """Append load-log rows: (start, end, status, error_message, file_name, count).

        With ``replace`` they take the place of earlier rows of the same files.
        """
        self.ensure("data_load_log", LOAD_LOG)
        if not rows:
            return
        first = self._next_id("data_load_log", "id")
        new = self.spark.createDataFrame([(first + i, *r) for i, r in enumerate(rows)], LOAD_LOG)
        others = self.read("data_load_log").where(~F.col("file_name").isin(*[r[4] for r in rows]))
        if replace:
            self.overwrite("data_load_log", others.unionByName(new), LOAD_LOG)
        else:
            self.append("data_load_log", new, LOAD_LOG)
