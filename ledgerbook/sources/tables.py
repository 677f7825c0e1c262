"""Access to the detail layer stored as one Parquet dataset per table.

``Tables`` reads a folder holding the detail and raw tables as delivered
(``ft_posting``, ``md_account``, ``ft_balance``, ``md_exchange_rate``,
``md_ledger_account``, ``dict_currency``, ``product_info``, ``deal_info``,
``loan_holiday``, ``rd_account``, ``rd_account_balance``, ``landing_lines``).
The upsert-loaded tables arrive as load batches that may repeat a key; the
``*_versions`` accessors give the table as the upsert leaves it: the last row
per key in (src_file, src_line) order.

With a warehouse, a table that loads have stored there is read from it instead, and
rows that loads have appended to a table count with those of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerbook.operators.dedup import last_row_per_key
from ledgerbook.sources.warehouse import Warehouse

ACCOUNT_KEY = ["data_actual_date", "account_rk"]
BALANCE_KEY = ["on_date", "account_rk"]
RATE_KEY = ["data_actual_date", "currency_rk"]
CHART_KEY = ["ledger_account", "start_date"]
LOAD_ORDER = ["src_file", "src_line"]

ACCOUNT_COLUMNS = ["data_actual_date", "data_actual_end_date", "account_rk", "account_number",
                   "char_type", "currency_rk", "currency_code"]
BALANCE_SNAPSHOT_COLUMNS = ["on_date", "account_rk", "currency_rk", "balance_out"]
RATE_COLUMNS = ["data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource",
                "code_iso_num"]
CHART_COLUMNS = ["chapter", "chapter_name", "section_number", "section_name", "subsection_name",
                 "ledger1_account", "ledger1_account_name", "ledger_account",
                 "ledger_account_name", "characteristic", "start_date", "end_date"]


def delivered(table: str) -> str:
    """The warehouse table that holds the rows which loads appended to ``table``."""
    return f"{table}_delivered"


class Tables:
    """The tables of one folder, or as the loads into ``warehouse`` left them, read lazily as DataFrames.

    A table that was read once stays the same for this object, also while loads go on.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.warehouse = warehouse
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._current(name)
        return self._frames[name]

    def _current(self, name: str) -> DataFrame:
        if self.warehouse and self.warehouse.exists(name):
            return self.warehouse.read(name)
        given = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        if self.warehouse and self.warehouse.exists(delivered(name)):
            return given.unionByName(self.warehouse.read(delivered(name)).select(*given.columns))
        return given

    # raw tables ---------------------------------------------------------------
    @property
    def postings(self) -> DataFrame:
        return self.read("ft_posting")

    @property
    def accounts_raw(self) -> DataFrame:
        return self.read("md_account")

    @property
    def balances_raw(self) -> DataFrame:
        return self.read("ft_balance")

    @property
    def rates_raw(self) -> DataFrame:
        return self.read("md_exchange_rate")

    @property
    def chart_raw(self) -> DataFrame:
        return self.read("md_ledger_account")

    @property
    def dict_currency(self) -> DataFrame:
        return self.read("dict_currency")

    @property
    def products(self) -> DataFrame:
        return self.read("product_info")

    @property
    def deals(self) -> DataFrame:
        return self.read("deal_info")

    @property
    def loan_holidays(self) -> DataFrame:
        return self.read("loan_holiday")

    @property
    def rd_account(self) -> DataFrame:
        return self.read("rd_account")

    @property
    def rd_account_balance(self) -> DataFrame:
        return self.read("rd_account_balance")

    @property
    def landing_lines(self) -> DataFrame:
        return self.read("landing_lines")

    # tables as the upsert leaves them --------------------------------------------
    @property
    def accounts(self) -> DataFrame:
        return last_row_per_key(self.accounts_raw, ACCOUNT_KEY, LOAD_ORDER, ACCOUNT_COLUMNS)

    @property
    def balance_snapshots(self) -> DataFrame:
        return last_row_per_key(self.balances_raw, BALANCE_KEY, LOAD_ORDER,
                                BALANCE_SNAPSHOT_COLUMNS)

    @property
    def rates(self) -> DataFrame:
        return last_row_per_key(self.rates_raw, RATE_KEY, LOAD_ORDER, RATE_COLUMNS)

    @property
    def chart(self) -> DataFrame:
        return last_row_per_key(self.chart_raw, CHART_KEY, LOAD_ORDER, CHART_COLUMNS)

    def account_versions(self, *columns: str) -> DataFrame:
        """Account versions with only the named columns (keys always kept).

        The last row per key does not depend on which columns are carried, so
        carrying only the needed ones lets the scan read only those columns.
        """
        cols = ACCOUNT_KEY + [c for c in columns if c not in ACCOUNT_KEY]
        return last_row_per_key(self.accounts_raw, ACCOUNT_KEY, LOAD_ORDER, cols)

    def rate_versions(self, *columns: str) -> DataFrame:
        cols = RATE_KEY + [c for c in columns if c not in RATE_KEY]
        return last_row_per_key(self.rates_raw, RATE_KEY, LOAD_ORDER, cols)
