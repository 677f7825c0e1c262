"""ledgerbook: a bank ledger warehouse built on Spark DataFrames.

The package loads delivered ledger files into typed detail tables, builds the
daily turnover and balance marts, the monthly trial balance (form 101), the
loan-holiday and balance-movement marts, repairs balance continuity, runs data
quality checks and exports reports.  Every job is a Spark plan: joins, grouped
aggregates, windows and partitioned writes, so the same code runs on a laptop
and on a cluster.

Layout
------
``functions``  column expressions: money arithmetic, validity predicates, dates, text.
``operators``  reusable DataFrame operators: version dedup, legs, as-of joins, rates,
               running balances, neighbour repair, upserts, bounded broadcasts.
``sources``    table access, raw landing files, CSV export/import, JDBC, warehouse writes.
``plans``      the marts, reports, checks and load jobs, each ``job(spark, tables_dir)``.
``streaming``  Structured Streaming versions of the turnover, balance and landing jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
