"""Postings delivered more than once."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

from ledgerbook.plans import checks

from tests.ledger_fixture import D, write_ledger


def test_repeats_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    day = D(2018, 1, 9)
    values = [(day, 1, 2, Decimal(i), None if i % 3 else Decimal(i)) for i in range(60)]
    values += [(day, 1, 2, None, Decimal(7)), (day, 1, 2, Decimal(7), None)]
    rows = [(*v, f"ft_posting_f_{n % 2}.csv", dt.datetime(2018, 1, 10 + n % 3))
            for i, v in enumerate(values) for n in range(i % 5)]
    monkeypatch.setattr(checks, "POSTINGS_PER_TASK", 5)
    found = checks.posting_duplicates(spark, write_ledger(spark, [], rows, [], [], []))
    groups = defaultdict(list)
    for r in rows:
        groups[r[:5]].append(r[5:])
    assert {tuple(r) for r in found.collect()} == {
        (*k, len(v), len({f for f, _ in v}), len({t for _, t in v})) for k, v in groups.items() if len(v) > 1}
    tasks = re.findall(r"hashpartitioning\(_hash#\d+L?, (\d+)\)", found._jdf.queryExecution().toString())
    assert set(tasks) == {str(len(rows) // 5 + 1)}
