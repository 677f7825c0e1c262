"""The job catalogue: every batch job by name, each a function (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerbook.plans import (analytics, balance, checks, close, exports, form101, loads, loans, models,
                              movement, turnover, year)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # marts
    "account_turnover_day": turnover.account_turnover_day,
    "account_turnover_period": turnover.account_turnover_period,
    "account_turnover_full_history": turnover.account_turnover_full_history,
    "account_turnover_one_sided": turnover.account_turnover_one_sided,
    "opening_balance": balance.opening_balance,
    "account_balance_day": balance.account_balance_day,
    "account_balance_period": balance.account_balance_period,
    "account_balance_full_history": balance.account_balance_full_history,
    "form_101": form101.form_101,
    "form_101_all_months": form101.form_101_all_months,
    "form_101_corrected": form101.form_101_corrected,
    "form_101_identity_checks": form101.form_101_identity_checks,
    "trial_balance_hierarchy": form101.trial_balance_hierarchy,
    "month_close": close.month_close,
    "year_close": year.year_close,
    "closed_balance_restatement": year.closed_balance_restatement,
    "load_to_report": year.load_to_report,
    "detail_layer_export": exports.detail_layer_export,
    "mart_audit_log": close.mart_audit_log,
    "replace_period": close.replace_period,
    "csv_export": close.csv_export,
    "csv_reimport": close.csv_reimport,
    "loan_holiday_info": loans.loan_holiday_info,
    "loan_holiday_refresh": loans.loan_holiday_refresh,
    "holiday_by_product_type": loans.holiday_by_product_type,
    "deal_versions_as_of": loans.deal_versions_as_of,
    "holiday_early_finish_model": models.holiday_early_finish_model,
    "account_balance_turnover": movement.account_balance_turnover,
    "repair_opening_sum": movement.repair_opening_sum,
    "repair_closing_sum": movement.repair_closing_sum,
    "repair_mart_in_place": movement.repair_mart_in_place,
    "continuity_breaks": movement.continuity_breaks,
    "department_currency_balances": movement.department_currency_balances,
    # loads
    "load_detail_layer": loads.load_detail_layer,
    "load_postings_append": loads.load_postings_append,
    "load_deals_mixed_encoding": loads.load_deals_mixed_encoding,
    "load_single_table": loads.load_single_table,
    "load_balance_upsert": loads.load_balance_upsert,
    "load_account_upsert": loads.load_account_upsert,
    "load_rate_upsert": loads.load_rate_upsert,
    "load_ledger_chart_conform": loads.load_ledger_chart_conform,
    "load_product_full_refresh": loads.load_product_full_refresh,
    "upsert_counts": loads.upsert_counts,
    "load_audit_log": loads.load_audit_log,
    "constraint_check": loads.constraint_check,
    "file_encoding_detection": loads.file_encoding_detection,
    "csv_scan_inferred": loads.csv_scan_inferred,
    # checks
    "overlapping_account_versions": checks.overlapping_account_versions,
    "account_side_anomalies": checks.account_side_anomalies,
    "rate_gaps": checks.rate_gaps,
    "account_number_checks": checks.account_number_checks,
    "snapshot_orphans": checks.snapshot_orphans,
    "dictionary_text_issues": checks.dictionary_text_issues,
    "dormant_accounts": checks.dormant_accounts,
    "unknown_account_postings": checks.unknown_account_postings,
    "posting_duplicates": checks.posting_duplicates,
    "unbalanced_postings": checks.unbalanced_postings,
    "ledger_prefix_join": checks.ledger_prefix_join,
    "balance_snapshot_reconciliation": checks.balance_snapshot_reconciliation,
    "balance_conflicts": checks.balance_conflicts,
    "ruble_revaluation_gap": checks.ruble_revaluation_gap,
    # analytics
    "posting_legs": analytics.posting_legs,
    "account_version_as_of": analytics.account_version_as_of,
    "daily_rate_calendar": analytics.daily_rate_calendar,
    "top_accounts_by_turnover": analytics.top_accounts_by_turnover,
    "approx_distinct_accounts_per_day": analytics.approx_distinct_accounts_per_day,
    "posting_amount_quantiles": analytics.posting_amount_quantiles,
    "audit_sample_postings": analytics.audit_sample_postings,
    "turnover_outlier_days": analytics.turnover_outlier_days,
    "counterparty_pair_turnover": analytics.counterparty_pair_turnover,
    "late_posting_restatement": analytics.late_posting_restatement,
    "ledger_daily_turnover": analytics.ledger_daily_turnover,
    "ledger_turnover_by_side": analytics.ledger_turnover_by_side,
}
