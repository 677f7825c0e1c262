-- Account versions matched to chart rows by the 5-character ledger prefix.
WITH acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1), chart AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY src_file DESC, src_line DESC) AS rn FROM md_ledger_account) WHERE rn = 1)
SELECT a.account_rk, a.data_actual_date, a.account_number, c.ledger_account, c.start_date AS chart_start_date,
       c.chapter, a.char_type, c.characteristic AS chart_characteristic
FROM acc a JOIN chart c ON substr(a.account_number, 1, 5) = CAST(c.ledger_account AS VARCHAR)
