-- Account numbers that are not 20 digits, miss the chart or disagree with the currency code.
WITH acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1),
issues AS (
    SELECT account_rk, data_actual_date, account_number, 'length' AS issue FROM acc WHERE length(account_number) <> 20
    UNION ALL SELECT account_rk, data_actual_date, account_number, 'not_digits' FROM acc WHERE NOT regexp_full_match(account_number, '[0-9]*')
    UNION ALL SELECT account_rk, data_actual_date, account_number, 'no_ledger' FROM acc
        WHERE substr(account_number, 1, 5) NOT IN (SELECT CAST(ledger_account AS VARCHAR) FROM md_ledger_account WHERE ledger_account IS NOT NULL)
    UNION ALL SELECT account_rk, data_actual_date, account_number, 'currency' FROM acc WHERE substr(account_number, 6, 3) <> currency_code
)
SELECT * FROM issues
