-- The account batch merged by upsert after rejecting files with over-long values.
WITH ok AS (SELECT * FROM md_account WHERE src_file NOT IN (
        SELECT src_file FROM md_account WHERE length(account_number) > 20 OR length(char_type) > 1 OR length(currency_code) > 3)),
acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM ok) WHERE rn = 1)
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code FROM acc
