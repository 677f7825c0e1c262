-- Runs of 2018 days on which a held foreign currency has no usable rate.
WITH acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1), rt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_exchange_rate) WHERE rn = 1),
cur AS (SELECT DISTINCT currency_rk FROM acc WHERE currency_code NOT IN ('643', '810')),
cur_days AS (SELECT currency_rk, CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) AS DATE) AS on_date FROM cur),
gap AS (
    SELECT c.currency_rk, c.on_date FROM cur_days c
    WHERE NOT EXISTS (SELECT 1 FROM rt r WHERE r.currency_rk = c.currency_rk AND r.reduced_cource IS NOT NULL
                      AND r.data_actual_date <= c.on_date AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date > c.on_date))
),
runs AS (SELECT *, on_date - CAST(row_number() OVER (PARTITION BY currency_rk ORDER BY on_date) AS INTEGER) AS grp FROM gap)
SELECT currency_rk, min(on_date) AS gap_start, max(on_date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY currency_rk, grp
