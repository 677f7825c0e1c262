-- Rate versions expanded to one row per currency and day of 2018 (exclusive end).
WITH rt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_exchange_rate) WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS on_date FROM generate_series(DATE '2018-01-01', DATE '2018-12-31', INTERVAL 1 DAY) t(d))
SELECT r.currency_rk, d.on_date, r.reduced_cource, r.code_iso_num
FROM rt r JOIN days d ON r.data_actual_date <= d.on_date
    AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date > d.on_date)
