-- The rate batch merged by upsert: last row per key in load order.
WITH rt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_exchange_rate) WHERE rn = 1) SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num FROM rt
