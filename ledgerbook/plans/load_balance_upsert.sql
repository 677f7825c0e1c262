-- The balance batch merged by upsert: last row per key in load order.
WITH snap AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY on_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM ft_balance) WHERE rn = 1) SELECT on_date, account_rk, currency_rk, balance_out FROM snap
