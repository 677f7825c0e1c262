-- Turnover of every day of 2018 by the day rule.
WITH acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1), rt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_exchange_rate) WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS on_date FROM generate_series(DATE '2018-01-01', DATE '2018-12-31', INTERVAL 1 DAY) t(d)),
p AS (SELECT * FROM ft_posting WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' ),
ct AS (SELECT oper_date AS on_date, credit_account_rk AS account_rk, sum(credit_amount) AS c FROM p GROUP BY 1, 2),
dt AS (SELECT oper_date AS on_date, debet_account_rk AS account_rk, sum(debet_amount) AS d FROM p GROUP BY 1, 2),
sides AS (
    SELECT coalesce(ct.on_date, dt.on_date) AS on_date, coalesce(ct.account_rk, dt.account_rk) AS account_rk, ct.c, dt.d
    FROM ct FULL JOIN dt ON ct.on_date = dt.on_date AND ct.account_rk = dt.account_rk
    WHERE coalesce(ct.account_rk, dt.account_rk) IN (SELECT account_rk FROM md_account)
),
kept AS (
    SELECT on_date, account_rk,
           c::DECIMAL(23,8) AS c, d::DECIMAL(23,8) AS d
    FROM sides WHERE c IS NOT NULL AND d IS NOT NULL
)
SELECT k.on_date, k.account_rk,
       k.c AS credit_amount,
       round(k.c * coalesce(r.reduced_cource, 1)::DECIMAL(14,8), 8)::DECIMAL(23,8) AS credit_amount_rub,
       k.d AS debet_amount,
       round(k.d * coalesce(r.reduced_cource, 1)::DECIMAL(14,8), 8)::DECIMAL(23,8) AS debet_amount_rub
FROM kept k
LEFT JOIN acc a ON a.account_rk = k.account_rk AND a.data_actual_date <= k.on_date
    AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date > k.on_date)
LEFT JOIN rt r ON r.currency_rk = a.currency_rk AND r.data_actual_date <= k.on_date
    AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date > k.on_date)
