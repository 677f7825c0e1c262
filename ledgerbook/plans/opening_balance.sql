-- The 2017-12-31 snapshot converted at each valid rate version of its own currency.
WITH rt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_exchange_rate) WHERE rn = 1),
snap AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY on_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM ft_balance) WHERE rn = 1)
SELECT s.on_date, s.account_rk, s.balance_out,
       round(s.balance_out * coalesce(r.reduced_cource, 1)::DECIMAL(14,8), 8)::DECIMAL(23,8) AS balance_out_rub
FROM snap s LEFT JOIN rt r ON r.currency_rk = s.currency_rk AND r.data_actual_date <= DATE '2017-12-31'
    AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date > DATE '2017-12-31')
WHERE s.on_date = DATE '2017-12-31'
