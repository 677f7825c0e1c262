-- Balances of 2018-01-01: every valid (account, side) with every opening row and every turnover row of the day.
WITH prev AS (
WITH rt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_exchange_rate) WHERE rn = 1),
snap AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY on_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM ft_balance) WHERE rn = 1)
SELECT s.on_date, s.account_rk, s.balance_out,
       round(s.balance_out * coalesce(r.reduced_cource, 1)::DECIMAL(14,8), 8)::DECIMAL(23,8) AS balance_out_rub
FROM snap s LEFT JOIN rt r ON r.currency_rk = s.currency_rk AND r.data_actual_date <= DATE '2017-12-31'
    AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date > DATE '2017-12-31')
WHERE s.on_date = DATE '2017-12-31'
), tur AS (
-- kept when the account exists in some version and both sums are non-NULL;
-- converted at every rate version valid that day for every account version valid that day.
WITH acc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk
                                     ORDER BY src_file DESC, src_line DESC) AS rn
        FROM md_account) WHERE rn = 1
), rt AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk
                                     ORDER BY src_file DESC, src_line DESC) AS rn
        FROM md_exchange_rate) WHERE rn = 1
), ct AS (
    SELECT credit_account_rk AS account_rk, sum(credit_amount) AS credit_amount
    FROM ft_posting WHERE oper_date = DATE '2018-01-01' GROUP BY 1
), dt AS (
    SELECT debet_account_rk AS account_rk, sum(debet_amount) AS debet_amount
    FROM ft_posting WHERE oper_date = DATE '2018-01-01' GROUP BY 1
)
SELECT DATE '2018-01-01' AS on_date,
       k.account_rk,
       ct.credit_amount::DECIMAL(23,8) AS credit_amount,
       round(ct.credit_amount::DECIMAL(23,8) * coalesce(r.reduced_cource, 1)::DECIMAL(14,8), 8)::DECIMAL(23,8) AS credit_amount_rub,
       dt.debet_amount::DECIMAL(23,8) AS debet_amount,
       round(dt.debet_amount::DECIMAL(23,8) * coalesce(r.reduced_cource, 1)::DECIMAL(14,8), 8)::DECIMAL(23,8) AS debet_amount_rub
FROM (SELECT DISTINCT account_rk FROM md_account) k
JOIN ct ON ct.account_rk = k.account_rk
JOIN dt ON dt.account_rk = k.account_rk
LEFT JOIN acc a ON a.account_rk = k.account_rk
    AND a.data_actual_date <= DATE '2018-01-01'
    AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date > DATE '2018-01-01')
LEFT JOIN rt r ON r.currency_rk = a.currency_rk
    AND r.data_actual_date <= DATE '2018-01-01'
    AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date > DATE '2018-01-01')
WHERE ct.credit_amount IS NOT NULL AND dt.debet_amount IS NOT NULL
), acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1),
sides AS (SELECT DISTINCT account_rk, char_type FROM acc WHERE char_type IN ('А', 'П')
          AND data_actual_date <= DATE '2018-01-01' AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-01-01'))
SELECT DATE '2018-01-01' AS on_date, s.account_rk,
       CAST(CASE WHEN s.char_type = 'А' THEN coalesce(p.balance_out, 0) + coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
            ELSE coalesce(p.balance_out, 0) - coalesce(t.debet_amount, 0) + coalesce(t.credit_amount, 0) END AS DECIMAL(23,8)) AS balance_out,
       CAST(CASE WHEN s.char_type = 'А' THEN coalesce(p.balance_out_rub, 0) + coalesce(t.debet_amount_rub, 0) - coalesce(t.credit_amount_rub, 0)
            ELSE coalesce(p.balance_out_rub, 0) - coalesce(t.debet_amount_rub, 0) + coalesce(t.credit_amount_rub, 0) END AS DECIMAL(23,8)) AS balance_out_rub
FROM sides s LEFT JOIN prev p ON p.account_rk = s.account_rk LEFT JOIN tur t ON t.account_rk = s.account_rk
