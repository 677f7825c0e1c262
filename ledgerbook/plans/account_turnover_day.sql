-- Turnover of 2018-03-15: per account, credit and debit sums of the day's postings,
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
    FROM ft_posting WHERE oper_date = DATE '2018-03-15' GROUP BY 1
), dt AS (
    SELECT debet_account_rk AS account_rk, sum(debet_amount) AS debet_amount
    FROM ft_posting WHERE oper_date = DATE '2018-03-15' GROUP BY 1
)
SELECT DATE '2018-03-15' AS on_date,
       k.account_rk,
       ct.credit_amount::DECIMAL(23,8) AS credit_amount,
       round(ct.credit_amount::DECIMAL(23,8) * coalesce(r.reduced_cource, 1)::DECIMAL(14,8), 8)::DECIMAL(23,8) AS credit_amount_rub,
       dt.debet_amount::DECIMAL(23,8) AS debet_amount,
       round(dt.debet_amount::DECIMAL(23,8) * coalesce(r.reduced_cource, 1)::DECIMAL(14,8), 8)::DECIMAL(23,8) AS debet_amount_rub
FROM (SELECT DISTINCT account_rk FROM md_account) k
JOIN ct ON ct.account_rk = k.account_rk
JOIN dt ON dt.account_rk = k.account_rk
LEFT JOIN acc a ON a.account_rk = k.account_rk
    AND a.data_actual_date <= DATE '2018-03-15'
    AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date > DATE '2018-03-15')
LEFT JOIN rt r ON r.currency_rk = a.currency_rk
    AND r.data_actual_date <= DATE '2018-03-15'
    AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date > DATE '2018-03-15')
WHERE ct.credit_amount IS NOT NULL AND dt.debet_amount IS NOT NULL
