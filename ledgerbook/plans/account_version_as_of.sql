-- January 2018 legs with every account version valid on their day (exclusive end).
WITH acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1),
legs AS (
    SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS leg, credit_amount AS amount FROM ft_posting
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, 'debit', debet_amount FROM ft_posting
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
)
SELECT l.oper_date, l.account_rk, l.leg, l.amount, a.data_actual_date, a.char_type, a.currency_rk
FROM legs l LEFT JOIN acc a ON a.account_rk = l.account_rk AND a.data_actual_date <= l.oper_date
    AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date > l.oper_date)
