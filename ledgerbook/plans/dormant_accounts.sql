-- Accounts open on 2018-12-31 without postings from 2018-10-03 on.
WITH acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1),
legs AS (SELECT oper_date, credit_account_rk AS account_rk FROM ft_posting UNION ALL SELECT oper_date, debet_account_rk FROM ft_posting),
open_acc AS (SELECT DISTINCT account_rk FROM acc WHERE data_actual_date <= DATE '2018-12-31'
             AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-12-31'))
SELECT o.account_rk, (SELECT max(oper_date) FROM legs l WHERE l.account_rk = o.account_rk) AS last_posting_date
FROM open_acc o
WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.account_rk = o.account_rk AND l.oper_date BETWEEN DATE '2018-10-03' AND DATE '2018-12-31')
