-- Accounts named by postings but by no account version, with their legs' totals.
WITH legs AS (SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting
              UNION ALL SELECT oper_date, debet_account_rk, debet_amount FROM ft_posting)
SELECT account_rk, count(*) AS legs, min(oper_date) AS first_date, max(oper_date) AS last_date,
       sum(amount)::DECIMAL(23,8) AS amount
FROM legs WHERE account_rk NOT IN (SELECT account_rk FROM md_account) GROUP BY account_rk
