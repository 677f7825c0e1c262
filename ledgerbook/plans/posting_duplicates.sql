-- Posting value groups delivered more than once.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       count(*) AS copies, count(DISTINCT src_file) AS files, count(DISTINCT loaded_at) AS loads
FROM ft_posting GROUP BY ALL HAVING count(*) > 1
