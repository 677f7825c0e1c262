-- Every posting as a credit leg and a debit leg.
SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS leg, credit_amount AS amount, src_file, loaded_at FROM ft_posting
UNION ALL
SELECT oper_date, debet_account_rk AS account_rk, 'debit' AS leg, debet_amount AS amount, src_file, loaded_at FROM ft_posting
