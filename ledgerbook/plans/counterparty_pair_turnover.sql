-- Monthly postings and credit amount per credit and debit account pair.
SELECT date_trunc('month', oper_date)::DATE AS month, credit_account_rk, debet_account_rk,
       count(*) AS postings, sum(credit_amount)::DECIMAL(23,8) AS amount
FROM ft_posting GROUP BY 1, 2, 3
