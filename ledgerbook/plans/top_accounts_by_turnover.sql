-- The ten accounts with the largest gross turnover per month.
WITH legs AS (SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting
              UNION ALL SELECT oper_date, debet_account_rk, debet_amount FROM ft_posting),
per AS (SELECT date_trunc('month', oper_date)::DATE AS month, account_rk, sum(amount)::DECIMAL(33,8) AS turnover
        FROM legs GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY turnover DESC, account_rk ASC) AS INTEGER) AS rank FROM per)
SELECT month, rank, account_rk, turnover FROM ranked WHERE rank <= 10
