-- Daily opening and closing totals per department and currency name.
WITH mv AS (SELECT a.account_rk, coalesce(d.currency_name, '-1') AS currency_name, a.department_rk, b.effective_date, b.account_in_sum, b.account_out_sum FROM rd_account a LEFT JOIN rd_account_balance b ON b.account_rk = a.account_rk LEFT JOIN dict_currency d ON d.currency_cd = a.currency_cd)
SELECT department_rk, currency_name, effective_date, count(DISTINCT account_rk) AS accounts,
       sum(account_in_sum)::DECIMAL(33,8) AS in_sum, sum(account_out_sum)::DECIMAL(33,8) AS out_sum
FROM mv WHERE effective_date IS NOT NULL GROUP BY 1, 2, 3
