-- Per load day, the earlier posting days changed by late postings.
SELECT CAST(loaded_at AS DATE) AS load_date, oper_date, count(*) AS late_rows, sum(credit_amount)::DECIMAL(23,8) AS late_amount
FROM ft_posting WHERE CAST(loaded_at AS DATE) - oper_date > 1 GROUP BY 1, 2
