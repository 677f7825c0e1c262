-- Raw daily rows whose opening sum differs from the previous row's closing sum.
SELECT account_rk, effective_date, account_in_sum, prev_out_sum, prev_date,
       CAST(effective_date - prev_date AS INTEGER) AS gap_days
FROM (SELECT *, lag(account_out_sum) OVER w AS prev_out_sum, lag(effective_date) OVER w AS prev_date
      FROM rd_account_balance
      WINDOW w AS (PARTITION BY account_rk ORDER BY effective_date ASC NULLS LAST, account_out_sum ASC NULLS LAST,
                   account_in_sum ASC NULLS LAST))
WHERE account_in_sum IS NOT NULL AND prev_out_sum IS NOT NULL AND account_in_sum <> prev_out_sum
