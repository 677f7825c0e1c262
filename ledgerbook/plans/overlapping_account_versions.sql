-- Pairs of versions of one account with overlapping validity (inclusive ends).
WITH acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1)
SELECT a.account_rk, a.data_actual_date AS first_start, b.data_actual_date AS second_start,
       CASE WHEN a.data_actual_end_date IS NULL THEN b.data_actual_end_date
            WHEN b.data_actual_end_date IS NULL THEN a.data_actual_end_date
            ELSE least(a.data_actual_end_date, b.data_actual_end_date) END AS overlap_end
FROM acc a JOIN acc b ON a.account_rk = b.account_rk AND a.data_actual_date < b.data_actual_date
    AND (a.data_actual_end_date IS NULL OR b.data_actual_date <= a.data_actual_end_date)
