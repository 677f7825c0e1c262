-- Postings with a missing amount or differing credit and debit amounts.
SELECT *, CASE WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'null_amount' ELSE 'mismatch' END AS reason,
       (credit_amount - debet_amount)::DECIMAL(24,8) AS difference
FROM ft_posting WHERE credit_amount IS NULL OR debet_amount IS NULL OR credit_amount <> debet_amount
