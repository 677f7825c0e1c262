-- Distinct deal versions in force on 2018-08-15.
SELECT DISTINCT * FROM deal_info
WHERE effective_from_date <= DATE '2018-08-15' AND (effective_to_date IS NULL OR effective_to_date >= DATE '2018-08-15')
