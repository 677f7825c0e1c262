-- The product table after a full refresh: exactly the batch rows.
SELECT product_rk, product_name, effective_from_date, effective_to_date FROM product_info
