-- Inserted, updated and total rows per file of the four upsert-loaded tables.
WITH t AS (
    SELECT 'md_account' AS table_name, src_file, CAST(data_actual_date AS VARCHAR) || '|' || CAST(account_rk AS VARCHAR) AS k FROM md_account
    UNION ALL SELECT 'ft_balance', src_file, CAST(on_date AS VARCHAR) || '|' || CAST(account_rk AS VARCHAR) FROM ft_balance
    UNION ALL SELECT 'md_exchange_rate', src_file, CAST(data_actual_date AS VARCHAR) || '|' || CAST(currency_rk AS VARCHAR) FROM md_exchange_rate
    UNION ALL SELECT 'md_ledger_account', src_file, CAST(ledger_account AS VARCHAR) || '|' || CAST(start_date AS VARCHAR) FROM md_ledger_account
),
firsts AS (SELECT table_name, k, min(src_file) AS src_file FROM t GROUP BY 1, 2),
ins AS (SELECT table_name, src_file, count(*) AS inserted FROM firsts GROUP BY 1, 2),
tot AS (SELECT table_name, src_file, count(*) AS total FROM t GROUP BY 1, 2)
SELECT tot.table_name, tot.src_file, coalesce(ins.inserted, 0) AS inserted, tot.total - coalesce(ins.inserted, 0) AS updated, tot.total
FROM tot LEFT JOIN ins USING (table_name, src_file)
