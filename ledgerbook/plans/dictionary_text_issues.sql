-- Dictionary texts with edge white space (Unicode White_Space), U+FFFD or control characters.
WITH texts AS (
    SELECT 'md_ledger_account' AS table_name, c.column_name, c.value
    FROM md_ledger_account, LATERAL (VALUES ('chapter', chapter), ('chapter_name', chapter_name),
        ('section_name', section_name), ('subsection_name', subsection_name),
        ('ledger1_account_name', ledger1_account_name), ('ledger_account_name', ledger_account_name),
        ('characteristic', characteristic)) c(column_name, value)
    UNION ALL SELECT 'dict_currency', 'currency_cd', currency_cd FROM dict_currency
    UNION ALL SELECT 'dict_currency', 'currency_name', currency_name FROM dict_currency
    UNION ALL SELECT 'product_info', 'product_name', product_name FROM product_info
),
issues AS (
    SELECT table_name, column_name, value, 'edge_space' AS issue FROM texts
    WHERE regexp_matches(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')
    UNION ALL SELECT table_name, column_name, value, 'replacement_char' FROM texts WHERE contains(value, chr(65533))
    UNION ALL SELECT table_name, column_name, value, 'control' FROM texts WHERE regexp_matches(value, '[\x{0}-\x{1F}\x{7F}-\x{9F}]')
)
SELECT table_name, column_name, value, issue, count(*) AS rows FROM issues WHERE value IS NOT NULL GROUP BY ALL
