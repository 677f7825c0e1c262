-- Account versions whose side is not the Cyrillic asset or liability letter, with code points.
WITH acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY src_file DESC, src_line DESC) AS rn FROM md_account) WHERE rn = 1)
SELECT account_rk, data_actual_date, char_type,
       array_to_string(list_transform(string_split(char_type, ''), lambda ch: printf('U+%04X', unicode(ch))), ' ') AS code_points
FROM acc WHERE char_type IS NULL OR char_type NOT IN ('А', 'П')
