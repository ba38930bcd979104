SELECT split, id, list(column_name ORDER BY column_name) AS bad_columns
FROM (
    SELECT split, id, column_name FROM lists WHERE filled AND state != 'ok'
    UNION ALL SELECT split, id, 'release_date' FROM dates WHERE filled AND month_first IS NULL
    UNION ALL SELECT split, id, column_name FROM numbers WHERE column_name IN ('budget', 'popularity') AND x <= -1
)
GROUP BY split, id
