WITH dated AS (
    SELECT split, id, month(month_first) AS m, CASE WHEN month_first IS NOT NULL THEN year_text END AS year_text
    FROM dates WHERE filled
)
SELECT split, id, year_text,
       list_transform(years, lambda y: (y IS NOT DISTINCT FROM year_text)::INT) AS year_hot,
       list_transform(range(1, 13), lambda i: (i IS NOT DISTINCT FROM m)::INT) AS month_hot
FROM (
    SELECT *, (SELECT coalesce(list_sort(list_distinct(list(year_text))), []) FROM dated) AS years FROM dated
)
