SELECT column_name, item, row_number() OVER (PARTITION BY column_name ORDER BY item) AS item_no,
       count(*) AS n_occurrences, count(DISTINCT (split, id)) AS n_films
FROM items
GROUP BY column_name, item
