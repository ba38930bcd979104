SELECT column_name, item, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, item)::INT AS item_rank,
       count(*) AS n_occurrences
FROM items JOIN top_sizes USING (column_name)
WHERE split = 'train'
GROUP BY column_name, item, k
QUALIFY item_rank <= k
