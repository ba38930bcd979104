SELECT split, id, column_name,
       list_transform(coalesce(ranked, []), lambda item: coalesce(list_contains(item_values, item), false)::INT) AS hot,
       coalesce(n_records, 0) AS n_records
FROM lists JOIN top_sizes USING (column_name)
LEFT JOIN (SELECT column_name, list(item ORDER BY item_rank) AS ranked FROM top_items GROUP BY column_name) USING (column_name)
WHERE NOT filled
