SELECT column_name, item, item_rank, n_occurrences FROM top_items
