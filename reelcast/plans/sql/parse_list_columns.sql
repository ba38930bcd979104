SELECT split, id, column_name, state, n_records, item_values FROM lists WHERE NOT filled
