SELECT split, c.id, field_name, fix_id, cell AS old_value, new_value
FROM given_cells c JOIN winning_fixes w ON c.id = w.id AND column_name = field_name
