SELECT split, id,
       max(fixed) FILTER (column_name = 'spoken_languages') AS spoken_languages,
       max(fixed) FILTER (column_name = 'genres') AS genres,
       max(fixed) FILTER (column_name = 'release_date') AS release_date,
       max(fixed) FILTER (column_name = 'original_language') AS original_language,
       max(fixed) FILTER (column_name = 'status') AS status,
       count(fix_id)::INT AS n_fixed
FROM (
    SELECT c.*, fix_id, coalesce(new_value, cell) AS fixed
    FROM given_cells c LEFT JOIN winning_fixes w ON c.id = w.id AND column_name = field_name
)
GROUP BY split, id
