SELECT split, id,
       max(text) FILTER (column_name = 'original_language') AS original_language,
       max(text) FILTER (column_name = 'release_date') AS release_date,
       max(text) FILTER (column_name = 'genres') AS genres,
       max(text) FILTER (column_name = 'production_companies') AS production_companies,
       max(text) FILTER (column_name = 'production_countries') AS production_countries,
       max(text) FILTER (column_name = 'spoken_languages') AS spoken_languages,
       max(text) FILTER (column_name = 'keywords') AS keywords,
       max(text) FILTER (column_name = 'cast_list') AS cast_list,
       max(text) FILTER (column_name = 'crew_list') AS crew_list,
       (count(text) - count(cell))::INT AS n_filled
FROM (SELECT *, coalesce(cell, commonest) AS text FROM given_cells LEFT JOIN modes USING (column_name))
WHERE column_name != 'status'
GROUP BY split, id
