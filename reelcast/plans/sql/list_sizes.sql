SELECT split, id,
       max(n) FILTER (column_name = 'genres') AS genres_num,
       max(n) FILTER (column_name = 'production_countries') AS countries_num,
       max(n) FILTER (column_name = 'spoken_languages') AS languages_num,
       max(n) FILTER (column_name = 'production_companies') AS companies_num,
       max(n) FILTER (column_name = 'keywords') AS keywords_num,
       max(n) FILTER (column_name = 'cast_list') AS cast_num,
       max(n) FILTER (column_name = 'crew_list') AS crew_num
FROM (SELECT *, coalesce(n_records, 0) AS n FROM lists WHERE filled)
GROUP BY split, id
